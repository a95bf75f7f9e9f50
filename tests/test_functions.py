"""Boundary cases of the column expressions."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions import (as_text, country_of_force, parse_date_any, parse_date_mdy, parse_time_of_day,
                              part_of_day, population_of_country, quantize, replace_values, round_half_up,
                              season_of, title_case, trim_spaces)


def _one(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_season_starts_are_inclusive(spark):
    days = [(3, 19), (3, 20), (6, 20), (6, 21), (9, 22), (9, 23), (12, 20), (12, 21), (2, 29), (1, 1), (12, 31)]
    dates = [datetime.date(2020, m, d) for m, d in days] + [None]
    got = _one(spark, dates, "date", season_of)
    assert got == ["Winter", "Spring", "Spring", "Summer", "Summer", "Autumn", "Autumn", "Winter", "Winter",
                   "Winter", "Winter", None]


def test_part_of_day_boundaries(spark):
    times = ["04:59:00", "05:00:00", "11:59:00", "12:00:00", "16:59:00", "17:00:00", "20:59:00", "21:00:00",
             "00:00:00", None]
    got = _one(spark, times, "string", part_of_day)
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night",
                   "Night", None]


def test_country_is_case_sensitive_with_english_default(spark):
    got = _one(spark, ["Gwent", "gwent", "Unknown", "Strathclyde", "Dyfed-Powys", None], "string", country_of_force)
    assert got == ["Wales", "England", "England", "Scotland", "Wales", "England"]


def test_population_of_country(spark):
    got = _one(spark, ["Scotland", "Wales", "England", "Atlantis", None], "string", population_of_country)
    assert got == [5550000, 3107500, 56489800, 56489800, 56489800]


def test_month_day_year_dates(spark):
    got = _one(spark, ["1/5/2021", "01/05/2021", "2021-01-05", "2/30/2021", "1/5/21", " 1/5/2021", None],
               "string", parse_date_mdy)
    assert got == [datetime.date(2021, 1, 5)] * 2 + [None] * 5


def test_dates_in_any_format(spark):
    got = _one(spark, ["1/5/2021", "01/05/2021", "2021-01-05", "2021-1-5", "2/30/2021", "05.01.2021",
                       " 2021-01-05", "2021-02-29", None], "string", parse_date_any)
    assert got == [datetime.date(2021, 1, 5)] * 4 + [None] * 5


def test_times_become_padded_text(spark):
    got = _one(spark, ["8:34", "08:34", "23:59", "8:34:15", "24:00", "12:60", "8:5", "noon", "8:34:60", None],
               "string", parse_time_of_day)
    assert got == ["08:34:00", "08:34:00", "23:59:00", "08:34:15", None, None, None, None, None, None]


def test_title_case_splits_on_single_spaces_only(spark):
    values = ["Dyfed-Powys", "Taxi/Private hire car", "  fine NO high winds ", "a\tb c", "ÉCOLE du", ""]
    got = _one(spark, values, "string", title_case)
    assert got == ["Dyfed-powys", "Taxi/private Hire Car", "Fine No High Winds", "A\tb C", "École Du", ""]
    assert _one(spark, got, "string", title_case) == got


def test_trim_strips_spaces_not_tabs(spark):
    got = _one(spark, ["  a b  ", "\tx\t", " y\t "], "string", trim_spaces)
    assert got == ["a b", "\tx\t", "y\t"]


def test_whole_value_replacement_is_case_sensitive(spark):
    mapping = {"Stevege": "Stevenage", "Fetal": "Fatal"}
    got = _one(spark, ["Stevege", "Stevege ", "stevege", "Fetal", None], "string", lambda c: replace_values(c, mapping))
    assert got == ["Stevenage", "Stevege ", "stevege", "Fatal", None]


def test_rounding_is_half_up_on_the_decimal_text(spark):
    got = _one(spark, [51.512275, -1.000005, 0.000005, 51.512274999, 2.675], "double", round_half_up)
    assert got == [51.51228, -1.00001, 0.00001, 51.51227, 2.675]


def test_quantized_keys_are_exact_and_bounded(spark):
    import decimal
    got = _one(spark, [51.512271, 51.512273, 123456.7, None], "double", quantize)
    assert got[0] == got[1] == decimal.Decimal("51.51227")
    assert got[2] is None and got[3] is None


def test_doubles_as_plain_text(spark):
    got = _one(spark, [-0.000512, 30.0, 1e7, 51.512275, None], "double", lambda c: as_text(c, T.DoubleType()))
    assert got == ["-0.000512", "30.0", "10000000.0", "51.512275", None]
