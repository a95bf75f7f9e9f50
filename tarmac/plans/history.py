"""The location dimension's history: later geography loads close and open members.

All loads are applied at once. Per coordinate, the current member and the geographies that the loads
give it lie in date order, and every one that differs from the one before starts a new member. A
coordinate has one row per load at most, so no window grows with the number of rows at a place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import domain
from tarmac.functions import title_case
from tarmac.operators.dedupe import dedupe_by_key
from tarmac.operators.joins import broadcast_if_small, derive_row_bound
from tarmac.operators.keys import dense_keys
from tarmac.plans.model import STAR, table
from tarmac.plans.star import LAT_KEY, LON_KEY, country_ids, with_location_key

GEOGRAPHY = ["urban_or_rural_area", "local_authority", "police_force", "country"]
_PLACE = [LAT_KEY, LON_KEY]

# Most members of the time dimension whose dates every task gets, at 12 bytes each.
TIME_LIMIT = 4_000_000


def load_geographies(loads: DataFrame, start: str = domain.VALIDITY_START) -> DataFrame:
    """One geography per coordinate and load: the smallest of those that complete rows of the load give.

    Rows with a null or NaN in any column, and rows dated ``start`` or earlier, don't count.
    """
    complete = F.lit(True)
    for field in loads.schema.fields:
        complete &= F.col(field.name).isNotNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            complete &= ~F.isnan(field.name)
    rows = with_location_key(loads.where(complete & (F.col("load_date") > F.lit(start).cast("date")))).dropna(subset=_PLACE)
    titled = rows.select(*_PLACE, "load_date", *[title_case(c).alias(c) for c in GEOGRAPHY])
    return dedupe_by_key(titled, [*_PLACE, "load_date"], GEOGRAPHY).select(*_PLACE, "load_date", F.struct(*GEOGRAPHY).alias("geography"))


def apply_location_loads(dimension: DataFrame, loads: DataFrame, countries: DataFrame, start: str = domain.VALIDITY_START) -> DataFrame:
    """The whole location dimension after all ``loads``, which must be later than those applied before.

    Where a load gives a coordinate another geography, its current member is closed at the load's date
    and a new one opened. Unknown coordinates become members from ``start``. Keys of existing members never
    change; new ones are numbered after them by load, latitude and longitude.
    """
    names = table(STAR, "dim_location").names
    current = with_location_key(dimension.where("is_current"))
    given = load_geographies(loads, start)
    kept = ["location_tk", "country_id", "population", "date_from"]
    known = current.select(*_PLACE, F.lit(None).cast("date").alias("load_date"), F.struct(*GEOGRAPHY).alias("geography"), *kept)
    states = known.unionByName(given, allowMissingColumns=True)

    by_date = Window.partitionBy(*_PLACE).orderBy("load_date")
    states = states.withColumns({"is_first": F.row_number().over(by_date) == 1, "before": F.lag("geography").over(by_date)})
    members = states.where(F.col("is_first") | ~F.col("geography").eqNullSafe(F.col("before"))).withColumn(
        "date_to", F.lead("load_date").over(by_date).cast("timestamp_ntz")).withColumn("is_current", F.col("date_to").isNull())

    def finished(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"latitude": F.col(LAT_KEY).cast("double"), "longitude": F.col(LON_KEY).cast("double"),
                                 **{c: F.col(f"geography.{c}") for c in GEOGRAPHY}}).select(*names)

    top = dimension.agg(F.max("location_tk")).first()[0] or 0
    added = dense_keys(members.where("location_tk IS NULL").drop("location_tk", "country_id", "population", "date_from", "before"),
                       ["load_date", *_PLACE], key="location_tk").withColumn("location_tk", F.col("location_tk") + F.lit(top))
    seeds = country_ids(countries).join(countries.select(title_case("name").alias("_cname"), F.col("population").cast("int").alias("population")), "_cname")
    added = added.join(broadcast_if_small(seeds), F.col("geography.country") == F.col("_cname"), "left").withColumn(
        "date_from", F.when(F.col("is_first"), F.lit(start).cast("timestamp_ntz")).otherwise(F.col("load_date").cast("timestamp_ntz")))
    return (dimension.where("NOT is_current").select(*names)
            .unionByName(finished(members.where("location_tk IS NOT NULL"))).unionByName(finished(added)))


def changed_locations(dimension: DataFrame) -> DataFrame:
    """All members of every coordinate that has more than one."""
    closed = dimension.where("NOT is_current").select("latitude", "longitude").distinct()
    return dimension.join(closed, ["latitude", "longitude"], "left_semi").select(*dimension.columns)


def authorities_then_and_now(facts: DataFrame, times: DataFrame, locations: DataFrame) -> DataFrame:
    """Accidents and casualties per local authority: as it was on the day of the accident, and as it is now.

    Facts are first added up per location and day, so a place's rows stay few however many accidents it has. The days
    are looked up in every task, if they are no more than ``TIME_LIMIT``, so that facts move only once for this.
    Each of them then meets exactly one member of its coordinate: the one valid on that day, or the
    first one if the day lies before all.
    """
    dates = broadcast_if_small(derive_row_bound(times.select("time_tk", "date"), times), TIME_LIMIT)
    days = (facts.join(dates, "time_tk", "left").groupBy("location_tk", "date")
            .agg(F.count("*").alias("accidents"), F.sum("number_of_casualties").alias("casualties")))
    place = Window.partitionBy("latitude", "longitude")
    members = locations.select("latitude", "longitude", F.col("location_tk").alias("member"), "local_authority",
                               F.when(F.row_number().over(place.orderBy("date_from")) > 1, F.col("date_from")).alias("valid_from"), "date_to",
                               F.max(F.when(F.col("is_current"), F.struct("local_authority"))).over(place)["local_authority"].alias("authority_now"))
    keys = locations.select("location_tk", "latitude", "longitude").join(members, ["latitude", "longitude"]).drop("latitude", "longitude")
    day = F.col("date").cast("timestamp_ntz")
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= day)) & (F.col("date_to").isNull() | (day < F.col("date_to")))
    found = days.join(keys.withColumnRenamed("location_tk", "_tk"), (F.col("location_tk") == F.col("_tk")) & valid, "left")
    zero = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col("local_authority"), F.col("accidents").alias("accidents_then"), zero.alias("accidents_now"),
                 F.col("casualties").alias("casualties_then"), zero.alias("casualties_now")),
        F.struct(F.col("authority_now").alias("local_authority"), zero.alias("accidents_then"), F.col("accidents").alias("accidents_now"),
                 zero.alias("casualties_then"), F.col("casualties").alias("casualties_now")))
    totals = ["accidents_then", "accidents_now", "casualties_then", "casualties_now"]
    return found.select(F.inline(sides)).groupBy("local_authority").agg(*[F.sum(c).alias(c) for c in totals])
