"""Headed comma-separated files, written and read with declared types.

Values keep outer spaces and tabs (Spark's writer trims them unless told otherwise), quotes
inside quoted values are doubled, and a declared set of tokens is read back as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMON = {"header": "true", "quote": '"', "escape": '"', "sep": ",",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
           "dateFormat": "yyyy-MM-dd"}

FILE_ROWS = 500_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = (),
              null_value: str = "", compression: str = "none") -> None:
    """Write a headed file set (one folder per value of ``partition_by``, if given).

    Nulls become cells with ``null_value`` and empty strings a quoted "". A file that may hold line breaks is read by one
    task, so no file gets more than ``FILE_ROWS`` rows.
    """
    writer = df.write.mode(mode).options(**_COMMON, nullValue=null_value, maxRecordsPerFile=FILE_ROWS, compression=compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str,
             null_tokens: Sequence[str] = ("",), null_value: str | None = None, line_breaks: bool = True) -> DataFrame:
    """Read a headed file set with an explicit schema, never inferred.

    Every column is read as text first; cells equal to a null token (or empty) become null,
    and the rest are cast to the declared types, a value that does not convert raising. With the
    ``null_value`` that a file was written with, only its cells are null and any text comes back as
    it was. Where no value holds a line break, ``line_breaks=False`` lets several tasks read one large file.
    """
    declared = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in declared.fields])
    reader = spark.read.options(**_COMMON).option("multiLine", line_breaks).option("emptyValue", "")
    if null_value is not None:
        exact = reader.option("nullValue", null_value).schema(text).csv(path)
        return exact.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
    raw = reader.schema(text).csv(path)
    tokens = list(null_tokens)
    cols = []
    for f in declared.fields:
        c = F.col(f.name)
        missing = c.isin(tokens) | (c == F.lit(""))
        value = F.when(~missing, c)
        cols.append((value if isinstance(f.dataType, T.StringType) else value.cast(f.dataType)).alias(f.name))
    return raw.select(*cols)
