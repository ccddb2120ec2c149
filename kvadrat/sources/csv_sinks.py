"""CSV exports of the listings and road tables.

Both writers skip an empty table entirely and write a header row.  Values
are written untrimmed with quotes doubled, so commas, quotes, newlines and
Cyrillic text survive a round trip, and null stays apart from the empty
string.  The listings file starts with a UTF-8
byte-order mark (for spreadsheet tools); the roads file has none.  Output is
a folder of part files, as Spark writes it; each part carries the header and
holds ``ROWS_PER_FILE`` rows at most, since a file whose values may contain
newlines is read back by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"

ROWS_PER_FILE = 100_000

# Null is written as an empty field and an empty string as "" (quoted), so
# the two stay distinct in the file.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
# Reading back: an unquoted empty field is null, a quoted "" is an empty
# string (the null marker is a control character no value consists of).
_READ_NULL = "\u0001"


def _write(df: DataFrame, path: str, single_file: bool = False) -> bool:
    if df.isEmpty():
        return False
    if single_file:
        # Opt-in for small exports that a person opens; one task writes it.
        df = df.coalesce(1)
    rows = 0 if single_file else ROWS_PER_FILE
    df.write.mode("overwrite").options(**_CSV_OPTIONS, maxRecordsPerFile=rows).csv(path)
    return True


def _col(name: str) -> F.Column:
    # Attribute keys may contain dots or backticks; quote them as one name.
    return F.col("`" + name.replace("`", "``") + "`")


def _flatten_arrays(df: DataFrame) -> DataFrame:
    """Array columns become their sorted values joined with ';' (null if empty)."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            arr = _col(field.name)
            joined = F.array_join(F.array_sort(arr.cast("array<string>")), ";")
            cols.append(F.when(F.size(arr) > 0, joined).alias(field.name))
        else:
            cols.append(_col(field.name))
    return df.select(*cols)


def write_listings_csv(df: DataFrame, path: str, single_file: bool = False) -> bool:
    """Write the wide listings table with a BOM; False (nothing written) when empty."""
    flat = _flatten_arrays(df)
    first = flat.columns[0]
    return _write(flat.withColumnRenamed(first, BOM + first), path, single_file)


def write_roads_csv(df: DataFrame, path: str, single_file: bool = False) -> bool:
    """Write a road table without a BOM; False (nothing written) when empty."""
    return _write(_flatten_arrays(df), path, single_file)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    opts = dict(_CSV_OPTIONS, multiLine="true", enforceSchema="true", nullValue=_READ_NULL)
    return spark.read.options(**opts).schema(schema).csv(path)


def read_listings_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a listings export back (page_no and card_pos as ints, rest strings)."""
    fields = [
        T.StructField(c, T.IntegerType() if c in ("page_no", "card_pos") else T.StringType())
        for c in columns
    ]
    return _read(spark, path, T.StructType(fields))


ROADS_CSV_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("u", T.LongType()),
    T.StructField("v", T.LongType()),
    T.StructField("edge_key", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("highway", T.StringType()),
])


def read_roads_csv(spark: SparkSession, path: str, schema: T.StructType = ROADS_CSV_SCHEMA) -> DataFrame:
    return _read(spark, path, schema)
