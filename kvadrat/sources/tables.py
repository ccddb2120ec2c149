"""Readers for the stored input tables, always with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(tables_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read one input table with its declared schema (never inferred).

    ``fmt`` is a Spark source name (parquet, json, orc ...); the table is
    ``<tables_dir>/<name>.<fmt>``, a file or a folder of parts.  ``options``
    go to the reader (for JSON, e.g. the producer's timestampFormat).
    """
    reader = spark.read.schema(schemas.TABLE_SCHEMAS[name]).format(fmt).options(**(options or {}))
    return reader.load(table_path(tables_dir, name, fmt))


def read_snapshots(spark: SparkSession, tables_dir: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> DataFrame:
    """Saved pages; crawlers often deliver them as JSON lines, hence ``fmt``."""
    return read_table(spark, tables_dir, "page_snapshots", fmt, options)


def read_saved_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "saved_searches")


def read_location_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "location_queries")


def read_gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gazetteer")


def read_road_network(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The node and way extracts as (nodes, ways), repeated rows collapsed.

    Repeated rows are identical copies (overlapping tiles), so keeping one row
    per id is exact.  ``dropDuplicates`` on the id aggregates map-side first,
    so a heavily repeated id never lands whole in one task.
    """
    nodes = read_table(spark, tables_dir, "osm_nodes").dropDuplicates(["node_id"])
    ways = read_table(spark, tables_dir, "osm_ways").dropDuplicates(["way_id"])
    return nodes, ways


def seeds(saved_searches: DataFrame) -> DataFrame:
    """Distinct search start pages; a search listed twice is crawled once."""
    return saved_searches.select("base_url").where("base_url IS NOT NULL").distinct()
