"""Order-dependent helpers that avoid single-task windows.

A window with an ``orderBy`` but no ``partitionBy`` puts the whole table in
one task.  These helpers range-partition by the ordering column instead and
stitch the partitions together through a per-partition summary whose size is
bounded by the number of partitions, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows with smaller ``order_col``.

    ``order_col`` must be unique.  Null when no earlier row exists.
    """
    spark = df.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    # The partition id is fixed once and stored: both branches below must see
    # the same assignment, whatever adaptive coalescing does in each.
    ranged = cut_lineage(df.repartitionByRange(n, order_col).withColumn("_part", F.spark_partition_id()))
    # One row per partition: its first key and its max value.  The summary has
    # at most n rows, so broadcasting it is bounded by construction.
    summary = ranged.groupBy("_part").agg(
        F.min(order_col).alias("_part_start"), F.max(value_col).alias("_part_max")
    )
    before = Window.orderBy("_part_start").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select("_part", F.max("_part_max").over(before).alias("_before_part"))
    within = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_within", F.max(value_col).over(within))
        .join(F.broadcast(summary), "_part")
        .withColumn(out_col, F.greatest("_within", "_before_part"))
        .drop("_part", "_within", "_before_part")
    )
