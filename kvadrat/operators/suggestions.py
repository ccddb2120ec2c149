"""Closest known addresses for address texts that the gazetteer does not know.

Two texts within ``d`` edits become equal once up to ``d`` characters are left
out of each.  So both sides are keyed by all their shortened forms and joined
on equality: only texts that are nearly alike meet, however many addresses
share a street or a town.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import normalize_address
from ..storage import written
from .locations import best_candidates


def _shortened(text: Column) -> Column:
    """All texts with one character left out."""
    return F.when(F.length(text) > 0, F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    ).otherwise(F.array().cast("array<string>"))


def _forms(texts: DataFrame, column: str, max_distance: int) -> DataFrame:
    """``column`` with a hash of each of its forms with up to ``max_distance`` characters left out.

    A text has hundreds of forms, which Spark does not foresee when it plans a
    join.  So they are stored: the join is then planned by their real size.
    """
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    level = forms = F.array(column)
    for _ in range(max_distance):
        level = F.array_distinct(F.flatten(F.transform(level, _shortened)))
        forms = F.array_union(forms, level)
    shortened = texts.select(column).repartition(tasks, column).select(
        column, F.explode(F.transform(forms, lambda t: F.xxhash64(t))).alias("form"))
    return written(shortened, "shortened-texts")


def address_suggestions(unknown: DataFrame, gazetteer: DataFrame, max_distance: int = 2, k: int = 5) -> DataFrame:
    """The ``k`` closest addresses within ``max_distance`` edits of each text in ``unknown`` (query_id, address).

    An edit inserts, deletes or replaces one character.  Equal distances are
    ordered by address.  Each distinct text is looked up once.
    """
    asked = unknown.select("query_id", normalize_address(F.col("address")).alias("text")).where("text is not null")
    known = written(best_candidates(gazetteer).where("norm is not null").withColumnRenamed("norm", "address"), "known-addresses")
    pairs = _forms(asked.select("text").distinct(), "text", max_distance).join(
        _forms(known, "address", max_distance), "form").select("text", "address").distinct()
    near = pairs.withColumn("distance", F.levenshtein("text", "address", max_distance)).where("distance >= 0")
    best = Window.partitionBy("text").orderBy("distance", "address")
    closest = near.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    # Stored, so that Spark can split the join at a text that very many queries share.
    answers = written(closest.join(known, "address"), "address-suggestions")
    return asked.join(answers, "text").select(
        "query_id", "position", "address", "distance", F.col("g_lat").alias("lat"), F.col("g_lon").alias("lon"))
