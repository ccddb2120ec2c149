"""Following next-page links from each saved search through stored pages.

The walk is a recursive query (``WITH RECURSIVE ... UNION ALL``): every
round joins the open chain ends with the link table on the URL, so all
searches advance together and each round is one distributed equi-join.  The
links are materialised first, so the recursion never touches page bodies.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..session import cut_lineage

DEFAULT_MAX_PAGES = 1000

_STOP = """
    CASE WHEN i.url IS NULL OR i.html_null THEN 'missing_page'
         WHEN i.n_cards = 0 THEN 'no_cards'
         WHEN i.next_url IS NULL THEN 'last_page'
         WHEN array_contains({visited}, i.next_url) THEN 'cycle'
         WHEN {page_no} >= {max_pages} THEN 'max_pages'
    END
"""

_WALK = """
WITH RECURSIVE chain(base_url, page_no, url, visited, next_url, stop_reason)
MAX RECURSION LEVEL {levels} AS (
  SELECT /*+ SHUFFLE_HASH(i) */ s.base_url, 1, s.base_url, array(s.base_url), i.next_url, {first_stop}
  FROM {{seeds}} s LEFT JOIN {{links}} i ON i.url = s.base_url
  UNION ALL
  SELECT /*+ SHUFFLE_HASH(i) */ c.base_url, c.page_no + 1, c.next_url, concat(c.visited, array(c.next_url)), i.next_url,
         {next_stop}
  FROM chain c LEFT JOIN {{links}} i ON i.url = c.next_url
  WHERE c.stop_reason IS NULL
)
SELECT base_url, CAST(page_no AS INT) AS page_no, url, stop_reason FROM chain
"""


@contextmanager
def _recursion_rows_unbounded(spark: SparkSession):
    key = "spark.sql.cteRecursionRowLimit"
    old = spark.conf.get(key)
    spark.conf.set(key, str(2**31 - 1))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def follow_pagination(seeds: DataFrame, links: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Chain of result pages per seed: base_url, page_no (from 1), url, stop_reason.

    ``links`` has one row per URL with a snapshot: url, html_null (latest
    snapshot has no html), n_cards and next_url (absolute).  stop_reason is
    set on the last page only: missing_page, no_cards, last_page, cycle or
    max_pages.  The result is checkpointed, since every listing job reads it.
    """
    if max_pages < 1:
        raise ValueError("max_pages must be at least 1")
    spark = seeds.sparkSession
    query = _WALK.format(
        levels=max_pages + 1,
        first_stop=_STOP.format(visited="array(s.base_url)", page_no="1", max_pages=max_pages),
        next_stop=_STOP.format(visited="concat(c.visited, array(c.next_url))", page_no="c.page_no + 1", max_pages=max_pages),
    )
    # Materialise the links once, hash-partitioned by URL: every round of the
    # recursion joins them on the URL, and a stored partitioning lets each
    # round move only the (small) open chain ends, never the links.  The hints keep
    # Spark from broadcasting them, which would take them to the driver every round.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    link_cols = cut_lineage(links.select("url", "html_null", "n_cards", "next_url").repartition(parts, "url"))
    chain = spark.sql(query, seeds=seeds.select("base_url"), links=link_cols)
    with _recursion_rows_unbounded(spark):
        return cut_lineage(chain)
