"""Listing jobs on the small tables against the plain-Python statement."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, data_dir, rows_of, _norm
from crawl_rules import CrawlRules
from kvadrat.plans import listing_jobs

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    tables = data_dir(request.param)
    return tables, CrawlRules(tables)


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def test_pagination_chains(spark, case):
    tables, ref = case
    assert_same_rows(rows_of(listing_jobs.pagination_chains(spark, tables)), _sorted(ref.chain_rows()))


def test_listing_cards(spark, case):
    tables, ref = case
    assert_same_rows(rows_of(listing_jobs.listing_cards(spark, tables)), _sorted(ref.listing_card_rows()))


def test_detail_page_validation(spark, case):
    tables, ref = case
    assert_same_rows(rows_of(listing_jobs.detail_page_validation(spark, tables)), _sorted(ref.validation_rows()))


def test_listing_attribute_state(spark, case):
    tables, ref = case
    assert_same_rows(rows_of(listing_jobs.listing_attribute_state(spark, tables)), _sorted(ref.state_rows()))


def test_attribute_observations(spark, case):
    tables, ref = case
    assert_same_rows(rows_of(listing_jobs.attribute_observations(spark, tables)), _sorted(ref.observations))


def test_listing_attribute_history(spark, case):
    tables, ref = case
    assert_same_rows(rows_of(listing_jobs.listing_attribute_history(spark, tables)), _sorted(ref.history))


def test_listing_revisit_changes(spark, case):
    tables, ref = case
    assert_same_rows(rows_of(listing_jobs.listing_revisit_changes(spark, tables)), _sorted(ref.changes))


def test_listing_table(spark, case):
    tables, ref = case
    assert_same_rows(rows_of(listing_jobs.listing_table(spark, tables)), _sorted(ref.listing_table_rows()))


def test_upsert_batch_equals_full_state_for_any_cutoff(spark, case):
    tables, ref = case
    sids = sorted(ref.snaps)
    for cutoff in (sids[0] - 1, sids[len(sids) // 3], sids[-1]):
        merged = listing_jobs.listings_upsert_batch(spark, tables, cutoff)
        assert_same_rows(rows_of(merged), _sorted(ref.state_rows()))


def test_valid_plus_rejected_cards_equal_all_cards(spark, case):
    tables, _ = case
    all_cards = listing_jobs.card_validation(spark, tables)
    n_found = listing_jobs.result_pages_with_cards(spark, tables).groupBy().sum("n_cards").first()[0] or 0
    assert all_cards.count() == n_found


def test_listing_price_history(spark, case):
    tables, ref = case
    assert_same_rows(rows_of(listing_jobs.listing_price_history(spark, tables)), _sorted(ref.price_history_rows()))


def test_chain_walk_keeps_links_off_the_driver(spark):
    from kvadrat.operators.pagination import follow_pagination

    # Made-up chain of three pages.
    links = spark.createDataFrame([(f"p{i}", False, 1, f"p{i + 1}" if i < 3 else None) for i in range(1, 4)],
                                  "url string, html_null boolean, n_cards int, next_url string")
    seeds = spark.createDataFrame([("p1",)], "base_url string")
    limit = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(limit, "1b")  # any broadcast fails
    try:
        found = sorted((r["page_no"], r["url"], r["stop_reason"]) for r in follow_pagination(seeds, links).collect())
    finally:
        spark.conf.unset(limit)
    assert found == [(1, "p1", None), (2, "p2", None), (3, "p3", "last_page")]


def test_chain_stops_at_cycles_missing_pages_and_max_pages(spark):
    from kvadrat.operators.pagination import follow_pagination

    # Invented link table: A -> B -> A is a cycle, C links to a page never saved.
    links = spark.createDataFrame(
        [("A", False, 3, "B"), ("B", False, 2, "A"), ("C", False, 1, "D"), ("E", False, 0, None),
         ("F", True, 0, None), ("G", False, 4, "H"), ("H", False, 4, "I"), ("I", False, 4, "J"), ("J", False, 4, None)],
        "url string, html_null boolean, n_cards int, next_url string",
    )
    seeds = spark.createDataFrame([("A",), ("C",), ("E",), ("F",), ("G",), ("Z",)], "base_url string")
    rows = {(r["base_url"], r["page_no"]): (r["url"], r["stop_reason"])
            for r in follow_pagination(seeds, links).collect()}
    assert rows == {
        ("A", 1): ("A", None), ("A", 2): ("B", "cycle"),
        ("C", 1): ("C", None), ("C", 2): ("D", "missing_page"),
        ("E", 1): ("E", "no_cards"), ("F", 1): ("F", "missing_page"),
        ("G", 1): ("G", None), ("G", 2): ("H", None), ("G", 3): ("I", None), ("G", 4): ("J", "last_page"),
        ("Z", 1): ("Z", "missing_page"),
    }
    capped = {(r["base_url"], r["page_no"]): r["stop_reason"] for r in follow_pagination(seeds, links, 2).collect()}
    assert capped[("G", 2)] == "max_pages" and ("G", 3) not in capped


def test_merging_a_batch_twice_changes_nothing(spark, case):
    from kvadrat.session import new_run_path

    tables, ref = case
    crawl_obs = listing_jobs.attribute_observations(spark, tables)
    cutoff = sorted(ref.snaps)[len(ref.snaps) // 2]
    path = new_run_path(spark, "state-test")
    listing_jobs.merge_into_state(spark, path, crawl_obs.where(f"snapshot_id <= {cutoff}"))
    once = rows_of(listing_jobs.merge_into_state(spark, path, crawl_obs.where(f"snapshot_id > {cutoff}")))
    twice = rows_of(listing_jobs.merge_into_state(spark, path, crawl_obs.where(f"snapshot_id > {cutoff}")))
    assert once == twice == _sorted(ref.state_rows())


def test_crawl_counts(spark, case):
    tables, ref = case
    assert_same_rows(rows_of(listing_jobs.crawl_counts(spark, tables)), _sorted(ref.crawl_count_rows()))


def test_approx_counts_within_stated_error(spark, case):
    from pyspark.sql import functions as F

    tables, ref = case
    exact = {}
    for c in ref.listing_cards:
        exact.setdefault(c["base_url"], set()).add(c["item_url"])
    approx = {r["base_url"]: r["approx_urls"] for r in listing_jobs.approx_distinct_listings_per_search(spark, tables).collect()}
    assert set(approx) == set(exact)
    for base, urls in exact.items():
        n = len(urls)
        assert approx[base] == n if n < 100 else abs(approx[base] - n) <= 0.05 * n
    daily = listing_jobs.approx_daily_fetched_urls(spark, tables)
    snaps = spark.read.parquet(f"{tables}/page_snapshots.parquet")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    truth = {r["day"]: (r["u"], r["s"]) for r in snaps.groupBy(day.alias("day")).agg(
        F.countDistinct("url").alias("u"), F.countDistinct("snapshot_id").alias("s")).collect()}
    got = {r["day"]: (r["approx_urls"], r["snapshots"]) for r in daily.collect()}
    assert set(got) == set(truth)
    for d, (u, s) in truth.items():
        assert got[d][1] == s
        assert got[d][0] == u if u < 100 else abs(got[d][0] - u) <= 0.05 * u


def test_latest_card_per_listing(spark, case):
    tables, ref = case
    assert_same_rows(rows_of(listing_jobs.latest_card_per_listing(spark, tables)), _sorted(ref.latest_card_rows()))


def test_repeated_cards(spark, case):
    tables, ref = case
    assert_same_rows(rows_of(listing_jobs.repeated_cards(spark, tables)), _sorted(ref.repeated_card_rows()))


def test_cards_with_details(spark, case):
    tables, ref = case
    assert_same_rows(rows_of(listing_jobs.cards_with_details(spark, tables)), _sorted(ref.cards_with_details_rows()))


def test_attribute_key_catalog(spark, case):
    tables, ref = case
    assert_same_rows(rows_of(listing_jobs.attribute_key_catalog(spark, tables)), _sorted(ref.key_catalog_rows()))


def test_listings_profile(spark, case):
    tables, ref = case
    assert_same_rows(rows_of(listing_jobs.listings_profile(spark, tables)), _sorted(ref.profile_rows()))


def test_search_detail_coverage(spark, case):
    tables, ref = case
    assert_same_rows(rows_of(listing_jobs.search_detail_coverage(spark, tables)), _sorted(ref.coverage_rows()))
