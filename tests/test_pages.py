"""Page extraction rules on small hand-written pages.

All pages below are made up for the tests; they imitate the markers of the
classifieds site but carry invented values.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest

from kvadrat import schemas
from kvadrat.layout import DEFAULT_LAYOUT
from kvadrat.operators import cards, details, snapshots
from kvadrat.plans import listing_jobs

TS = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def card(title='<h3 itemprop="name">Офис, 20 м²</h3>', price='<meta itemprop="price" content="1000">',
         address='<div data-marker="item-address"><span>ул. Лесная, 5</span><span>Город</span></div>',
         link='<a itemprop="url" href="/c/ofis_1?context=x">', date='<div data-marker="item-date">1 мая 2026</div>'):
    return f'<div data-marker="item">{link}{title}</a>{price}{address}{date}<p>text</div>'


def page(*cards_html, extra=""):
    return "<html><head><script>var s='<div data-marker=\"item\">';</script></head><body>" + "".join(cards_html) + extra


def parsed_of(spark, pages):
    rows = [(i + 1, url, html, 200, TS) for i, (url, html) in enumerate(pages)]
    df = spark.createDataFrame(rows, schemas.PAGE_SNAPSHOTS)
    return snapshots.parse_snapshots(df)


def test_card_fields_are_cleaned_and_joined(spark):
    html = page(card(address='<div data-marker="item-address"><p>Elm St, 4</p><p>Town</p></div>',
                     title='<h3 itemprop="name">\n\xa0 Склад &amp; офис \xa0\n</h3>'))
    rows = cards.page_cards(parsed_of(spark, [("https://s.example/list", html)])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["address"] == "Elm St, 4Town"
    assert r["title"] == "Склад & офис"
    assert r["price"] == "1000"
    assert r["href"] == "/c/ofis_1?context=x"
    assert r["reason"] is None


def test_script_markup_is_not_a_card(spark):
    parsed = parsed_of(spark, [("https://s.example/list", page())]).collect()
    assert parsed[0]["n_cards"] == 0


@pytest.mark.parametrize("kwargs, reason", [
    ({"title": ""}, "no_title"),
    ({"price": '<meta itemprop="price">'}, "no_price"),
    ({"price": ""}, "no_price"),
    ({"address": ""}, "no_address"),
    ({"link": '<a itemprop="url">'}, "no_link"),
    ({"date": ""}, "no_date"),
    ({"title": '<h3 itemprop="name"></h3>'}, None),
])
def test_card_reasons(spark, kwargs, reason):
    rows = cards.page_cards(parsed_of(spark, [("https://s.example/list", page(card(**kwargs)))])).collect()
    assert rows[0]["reason"] == reason
    if kwargs.get("title") == '<h3 itemprop="name"></h3>':
        assert rows[0]["title"] == ""


def test_unclosed_tags_do_not_merge_cards(spark):
    html = page(card(), card(link='<a itemprop="url" href="/c/2">'), extra="<p>tail")
    rows = sorted(cards.page_cards(parsed_of(spark, [("https://s.example/l", html)])).collect(),
                  key=lambda r: r["card_pos"])
    assert [r["href"] for r in rows] == ["/c/ofis_1?context=x", "/c/2"]


def test_next_link_exact_class_and_label(spark):
    look_alike = '<a class="pager-item-a1 pager-arrow-b2" aria-label="Следующая страница" href="/wrong">x</a>'
    real = '<a class="pager-item-a1 pager-arrow-b2 pager-link-c3" aria-label="Следующая страница" href="?p=2">x</a>'
    parsed = parsed_of(spark, [("https://s.example/r/list?p=1", page(card(), extra=look_alike + real))])
    links = cards.next_page_links(parsed).collect()
    assert links[0]["next_url"] == "https://s.example/r/list?p=2"


def detail_page(premises_items, building_items, map_div=True, lat=' data-map-lat="55.1"', lon=' data-map-lon="49.2"'):
    def block(items):
        return "<ul>" + "".join(items) + "</ul>"
    html = '<div data-marker="item-view/item-params">' + block(premises_items) + "</div>"
    html += '<div class="bldg-params-Q2w8">' + block(building_items) + "</div>"
    if map_div:
        html += f'<div class="item-map-wrap-P4zc item-map-open-M1n0"{lat}{lon}></div>'
    return "<html><body>" + html


def item(label, value):
    return f'<li class="params-list__item-k3Q9"><span class="label-plain-x7Tm">{label}</span>{value}</li>'


def test_detail_attributes_and_merge_order(spark):
    html = detail_page(
        [item("Общая площадь: ", " 45 м²\n"), item("Этаж:", "2 из 5"), item("lat:", "premises-lat")],
        [item("Этаж : ", "3"), '<li class="params-list__item-k3Q9">no label</li>',
         '<li class="params-list__item-k3Q9"><span class="label-plain-x7Tm">Tag:</span><b>x</b></li>'],
    )
    parsed = parsed_of(spark, [("https://s.example/item/1", html)])
    valid = details.valid_details(parsed)
    attrs = {(r["block"], r["pos"]): (r["key"], r["value"]) for r in details.detail_attributes(valid).collect()}
    assert attrs[("premises", 1)] == ("Общая площадь", "45 м²")
    assert attrs[("building", 1)] == ("Этаж", "3")
    assert ("building", 2) not in attrs and ("building", 3) not in attrs
    validation = details.detail_page_validation(parsed).collect()[0]
    assert validation["reason"] is None and validation["bad_items"] == 2
    merged = details.merged_detail_attributes(valid).collect()[0]["attrs"]
    assert merged["Этаж"] == "3"
    assert merged["lat"] == "55.1" and merged["lon"] == "49.2"
    assert merged["Общая площадь"] == "45 м²"


def test_detail_reasons(spark):
    pages = [
        ("https://s.example/a", "<html><body>removed"),
        ("https://s.example/b", detail_page([], [], map_div=False)),
        ("https://s.example/c", '<div data-marker="item-view/item-params"></div>'),
        ("https://s.example/d", detail_page([], [], lat="")),
    ]
    parsed = parsed_of(spark, pages)
    got = {r["url"]: r["reason"] for r in details.detail_page_validation(parsed).collect()}
    assert got == {"https://s.example/a": "no_premises", "https://s.example/b": "no_map",
                   "https://s.example/c": "no_building", "https://s.example/d": None}
    merged = details.merged_detail_attributes(details.valid_details(parsed)).collect()[0]["attrs"]
    assert merged == {"lat": None, "lon": "49.2"}


def test_delimited_premises_params(spark):
    html = detail_page(
        [item("Area: ", "45 м²"), '<li class="params-list__item-k3Q9">Hours: 9:00</li>',
         '<li class="params-list__item-k3Q9">no colon here</li>', item("Area:", "50 м²")],
        [],
    )
    parsed = parsed_of(spark, [("https://s.example/item/2", html)])
    got = {r["key"]: r["value"] for r in details.delimited_premises_params(parsed).collect()}
    assert got == {"Area": "50", "Hours": "9:00"}


def test_malformed_links_reject_the_card_and_end_the_chain(spark, tmp_path):
    base = "https://s.example/list"
    more = '<a class="pager-item-a1 pager-arrow-b2 pager-link-c3" aria-label="Следующая страница" href="{}">x</a>'
    pages = [(base, page(card(link='<a itemprop="url" href="//[bad/x">'), card(), extra=more.format("?p=2"))),
             (base + "?p=2", page(card(), extra=more.format("//[bad/x")))]
    rows = [(i, url, html, 200, TS) for i, (url, html) in enumerate(pages)]
    spark.createDataFrame(rows, schemas.PAGE_SNAPSHOTS).write.parquet(f"{tmp_path}/page_snapshots.parquet")
    spark.createDataFrame([(base, "Town", "office")], schemas.SAVED_SEARCHES).write.parquet(f"{tmp_path}/saved_searches.parquet")
    got = listing_jobs.listing_cards(spark, str(tmp_path), out_dir=f"{tmp_path}/out").collect()
    assert sorted((r["page_no"], r["card_pos"]) for r in got) == [(1, 2), (2, 1)]
    rejected = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert [(r["page_no"], r["card_pos"], r["reason"]) for r in rejected] == [(1, 1, "bad_link")]
    chain = listing_jobs.pagination_chains(spark, str(tmp_path)).collect()
    assert sorted((r["page_no"], r["stop_reason"]) for r in chain) == [(1, None), (2, "last_page")]
    links = {(r["page_no"], r["card_pos"]): r["item_url"] for r in listing_jobs.resolved_card_links(spark, str(tmp_path)).collect()}
    assert len(links) == 3 and links[1, 1] is None
    assert listing_jobs.listing_price_history(spark, str(tmp_path)).where("item_url IS NULL").count() == 0


def test_pages_are_parsed_a_few_at_a_time():
    # Thousands of pages can come at once; their fields must not all be held together.
    n = 2 * snapshots.PAGES_AT_ONCE + 1
    pages = pa.RecordBatch.from_pydict({
        "snapshot_id": pa.array(range(n), pa.int64()), "url": ["u"] * n, "fetched_at": pa.array([0] * n, pa.timestamp("us", "UTC")),
        "status": pa.array([200] * n, pa.int32()), "html": ["<p>x</p>", None, " "] * (n // 3) + ["<p>"] * (n % 3)})
    parts = list(snapshots.parsed_batches([pages], DEFAULT_LAYOUT))
    assert [p.num_rows for p in parts] == [snapshots.PAGES_AT_ONCE] * 2 + [1]
    assert [i for p in parts for i in p["snapshot_id"].to_pylist()] == list(range(n))
