"""Per-page field extraction, run inside Arrow batches by ``parse_snapshots``.

One pass over a page yields everything any listing job needs from it: the
cards of a result page, its next-page link, and the blocks, attribute items
and map coordinates of a detail page.  Values are returned raw (as written,
with entities decoded); cleaning rules that Spark can express are applied
later as column expressions.
"""

from __future__ import annotations

from ..layout import Layout
from .html_tree import Element, parse_html


def _has(attr: tuple[str, str]):
    name, value = attr
    return lambda el: el.attrs.get(name) == value


def _card_fields(card: Element, layout: Layout) -> dict:
    title = card.find(_has(layout.title_attr))
    price = card.find(_has(layout.price_attr))
    address = card.find(_has(layout.address_attr))
    link_name, link_value = layout.link_attr
    link = card.find(lambda el: el.tag == layout.link_tag and el.attrs.get(link_name) == link_value)
    date = card.find(_has(layout.date_attr))
    return {
        "title": None if title is None else title.text(),
        "price": None if price is None else price.get(layout.price_value_attr),
        "address": None if address is None else address.text(),
        "href": None if link is None else link.get("href"),
        "date": None if date is None else date.text(),
    }


def _block_items(block: Element, block_name: str, layout: Layout) -> list[dict]:
    """Attribute items of one block; unreadable items are flagged, not dropped."""
    out = []
    items = block.find_all(lambda el: el.tag == "li" and el.has_class_token(layout.item_token))
    for pos, item in enumerate(items, start=1):
        label = item.find(lambda el: el.tag == "span" and el.has_class_token(layout.label_token))
        last = item.children[-1] if item.children else None
        if label is None or type(last) is not str:
            out.append({"block": block_name, "pos": pos, "label": None, "value": None, "bad": True})
        else:
            out.append({"block": block_name, "pos": pos, "label": label.text(), "value": last, "bad": False})
    return out


def _delimited_items(block: Element, layout: Layout) -> list[dict]:
    """Items of the premises block read as colon-delimited text (raw parts)."""
    out = []
    items = block.find_all(lambda el: el.tag == "li" and el.has_class_token(layout.item_token))
    for pos, item in enumerate(items, start=1):
        out.append({"pos": pos, "texts": item.text_nodes()})
    return out


def extract_page(html: str | None, layout: Layout) -> dict:
    """All selector results of one saved page (``html`` may be null)."""
    empty = {
        "n_cards": 0, "cards": [], "has_next": False, "next_href": None,
        "has_premises": False, "has_building": False, "has_map": False,
        "map_lat": None, "map_lon": None, "items": [], "delimited": [],
    }
    if html is None:
        return empty
    root = parse_html(html)
    card_name, card_value = layout.card_attr
    cards: list[Element] = []
    next_anchor = premises = building = map_el = None
    for el in root.iter_elements():
        tag = el.tag
        attrs = el.attrs
        if tag == layout.card_tag and attrs.get(card_name) == card_value:
            cards.append(el)
        if tag == "a" and next_anchor is None:
            if attrs.get("class") == layout.next_class and attrs.get("aria-label") == layout.next_label:
                next_anchor = el
        if tag == "div":
            if premises is None and attrs.get(layout.premises_attr[0]) == layout.premises_attr[1]:
                premises = el
            cls = attrs.get("class")
            if building is None and cls == layout.building_class:
                building = el
            if map_el is None and cls == layout.map_class:
                map_el = el
    out = dict(empty)
    out["n_cards"] = len(cards)
    out["cards"] = [_card_fields(c, layout) for c in cards]
    if next_anchor is not None:
        out["has_next"] = True
        out["next_href"] = next_anchor.get("href")
    out["has_premises"] = premises is not None
    out["has_building"] = building is not None
    out["has_map"] = map_el is not None
    if map_el is not None:
        out["map_lat"] = map_el.get(layout.map_lat_attr)
        out["map_lon"] = map_el.get(layout.map_lon_attr)
    items = []
    if premises is not None:
        items.extend(_block_items(premises, "premises", layout))
        out["delimited"] = _delimited_items(premises, layout)
    if building is not None:
        items.extend(_block_items(building, "building", layout))
    out["items"] = items
    return out
