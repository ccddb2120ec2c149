"""Markers that locate data on the classifieds site's saved pages.

Generated class names change whenever the site is rebuilt, so they live here
as configuration rather than in the extraction code.  ``Layout()`` holds the
markers of the current site; pass another instance to read a different one.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    # Result page: one card element per listing.
    card_tag: str = "div"
    card_attr: tuple[str, str] = ("data-marker", "item")
    # Card fields, each the first descendant carrying the attribute.
    title_attr: tuple[str, str] = ("itemprop", "name")
    price_attr: tuple[str, str] = ("itemprop", "price")
    price_value_attr: str = "content"
    address_attr: tuple[str, str] = ("data-marker", "item-address")
    link_tag: str = "a"
    link_attr: tuple[str, str] = ("itemprop", "url")
    date_attr: tuple[str, str] = ("data-marker", "item-date")
    # Next-page anchor: exact class string and aria-label.
    next_class: str = "pager-item-a1 pager-arrow-b2 pager-link-c3"
    next_label: str = "Следующая страница"
    # Detail page blocks.
    premises_attr: tuple[str, str] = ("data-marker", "item-view/item-params")
    building_class: str = "bldg-params-Q2w8"
    map_class: str = "item-map-wrap-P4zc item-map-open-M1n0"
    map_lat_attr: str = "data-map-lat"
    map_lon_attr: str = "data-map-lon"
    # Attribute items inside the blocks and their labels (class tokens).
    item_token: str = "params-list__item-k3Q9"
    label_token: str = "label-plain-x7Tm"
    # Unit removed from values when items are read as delimited text.
    area_unit: str = "м²"
    # Attribute that holds a listing's floor area.
    area_key: str = "Общая площадь"


DEFAULT_LAYOUT = Layout()
