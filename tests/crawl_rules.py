"""A plain-Python, single-process statement of the listing rules, used by the
tests as an independent check of the Spark jobs on small tables.

It shares only the per-page field extraction with the library (whose own
rules are tested separately on hand-written pages); everything the jobs do
with Spark (latest snapshots, chains, validation, merging, last write wins,
runs) is restated here row by row.
"""

from __future__ import annotations

from collections import defaultdict
from urllib.parse import urljoin

import pyarrow.parquet as pq

from kvadrat.functions.page_fields import extract_page
from kvadrat.layout import DEFAULT_LAYOUT


def _strip(s):
    return None if s is None else s.strip()


def _label(s):
    return s.strip().replace(":", "").strip()


class CrawlRules:
    def __init__(self, tables_dir: str, max_pages: int = 1000):
        rows = pq.read_table(f"{tables_dir}/page_snapshots.parquet").to_pylist()
        self.snaps = {}
        for r in rows:
            self.snaps.setdefault(r["snapshot_id"], r)
        self.fields = {sid: extract_page(r["html"], DEFAULT_LAYOUT) for sid, r in self.snaps.items()}
        searches = pq.read_table(f"{tables_dir}/saved_searches.parquet").to_pylist()
        self.bases = sorted({s["base_url"] for s in searches if s["base_url"] is not None})
        self.max_pages = max_pages
        self._build()

    def _key(self, sid):
        r = self.snaps[sid]
        return (r["fetched_at"], sid)

    def _build(self):
        by_url = defaultdict(list)
        for sid, r in self.snaps.items():
            by_url[r["url"]].append(sid)
        self.latest = {url: max(sids, key=self._key) for url, sids in by_url.items()}
        self.by_url = by_url
        # chains
        self.chain = []
        for base in self.bases:
            url, page_no, visited = base, 1, [base]
            while True:
                sid = self.latest.get(url)
                f = self.fields.get(sid) if sid is not None else None
                nxt = None
                if sid is None or self.snaps[sid]["html"] is None:
                    reason = "missing_page"
                elif f["n_cards"] == 0:
                    reason = "no_cards"
                else:
                    nxt = None if f["next_href"] is None else urljoin(url, f["next_href"])
                    if nxt is None:
                        reason = "last_page"
                    elif nxt in visited:
                        reason = "cycle"
                    elif page_no >= self.max_pages:
                        reason = "max_pages"
                    else:
                        reason = None
                self.chain.append((base, page_no, url, reason))
                if reason is not None:
                    break
                url, page_no = nxt, page_no + 1
                visited.append(url)
        # cards on chain pages
        self.chain_cards = []
        for base, page_no, url, _ in self.chain:
            sid = self.latest.get(url)
            if sid is None:
                continue
            for pos, c in enumerate(self.fields[sid]["cards"], start=1):
                card = dict(title=_strip(c["title"]), price=c["price"], address=_strip(c["address"]),
                            href=c["href"], date=_strip(c["date"]))
                reason = next((r for r, k in [("no_title", "title"), ("no_price", "price"), ("no_address", "address"),
                                              ("no_link", "href"), ("no_date", "date")] if card[k] is None), None)
                item_url = None if card["href"] is None else urljoin(base, card["href"])
                self.chain_cards.append(dict(base_url=base, page_no=page_no, card_pos=pos, reason=reason,
                                             item_url=item_url, page_sid=sid, **card))
        self.listing_cards = [c for c in self.chain_cards if c["reason"] is None]
        item_urls = {c["item_url"] for c in self.listing_cards}
        # detail snapshots
        self.validation = {}
        self.entries = {}
        for url in item_urls:
            for sid in self.by_url.get(url, []):
                f = self.fields[sid]
                html = self.snaps[sid]["html"]
                if html is None:
                    reason = "no_page"
                elif not f["has_premises"]:
                    reason = "no_premises"
                elif not f["has_building"]:
                    reason = "no_building"
                elif not f["has_map"]:
                    reason = "no_map"
                else:
                    reason = None
                both = f["has_premises"] and f["has_building"]
                bad = sum(1 for i in f["items"] if i["bad"]) if both else 0
                self.validation[sid] = (url, reason, bad)
                if reason is None:
                    seq = [(_label(i["label"]), _strip(i["value"])) for i in f["items"] if not i["bad"]]
                    seq += [("lat", f["map_lat"]), ("lon", f["map_lon"])]
                    merged = {}
                    for pos, (k, v) in enumerate(seq, start=1):
                        merged.pop(k, None)
                        merged[k] = (v, pos)
                    self.entries[sid] = merged
        # observations and state
        self.observations = []
        for sid, merged in self.entries.items():
            r = self.snaps[sid]
            for k, (v, pos) in merged.items():
                self.observations.append((r["url"], k, v, r["fetched_at"], sid, pos))
        per_key = defaultdict(list)
        for o in self.observations:
            per_key[(o[0], o[1])].append(o)
        self.state = {}
        self.history = []
        self.changes = []
        for (url, key), obs in per_key.items():
            obs.sort(key=lambda o: (o[3], o[4]))
            last = obs[-1]
            self.state[(url, key)] = (last[2], last[3], last[4])
            runs = []
            for o in obs:
                if not runs or runs[-1][0][2] != o[2]:
                    runs.append([o])
                else:
                    runs[-1].append(o)
            for i, run in enumerate(runs):
                nxt = runs[i + 1][0][3] if i + 1 < len(runs) else None
                self.history.append((url, key, run[0][4], run[0][2], run[0][3], nxt))
            if len(obs) >= 2 and len(runs) > 1:
                self.changes.append((url, key, obs[0][2], obs[-1][2], len(runs) - 1))

    def crawl_count_rows(self):
        valid_urls = {url for sid, (url, reason, _b) in self.validation.items() if reason is None}
        out = []
        for base in self.bases:
            rows = [r for r in self.chain if r[0] == base]
            cards = [c for c in self.chain_cards if c["base_url"] == base]
            valid = [c for c in cards if c["reason"] is None]
            out.append((base, len(rows), len(cards), len(valid),
                        sum(1 for c in valid if c["item_url"] in valid_urls), rows[-1][3]))
        return out

    def latest_card_rows(self):
        by_url = {}
        for c in self.listing_cards:
            by_url.setdefault(c["item_url"], []).append(c)
        out = []
        for url, cs in by_url.items():
            best = max(cs, key=lambda c: (self._key(c["page_sid"]), -c["card_pos"]))
            out.append((url, best["title"], best["price"], best["address"], best["date"], len(cs),
                        len({c["base_url"] for c in cs})))
        return out

    def repeated_card_rows(self):
        by_url = {}
        for c in self.listing_cards:
            by_url.setdefault(c["item_url"], []).append(c)
        out = []
        for url, cs in by_url.items():
            if len(cs) < 2:
                continue
            first = min(cs, key=lambda c: (c["base_url"], c["page_no"], c["card_pos"]))
            out.append((url, len(cs), len({(c["base_url"], c["page_no"]) for c in cs}),
                        len({c["base_url"] for c in cs}), first["base_url"], first["page_no"], first["card_pos"]))
        return out

    def cards_with_details_rows(self):
        counts = {}
        for c in self.listing_cards:
            counts[c["item_url"]] = counts.get(c["item_url"], 0) + 1
        out = []
        for url, n in counts.items():
            sids = self.by_url.get(url, [])
            n_valid = sum(1 for sid in sids if self.validation[sid][1] is None)
            status = "no_snapshot" if not sids else ("invalid" if n_valid == 0 else "ok")
            out.append((url, n, len(sids), n_valid, status))
        return out

    def key_catalog_rows(self):
        first = {}
        for url, key, value, fetched, sid, pos in self.observations:
            k = (fetched, sid)
            if key not in first or k < first[key]:
                first[key] = k
        out = []
        keys = {k for (_u, k) in self.state}
        lowered = {}
        for k in keys:
            lowered[k.lower()] = lowered.get(k.lower(), 0) + 1
        for key in keys:
            holders = [(u, v) for (u, k), (v, _f, _s) in self.state.items() if k == key]
            out.append((key, len(holders), sum(1 for _u, v in holders if v is not None),
                        first[key][0], first[key][1], lowered[key.lower()] > 1))
        return out

    def profile_rows(self):
        table = self.listing_table_rows()
        n = len(table)
        names = ["item_url", "base_url", "page_no", "card_pos", "title", "price", "address", "date"]
        out = [(c, sum(1 for r in table if r[i] is not None), n) for i, c in enumerate(names)]
        keys = {k for r in table for k in r[8]}
        out += [(k, sum(1 for r in table if r[8].get(k) is not None), n) for k in keys]
        return out

    def coverage_rows(self):
        status = {r[0]: r[4] for r in self.cards_with_details_rows()}
        per = {}
        for c in self.listing_cards:
            per.setdefault(c["base_url"], set()).add(c["item_url"])
        return [(b, len(u), sum(status[x] == "ok" for x in u), sum(status[x] == "invalid" for x in u),
                 sum(status[x] == "no_snapshot" for x in u)) for b, u in per.items()]

    def price_history_rows(self):
        pages = {(base, url) for base, _n, url, _r in self.chain}
        seen = {}
        for base, url in pages:
            for sid in self.by_url.get(url, []):
                fetched = self.snaps[sid]["fetched_at"]
                for c in self.fields[sid]["cards"]:
                    fields = [_strip(c["title"]), c["price"], _strip(c["address"]), c["href"], _strip(c["date"])]
                    if any(v is None for v in fields):
                        continue
                    k = (urljoin(base, c["href"]), c["price"])
                    lo, hi, sids = seen.get(k, (fetched, fetched, set()))
                    seen[k] = (min(lo, fetched), max(hi, fetched), sids | {sid})
        return [(u, p, lo, hi, len(sids)) for (u, p), (lo, hi, sids) in seen.items()]

    # -- tables in job column order ----------------------------------------
    def chain_rows(self):
        return self.chain

    def listing_card_rows(self):
        return [(c["base_url"], c["page_no"], c["card_pos"], c["title"], c["price"], c["address"],
                 c["item_url"], c["date"]) for c in self.listing_cards]

    def validation_rows(self):
        return [(sid, url, self.snaps[sid]["fetched_at"], reason, bad)
                for sid, (url, reason, bad) in self.validation.items()]

    def state_rows(self):
        return [(u, k, v, f, s) for (u, k), (v, f, s) in self.state.items()]

    def listing_table_rows(self):
        urls = {u for (u, _k) in self.state}
        out = []
        for url in urls:
            sightings = [c for c in self.listing_cards if c["item_url"] == url]
            first = min(sightings, key=lambda c: (c["base_url"], c["page_no"], c["card_pos"]))
            latest = max(sightings, key=lambda c: (self._key(c["page_sid"]), -c["card_pos"]))
            attrs = {k: v for (u, k), (v, _f, _s) in self.state.items() if u == url}
            out.append((url, first["base_url"], first["page_no"], first["card_pos"], latest["title"],
                        latest["price"], latest["address"], latest["date"], attrs))
        return out
