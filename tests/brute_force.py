"""Plain-Python statements of the loader rules, row by row, to test the Spark plans against.

They read the tables with pyarrow and apply the rules in a loop exactly as a
reader would state them; they are deliberately simple and slow.
"""

from __future__ import annotations

import json
import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

ARRIVAL = ("batch_id", "search_key", "start_index", "position")


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def _join(xs):
    return ",".join(x for x in (xs or []) if x is not None)


def flatten(row: dict) -> dict:
    v = row.get("volumeInfo") or {}
    s = row.get("saleInfo") or {}
    ids = v.get("industryIdentifiers") or []
    rm = v.get("readingModes") or {}
    lp = s.get("listPrice") or {}
    rp = s.get("retailPrice") or {}
    il = v.get("imageLinks") or {}

    def d(x, default):
        return default if x is None else x

    return {
        "book_id": row.get("id"),
        "book_title": d(v.get("title"), "N/A"),
        "book_subtitle": d(v.get("subtitle"), ""),
        "book_authors": _join(v.get("authors")),
        "book_description": d(v.get("description"), ""),
        "industryIdentifiers": ",".join(
            f"{e['type']}:{e['identifier']}"
            for e in ids
            if e is not None and e.get("type") is not None and e.get("identifier") is not None
        ),
        "text_readingModes": d(rm.get("text"), False),
        "image_readingModes": d(rm.get("image"), False),
        "pageCount": d(v.get("pageCount"), 0),
        "categories": _join(v.get("categories")),
        "language": d(v.get("language"), ""),
        "imageLinks": d(il.get("thumbnail"), ""),
        "ratingsCount": d(v.get("ratingsCount"), 0),
        "averageRating": d(v.get("averageRating"), 0.0),
        "country": d(s.get("country"), ""),
        "saleability": d(s.get("saleability"), ""),
        "isEbook": d(s.get("isEbook"), False),
        "amount_listPrice": lp.get("amount"),
        "currencyCode_listPrice": lp.get("currencyCode"),
        "amount_retailPrice": rp.get("amount"),
        "currencyCode_retailPrice": rp.get("currencyCode"),
        "buyLink": d(s.get("buyLink"), ""),
        "year": d(v.get("publishedDate"), "").split("-")[0],
        "_bad_identifier": any(
            e is None or e.get("type") is None or e.get("identifier") is None for e in ids
        ),
    }


def cents(x) -> Decimal | None:
    if x is None:
        return None
    return Decimal(repr(float(x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def reason(f: dict) -> str | None:
    if f["book_id"] is None:
        return "null_id"
    if len(f["book_title"]) > 255:
        return "title_too_long"
    if len(f["year"]) > 4:
        return "year_too_long"
    if any(not (-(2**31) <= f[c] <= 2**31 - 1) for c in ("pageCount", "ratingsCount")):
        return "int_out_of_range"
    if abs(cents(f["averageRating"])) > Decimal("9.99"):
        return "rating_out_of_range"
    for c in ("amount_listPrice", "amount_retailPrice"):
        if f[c] is not None and abs(cents(f[c])) > Decimal("99999999.99"):
            return "price_out_of_range"
    for c in ("book_subtitle", "book_authors", "book_description", "industryIdentifiers", "categories",
              "imageLinks", "buyLink"):
        if len(f[c].encode("utf-8")) > 65535:
            return "text_too_long"
    for c, n in (("language", 10), ("country", 10), ("currencyCode_listPrice", 10),
                 ("currencyCode_retailPrice", 10), ("saleability", 50)):
        if f[c] is not None and len(f[c]) > n:
            return "text_too_long"
    if f["_bad_identifier"]:
        return "bad_identifier"
    return None


def _order_key(r):
    return tuple(r[k] for k in ARRIVAL)


def upsert(books: list[dict], landed: list[dict]) -> dict[str, dict]:
    """Apply flattened landed rows (dicts with arrival keys) to the catalog in arrival order."""
    cat = {b["book_id"]: dict(b) for b in books}
    for r in sorted(landed, key=_order_key):
        f = r["flat"]
        if reason(f) is not None:
            continue
        row = {k: v for k, v in f.items() if not k.startswith("_")}
        row["averageRating"] = cents(row["averageRating"])
        row["amount_listPrice"] = cents(row["amount_listPrice"])
        row["amount_retailPrice"] = cents(row["amount_retailPrice"])
        bid = row["book_id"]
        if bid not in cat:
            row["search_key"] = None
            cat[bid] = row
        else:
            for c in ("book_title", "book_authors", "averageRating", "ratingsCount"):
                cat[bid][c] = row[c]
    return cat


def volumes_landed(tables_dir: str) -> list[dict]:
    return [dict({k: r[k] for k in ARRIVAL}, flat=flatten(r)) for r in table(tables_dir, "volumes")]


def page_items(pages: list[dict]) -> list[tuple]:
    """Kept (batch_id, search_key, start_index, position, id, item) by the stop rules."""
    uniq = {}
    for p in pages:
        uniq.setdefault((p["batch_id"], p["search_key"], p["start_index"]), p)
    groups: dict = {}
    for (b, t, s), p in uniq.items():
        groups.setdefault((b, t), {})[s] = p
    out = []
    for (b, t), by_start in groups.items():
        kept, offset = [], 0
        while offset in by_start:
            p = by_start[offset]
            if p["status"] is None or p["body"] is None:
                kept = []
                break
            try:
                body = json.loads(p["body"])
            except ValueError:
                kept = []
                break
            if p["status"] != 200:
                break
            items = body.get("items", []) if isinstance(body, dict) else []
            kept.append((offset, items))
            if len(items) < p["max_results"] or offset + p["max_results"] >= 1000:
                break
            offset += p["max_results"]
        for s, items in kept:
            for i, it in enumerate(items):
                iid = it.get("id") if isinstance(it, dict) else None
                out.append((b, t, s, i, None if iid is None else str(iid), it))
    return out
