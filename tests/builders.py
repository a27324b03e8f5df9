"""Small hand-built retail tables for fixture tests (all names and ids are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfspark.sources.schemas import RAW_SCHEMAS
from shelfspark.sources.tables import Tables


def D(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def M(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def store(store_id, fmt="EXPRESS", size=100, opening="2020-01-01", country="CR", region="Central", name=None):
    return (store_id, name or f"Store {store_id}", country, region, fmt, size, D(opening) if opening else None)


def product(item_id, category="CAT", vendor="V1", cost=1, name=None):
    return (item_id, name or f"Item {item_id}", category, vendor, M(cost) if cost is not None else None)


class Sales:
    """Collects headers and lines; each ``sale`` call adds one transaction."""

    def __init__(self):
        self.headers: list[tuple] = []
        self.lines: list[tuple] = []
        self._n = 0

    def sale(self, store_id, day, lines, status="COMPLETED", customer=None, card=None, total=None, tid=None):
        self._n += 1
        tid = tid or f"T{self._n:05d}"
        card = (customer is not None) if card is None else card
        line_sum = sum(M(q or 0) * M(p) for _, q, p, _ in [(i, q, p, pr) for i, q, p, pr in lines])
        self.headers.append((tid, store_id, customer, D(day), M(total) if total is not None else M(line_sum),
                             card, status))
        for k, (item, qty, price, promo) in enumerate(lines):
            self.lines.append((f"{tid}-{k}", tid, item, qty, M(price), promo))
        return tid


def tables(spark, stores=(), products=(), sales: Sales | None = None, vendors=(("V1", "Vendor 1", "A", "CR"),),
           promotions=(), cost_changes=(), sale_events=()) -> Tables:
    sales = sales or Sales()
    data = {"stores": list(stores), "products": list(products), "vendor_master": list(vendors),
            "store_promotions": list(promotions), "cost_changes": list(cost_changes),
            "transactions": sales.headers, "transaction_items": sales.lines, "sale_events": list(sale_events)}
    return Tables(**{k: spark.createDataFrame(v, RAW_SCHEMAS[k]) for k, v in data.items()})
