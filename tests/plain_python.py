"""Standard-library reference implementation of order file parsing and cleaning."""

import csv
import io
import math
import statistics
from collections import Counter
from datetime import datetime
from fractions import Fraction

from tallymill.functions.text import MISSING_MARKERS
from tallymill.schemas import ORDER_COLUMNS


def parse_csv(body: str) -> tuple[list[str], list[list[str]]]:
    reader = csv.reader(io.StringIO(body.removeprefix("\ufeff"), newline=""))
    header, *records = [fields for fields in reader if fields] or [[]]
    return header, records


def parse_order_fields(body: str) -> list[tuple]:
    """Return the six order fields of each record in a CSV file."""
    header, records = parse_csv(body)
    record_dicts = (
        {
            name: value
            for name, value in zip(header, fields)
            if value not in ("", *MISSING_MARKERS)
        }
        for fields in records
    )
    return [tuple(map(record.get, ORDER_COLUMNS)) for record in record_dicts]


def number(raw: str | None) -> float | None:
    try:
        value = float(raw)
    except (TypeError, ValueError):
        return None
    return (
        value
        if math.isfinite(value) and raw.strip().isascii() and "_" not in raw
        else None
    )


def is_valid_order_date(raw: str | None) -> bool:
    try:
        datetime.fromisoformat((raw or "").strip().replace("/", "-"))
    except ValueError:
        return False
    return True


def compute_expected_load_result(body: str) -> tuple:
    """Compute the expected result of loading a single file in isolation."""
    records = parse_order_fields(body)
    if set(ORDER_COLUMNS) - set(parse_csv(body)[0]):
        return ("rejected", len(records), 0, None, None, 0.0)
    valid_rows = [
        (number(row[4]), number(row[5]))
        for row in records
        if is_valid_order_date(row[1])
    ]
    quantities = [q if q is not None and q > 0 else None for q, _ in valid_rows]
    prices = [p if p is not None and p >= 0 else None for _, p in valid_rows]
    quantity_fill = statistics.median([q for q in quantities if q is not None] or [1.0])
    price_fill = statistics.median([p for p in prices if p is not None] or [0.0])
    total_cents = sum(
        round(
            round(quantity_fill if q is None else q)
            * (price_fill if p is None else p)
            * 100
        )
        for q, p in zip(quantities, prices)
    )
    return (
        "loaded",
        len(records),
        len(valid_rows),
        quantity_fill,
        price_fill,
        total_cents / 100,
    )


def compute_expected_product_sales(bodies: list[str]) -> list[tuple]:
    """Compute the expected product report for the given order files using exact fractions."""
    sales, quantities = Counter(), Counter()
    for *_, product, quantity, price in (
        fields for body in bodies for fields in parse_order_fields(body)
    ):
        quantity, price = (
            0 if number(raw) is None else Fraction(raw.strip())
            for raw in (quantity, price)
        )
        sales[product] += quantity * price
        quantities[product] += quantity
    ranked = sorted(
        sales.keys() - {None}, key=lambda product: (-sales[product], product)
    )
    return [
        (p, rank, round(float(sales[p]), 2), float(quantities[p]), int(quantities[p]))
        for rank, p in enumerate(ranked)
    ]
