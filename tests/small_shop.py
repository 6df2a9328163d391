"""A synthetic retail dataset, small enough to verify every result by hand."""

import csv
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from tillworks.entities import ENTITIES

CUSTOMERS = [
    (1, " Ada ", " ADA@Example.com ", " Pune", "MH ", " IN "),
    (1, "Zed", "z@example.com", "Pune", "MH", "IN"),
    (2, "Bo", None, "Leeds", "WY", "UK"),
    (3, 'Cy "the\nThird", Jr', "c@example.com", "Köln", "NW", "DE"),
    (None, "Di", "d@example.com", "Reno", "NV", "US"),
]
PRODUCTS = [
    (10, " Pen ", " Office ", "Ink", "5", "2"),
    (11, "Gift", None, "Promo", "0", "0"),
    (12, "Lamp", "Home", "Light", "30", "-1"),
    (13, "Mug", "Home", "Cup", "abc", "1"),
]
ORDERS = [
    (100, 1, 10, "2024-01-01", "2", "0.1", "10"),
    (100, 1, 10, "2024-01-01", "2", "0.1", "10"),
    (101, 2, 10, "2024-01-01", "2.9", "0", "20"),
    (102, 1, 11, "unknown", "1", "0", "0"),
    (103, 9, 10, "2024-01-02", "1", "0", "5"),
    (104, 1, 12, "2024-01-02", "1", "0", "30"),
    (105, 2, 10, "2024-01-02", "0.5", "0", "5"),
    (105, 2, 10, "2024-01-02", "3", "0", "15"),
    (106, None, 10, "2024-01-02", "1", "0", "5"),
    (106, 2, 10, "2024-01-02", "1", "0", "5"),
]
PAYMENTS = [
    (1, 100, "2024-01-01", "10", "card", "failed"),
    (2, 100, "2024-01-01", "10", "card", "paid"),
    (3, 101, "2024-01-01", "12", "upi", "paid"),
    (4, 101, "2024-01-02", "8", "upi", "paid"),
    (5, 104, "2024-01-02", "30", "card", "paid"),
    (6, 999, "2024-01-02", "7", "cod", "paid"),
    (7, 106, "2024-01-02", "-5", "cod", "paid"),
]

TABLES = {
    "raw_customers": CUSTOMERS,
    "raw_products": PRODUCTS,
    "raw_orders": ORDERS,
    "raw_payments": PAYMENTS,
}
EXPECTED_DAILY_SALES = [
    (None, 1, 1, 0.0, 0.0),
    (date(2024, 1, 1), 2, 4, 30.0, 15.0),
    (date(2024, 1, 2), 1, 1, 5.0, 5.0),
]


def write_csv_inputs(root: Path) -> str:
    """Write the dataset as the retail pipeline's four input CSV files."""
    for entity in ENTITIES:
        write_csv(root, entity.name, [entity.columns, *TABLES[f"raw_{entity.name}"]])
    return str(root)


def write_csv(root: Path, name: str, rows: Sequence[Sequence]) -> None:
    """Write one entity's CSV file, overwriting it if it exists."""
    entity_dir = root / "raw" / name
    entity_dir.mkdir(parents=True, exist_ok=True)
    with open(entity_dir / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows(rows)
