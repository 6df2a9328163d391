"""Schemas, type conversions and validation rules for the four retail entities."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillworks.functions.columns import all_of
from tillworks.functions.conversions import (
    fold_text,
    to_date,
    to_double,
    to_int,
    trim_text,
)


@dataclass(frozen=True)
class ColumnType:
    """A column's conversion for raw values, and the type that uploads are validated against."""

    convert: Callable[[Column], Column]
    upload_type: str


TEXT = ColumnType(trim_text, "string")
EMAIL = ColumnType(fold_text, "string")
LABEL = ColumnType(lambda cell: cell, "string")
NUMBER = ColumnType(to_double, "double")
COUNT = ColumnType(to_int, "bigint")
DATE = ColumnType(to_date, "date")


@dataclass(frozen=True, eq=False)
class Entity:
    """The schema and validation rules of a retail entity.

    Attributes:
        ids: the primary key, followed by any foreign keys. None may be null.
        cells: the non-key columns, in file order.
        positive: columns that must be greater than 0 after conversion.
        non_negative: columns that must be at least 0 after conversion.
    """

    name: str
    ids: tuple[str, ...]
    cells: Mapping[str, ColumnType]
    positive: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.ids[0]

    @property
    def columns(self) -> list[str]:
        return [*self.ids, *self.cells]

    @property
    def raw_schema(self) -> StructType:
        """The schema for lossless ingestion: IDs as longs and all other columns as strings."""
        id_fields = [StructField(name, LongType()) for name in self.ids]
        return StructType(
            id_fields + [StructField(name, StringType()) for name in self.cells]
        )

    @property
    def upload_types(self) -> dict[str, str]:
        """The required type of each column in an uploaded file."""
        non_key_types = {
            name: col_type.upload_type for name, col_type in self.cells.items()
        }
        return dict.fromkeys(self.ids, "bigint") | non_key_types

    def is_valid(self, get_column: Callable[[str], Column] = col) -> Column:
        """Return whether a converted row passes the value checks. Null values do not pass.

        ``get_column`` resolves values by name when they are not top-level columns.
        """
        checks = [get_column(name) > 0 for name in self.positive]
        return all_of(checks + [get_column(name) >= 0 for name in self.non_negative])


CUSTOMERS = Entity(
    "customers",
    ids=("customer_id",),
    cells={
        "customer_name": TEXT,
        "email": EMAIL,
        "city": TEXT,
        "state": TEXT,
        "country": TEXT,
    },
)
PRODUCTS = Entity(
    "products",
    ids=("product_id",),
    cells={
        "product_name": TEXT,
        "category": TEXT,
        "subcategory": TEXT,
        "price": NUMBER,
        "cost": NUMBER,
    },
    non_negative=("price", "cost"),
)
ORDERS = Entity(
    "orders",
    ids=("order_id", "customer_id", "product_id"),
    cells={
        "order_date": DATE,
        "quantity": COUNT,
        "discount": NUMBER,
        "order_amount": NUMBER,
    },
    positive=("quantity",),
    non_negative=("order_amount",),
)
PAYMENTS = Entity(
    "payments",
    ids=("payment_id", "order_id"),
    cells={
        "payment_date": DATE,
        "amount": NUMBER,
        "payment_method": LABEL,
        "payment_status": LABEL,
    },
    non_negative=("amount",),
)

ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS, PAYMENTS)

# Audit columns: when a row was loaded into bronze, and when it was cleaned into silver.
INGESTED_AT = "_ingestion_timestamp"
PROCESSED_AT = "silver_processed_at"
