"""The three clickstream feeds, as defined by the feed service."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True, eq=False)
class Feed:
    """A clickstream feed definition. Stored records also have ``ds``, their extract date.

    Attributes:
        endpoint: the API path for this feed.
        time: the name of the event time field.
        envelope_keys: the keys for its record array in all-feeds envelopes. Bundles use the first.
        ranges: the inclusive bounds of its numeric fields.
        labels: the allowed values of its categorical fields.
    """

    name: str
    endpoint: str
    time: str
    envelope_keys: tuple[str, ...]
    fields: Mapping[str, DataType]
    ranges: Mapping[str, tuple[int, int]]
    labels: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.fields.items()]
        )

    @property
    def bundle_key(self) -> str:
        return self.envelope_keys[0]


# The service's endpoints, field names, value ranges and allowed labels.
LOGINS = Feed(
    "logins",
    endpoint="loginUsers",
    time="login_time",
    envelope_keys=("login_users",),
    fields={
        "user_id": StringType(),
        "login_time": TimestampNTZType(),
        "device": StringType(),
        "browser": StringType(),
        "referrer": StringType(),
        "session_duration": IntegerType(),
        "geo_location": StringType(),
        "is_new_user": BooleanType(),
    },
    ranges={"session_duration": (30, 600)},
    labels={
        "device": ("mobile", "desktop", "tablet"),
        "browser": ("Chrome", "Firefox", "Safari", "Edge"),
        "referrer": ("google", "direct", "social", "email_campaign", "ad"),
        "geo_location": ("US", "IN", "UK", "CA", "DE"),
    },
)
VIEWS = Feed(
    "views",
    endpoint="productUsers",
    time="view_time",
    envelope_keys=("product_users", "product_page_users"),
    fields={
        "user_id": StringType(),
        "view_time": TimestampNTZType(),
        "product_id": LongType(),
        "time_on_page": IntegerType(),
        "scroll_depth_percent": IntegerType(),
        "clicked_recommendations": IntegerType(),
        "added_to_wishlist": BooleanType(),
        "added_to_cart": BooleanType(),
    },
    ranges={
        "time_on_page": (5, 180),
        "scroll_depth_percent": (10, 100),
        "clicked_recommendations": (0, 5),
    },
)
CHECKOUTS = Feed(
    "checkouts",
    endpoint="checkoutUsers",
    time="checkout_time",
    envelope_keys=("checkout_users",),
    fields={
        "user_id": StringType(),
        "checkout_time": TimestampNTZType(),
        "items_in_cart": IntegerType(),
        "total_value": DoubleType(),
        "payment_method": StringType(),
        "coupon_used": BooleanType(),
        "abandoned_cart": BooleanType(),
    },
    ranges={"items_in_cart": (1, 4), "total_value": (20, 500)},
    labels={"payment_method": ("card", "upi", "netbanking", "cod")},
)
ALL_FEEDS_ENDPOINT = "getAll"
DEFAULT_EXTRACT_LIMIT = 50

FEEDS = (LOGINS, VIEWS, CHECKOUTS)


class FeedTables(NamedTuple):
    """One DataFrame of records for each of the three feeds."""

    logins: DataFrame
    views: DataFrame
    checkouts: DataFrame

    def items(self) -> list[tuple[Feed, DataFrame]]:
        return list(zip(FEEDS, self, strict=True))
