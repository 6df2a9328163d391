"""Small edge-case input tables with nulls, duplicates, ties, boundary values and malformed text.

All data is synthetic. Ids are drawn from narrow ranges to force collisions, and the first id in
each range is drawn about a third of the time to simulate a hot key.
"""

import json
import random
from datetime import date, datetime, timedelta

from tillworks.entities import ENTITIES, Entity
from tillworks.feeds import CHECKOUTS, FEEDS, LOGINS, VIEWS, Feed

TEXT_VALUES = [
    "Ann",
    "ann",
    " Ann ",
    "\tAnn",
    "Ann ",
    "Éva",
    "Ｚ",
    "😀",
    "a,b",
    'a"b',
    " ",
    None,
]
EMAILS = [
    *(f"m{n}@x.test" for n in range(60)),
    " M1@X.test ",
    "É@x.test",
    "é@x.test",
    "-",
    None,
]
NUMBERS = ["5", "12.99", "20.5", "0.1", "0.2", "300", "7.25"]
UNPARSEABLE_NUMBERS = ["12,99", "$5", "1.5d", " ", None]
EDGE_CASE_NUMBERS = [
    "0",
    "-4",
    " 8 ",
    "\t9\n",
    "1.299e+01",
    "+.5",
    "5.",
    *UNPARSEABLE_NUMBERS,
]
QUANTITIES = ["1", "2", "3", "2147483647"]
EDGE_CASE_QUANTITIES = [
    "3.7",
    "0.5",
    "0",
    "-1",
    "two",
    "2147483648",
    "1e1",
    "NaN",
    "Infinity",
    None,
]
DATES = [
    "2025-03-04",
    "2025-03-11",
    "2025-06-30",
    "2025-09-30",
    "2025-10-01",
    "2025-12-04",
]
EDGE_CASE_DATES = [
    *(
        "2025",
        "2025-7",
        " 2025-03-05 ",
        "2025-03-04T09:00",
        "2025-03-04 x",
        "2026-01-01",
    ),
    *("1970-01-01", "04/03/2025", "2025-02-30", "tbd", None),
]
PAYMENT_METHODS = ["card", "upi", "cod", "CARD", " upi ", None]
PAYMENT_STATUSES = [
    "paid",
    "paid",
    "failed",
    "failed",
    "refunded",
    "pending",
    " Paid",
    "FAILED",
    None,
]

# Timestamps just before midnight and just before New York's spring DST gap.
BASE_TIMESTAMPS = [
    datetime(2025, 12, 5, 23, 50),
    datetime(2025, 11, 30, 23, 59),
    datetime(2026, 3, 8, 1, 55),
]
# Differences between these offsets fall on or next to the funnel delay and session thresholds.
OFFSET_SECONDS = [
    0,
    1,
    59,
    60,
    359,
    360,
    599,
    600,
    601,
    900,
    960,
    961,
    1800,
    2761,
    2762,
    4562,
    9000.5,
]
FIRST_DAY = date(2025, 12, 14)

# Cases that random generation rarely produces: a double-charged order, an order paid in two equal
# instalments, and an upload that becomes valid once its first orders file is resent.
RARE_CASES = {
    "raw_products": [(90, "Pen", "Office", "Ink", "5", "2")],
    "raw_orders": [
        (9000 + n, 1, 90, "2025-12-04", "1", "0", str(5 * n)) for n in (1, 2)
    ],
    "raw_payments": [
        (9000 + n, 9001 + n % 2, "2025-12-04", "5", "upi", "paid") for n in range(4)
    ],
    "csv_files": [
        (900, 90, "orders", datetime(2026, 1, 15), "order_id\nnone"),
        *(
            (
                901 + n,
                90,
                entity.name,
                datetime(2026, 1, 16),
                f"{entity.key}\n1\n2,3\n4",
            )
            for n, entity in enumerate(ENTITIES)
        ),
    ],
}


class _RandomDataGenerator(random.Random):
    def mostly(self, common_values: list, edge_cases: list):
        return self.choice(edge_cases if self.random() < 0.2 else common_values)

    def key(self, max_id: int) -> int | None:
        return self.choices([None, 1, self.randint(1, max_id)], [1, 8, 15])[0]

    def day(self, n_days: int = 9) -> date:
        return FIRST_DAY + timedelta(
            days=self.choice([n for n in range(n_days) if n != 2])
        )

    def moment(self) -> datetime:
        return self.choice(BASE_TIMESTAMPS) + timedelta(
            seconds=self.choice(OFFSET_SECONDS)
        )

    def with_repeats(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 10)


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    row_counts = {"customers": 80, "products": 40, "orders": 900, "payments": 700}
    rows_by_table = {
        f"raw_{name}": rng.with_repeats(
            [_generate_raw_row(rng, name) for _ in range(n_rows)]
        )
        for name, n_rows in row_counts.items()
    }
    for name, n_rows in (("orders", 200), ("customers", 80)):
        updates = [(*_generate_raw_row(rng, name), rng.day(4)) for _ in range(n_rows)]
        rows_by_table[f"{name[:-1]}_updates"] = rng.with_repeats(updates)
    for feed in FEEDS:
        records = [
            (*_generate_record(rng, feed).values(), rng.day()) for _ in range(150)
        ]
        rows_by_table[f"feed_{feed.name}"] = rng.with_repeats(records)
    rows_by_table["csv_files"] = [_generate_upload(rng, i) for i in range(120)]
    rows_by_table["feed_responses"] = [_generate_response(rng, i) for i in range(70)]
    rows_by_table["feed_envelopes"] = [_generate_envelope(rng, i) for i in range(60)]
    for name, rows in RARE_CASES.items():
        rows_by_table[name] += rows
    return rows_by_table


def _generate_raw_row(rng: _RandomDataGenerator, entity_name: str) -> tuple:
    texts = rng.choices(TEXT_VALUES, k=3)
    numbers = [rng.mostly(NUMBERS, EDGE_CASE_NUMBERS) for _ in range(2)]
    raw_date = rng.mostly(DATES, EDGE_CASE_DATES)
    quantity = rng.mostly(QUANTITIES, EDGE_CASE_QUANTITIES)
    if entity_name == "customers":
        return rng.key(40), rng.choice(TEXT_VALUES), rng.choice(EMAILS), *texts
    if entity_name == "products":
        return rng.key(8), *texts, *numbers
    if entity_name == "orders":
        return rng.key(1500), rng.key(40), rng.key(8), raw_date, quantity, *numbers
    method_and_status = rng.choice(PAYMENT_METHODS), rng.choice(PAYMENT_STATUSES)
    return rng.key(1500), rng.key(300), raw_date, numbers[0], *method_and_status


def _generate_record(rng: _RandomDataGenerator, feed: Feed) -> dict:
    record = dict.fromkeys(feed.fields)
    record |= {name: rng.random() < 0.6 for name in record}
    record |= {
        name: rng.mostly(valid_labels, [" ad", "é\\\n"])
        for name, valid_labels in feed.labels.items()
    }
    for name, (low, high) in feed.ranges.items():
        record[name] = rng.choice([low - 1, low, high, high + 1])
    record["user_id"] = rng.mostly([f"user_{rng.key(12)}"], ["USER_1", "user_1 "])
    record[feed.time] = rng.moment()
    if feed is VIEWS:
        record["product_id"] = rng.key(10)
    if feed is CHECKOUTS:
        record["total_value"] = rng.choice([0.1, 0.2, -0.3, 20.0, 500.01, -480.0])
    return {
        name: None if rng.random() < 0.06 else value for name, value in record.items()
    }


def _generate_upload(rng: _RandomDataGenerator, file_id: int) -> tuple:
    entity = rng.choice(ENTITIES)
    arrived_at = datetime(2026, 1, 15) + timedelta(
        seconds=rng.choice([0, 1, 300, 301, 302])
    )
    entity_name = rng.mostly([entity.name], [entity.name, entity.name.upper()])
    content = rng.mostly(
        [_generate_csv_text(rng, entity)], ["", "\r\n", ",".join(entity.columns)]
    )
    return file_id, rng.key(12) or 0, entity_name, arrived_at, content


def _generate_csv_text(rng: _RandomDataGenerator, entity: Entity) -> str:
    header = rng.sample(entity.columns, len(entity.columns) - rng.randint(0, 1))
    header += rng.mostly([[]], [["note"], ["Note", "note"], header[:1]])
    edge_cases = [
        "007",
        "+7",
        "3000000000",
        "9" * 19,
        "2026-01-31 14:05:09",
        "2026-01-31",
    ]
    lines = [",".join(header)]
    for _ in range(rng.randint(1, 4)):
        row = dict(
            zip(entity.columns, _generate_raw_row(rng, entity.name), strict=True)
        )
        line = ",".join(
            _format_csv_cell(rng.mostly([row.get(column)], edge_cases))
            for column in header
        )
        lines.append(
            rng.mostly([line], ["", line + ",x", "1", line + ',"open', '"' + line[:1]])
        )
    return rng.choice(["\n", "\r\n"]).join(rng.choice([lines, ["", *lines, ""]]))


def _format_csv_cell(value) -> str:
    text = "" if value is None else str(value).replace("\n", "")
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text


def _generate_json_records(rng: _RandomDataGenerator, feed: Feed) -> list[dict]:
    records = []
    for _ in range(rng.randint(0, 4)):
        record = _generate_record(rng, feed)
        timestamp = rng.moment().isoformat(timespec="seconds")
        record[feed.time] = rng.mostly([timestamp], ["soon", None])
        record |= rng.mostly(
            [{}], [{"more": {"user_id": [1]}}, dict.fromkeys(feed.ranges, "n/a")]
        )
        records.append(
            dict(rng.sample(list(record.items()), len(record) - rng.randint(0, 1)))
        )
    return records + records[:1]


def _generate_response(rng: _RandomDataGenerator, response_id: int) -> tuple:
    feed = rng.choice(FEEDS)
    payload = json.dumps(
        _generate_json_records(rng, feed), indent=rng.choice([None, 2])
    )
    malformed_bodies = [
        payload[:-1],
        payload + payload,
        "{}",
        "[1]",
        "[null]",
        "[[]]",
        "[{'a': 1}]",
        "",
        None,
    ]
    failures = [(500, payload), (None, None), (200, rng.choice(malformed_bodies))]
    status, body = rng.mostly([(200, payload)], failures)
    return (
        response_id,
        feed.name,
        rng.day(5),
        rng.randint(1, 3),
        rng.moment(),
        status,
        body,
    )


def _generate_envelope(rng: _RandomDataGenerator, envelope_id: int) -> tuple:
    malformed_records = [
        None,
        3,
        "[1]",
        {"a": [1]},
        [None, 1, [2], "{}", {"user_id": "user_1"}],
    ]
    envelope = {
        key: rng.mostly([_generate_json_records(rng, feed)], malformed_records)
        for feed in FEEDS
        for key in (*feed.envelope_keys, LOGINS.bundle_key.upper())
        if rng.random() < 0.8
    }
    payload = json.dumps(envelope, indent=rng.choice([None, 2]))
    body = rng.mostly(
        [payload], [payload[:-1], payload + "}", f"[{payload}]", "null", ""]
    )
    date_bounds = (rng.choice([None, rng.moment().date()]) for _ in range(2))
    limit = rng.choice([None, 0, -1, 1, 7, 2**31 - 1])
    run_at = rng.choice(BASE_TIMESTAMPS) + timedelta(seconds=rng.choice([0, 0.5, 600]))
    return envelope_id, run_at, *date_bounds, limit, body
