"""Tests for CSV and JSON file sources. Malformed contents are synthetic test data."""

import csv
import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal, collect_rows
from tillworks.feeds import CHECKOUTS
from tillworks.sources.json_files import read_daily_arrays

FIRST, SECOND, THIRD = (date(2026, 3, day) for day in (7, 8, 9))


def file_split_conf(max_partition_bytes: str) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": max_partition_bytes,
        "spark.sql.files.maxPartitionNum": "3",
    }


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("id bigint, name string")


CSV_CASES = {
    "mixed_ends": (["id,name\r\n1,a\n2,b\n3,c\r\n"], [(1, "a"), (2, "b"), (3, "c")]),
    "lf_header": (["\ufeff\nid,name\n1,a\r\n\r\n2,\r\n"], [(1, "a"), (2, None)]),
    "crlf_in_a_cell": (
        ['id,name\r\n1,"a\r\nb"\r\n', 'id,name\n2,"a\r\nb"\n3,"a\nb"'],
        [(1, "a\r\nb"), (2, "a\r\nb"), (3, "a\nb")],
    ),
    "line_of_spaces": (["id,name\n1,a\n  \n"], [("1", "a"), ("  ", None)]),
    "header_again": (
        ["id,name\n1,a\nid,name\n", "id,name"],
        [("1", "a"), ("id", "name")],
    ),
    "header_in_a_cell": (
        ['id,name\n1,"\nid,name\n"\nid,name\n'],
        [("1", "\nid,name\n"), ("id", "name")],
    ),
    "irregular_lines": (
        ['id,name\n1,5" nail\n2,"a\nb"\n3,6"\n4\n5,b,c\n6,"c\nd"\n'],
        [(1, '5" nail'), (2, "a\nb"), (3, '6"'), (4, None), (5, "b"), (6, "c\nd")],
    ),
}


def test_read_daily_arrays_derives_partition_date_from_path(spark, tmp_path):
    record = {
        "user_id": " u ",
        "checkout_time": "2026-03-08T02:30:00",
        "total_value": 20,
    }
    (tmp_path / f"{FIRST}.json").write_text(json.dumps([record, record, {}], indent=2))
    (tmp_path / f"ds={SECOND}").mkdir()
    (tmp_path / f"ds={SECOND}" / "a.json").write_text("[]")
    (tmp_path / f"ds={SECOND}" / "b.json").write_text('[{"total_value": null}]')
    (tmp_path / f"{THIRD}.json").write_text("outside the range")
    actual_df = read_daily_arrays(spark, str(tmp_path), CHECKOUTS.schema, FIRST, SECOND)
    assert_rows_equal(
        actual_df.select(*record, "ds"),
        [(" u ", datetime(2026, 3, 8, 2, 30), 20.0, FIRST)] * 2
        + [(None, None, None, FIRST), (None, None, None, SECOND)],
    )


@pytest.mark.parametrize("folder", [None, " ", "{}/absent", "{}"])
def test_missing_day_raises_only_in_strict_mode(spark, tmp_path, folder):
    args = spark, folder and folder.format(tmp_path), CHECKOUTS.schema, FIRST, FIRST
    assert collect_rows(read_daily_arrays(*args, strict=False)) == []
    with pytest.raises(FileNotFoundError, match=str(FIRST)):
        read_daily_arrays(*args)


@pytest.mark.parametrize("strict", [True, False])
@pytest.mark.parametrize("text", ['[{"user_id": "u"}', "{}", "[] []", ""])
def test_malformed_daily_file_always_raises(spark, tmp_path, text, strict):
    (tmp_path / f"{FIRST}.json").write_text(text)
    with pytest.raises(Exception, match="Not a JSON array of objects"):
        collect_rows(
            read_daily_arrays(
                spark, str(tmp_path), CHECKOUTS.schema, FIRST, FIRST, strict=strict
            )
        )
