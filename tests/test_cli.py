"""Tests for the CLI, run in-process with the shared test SparkSession."""

from functools import partial
from pathlib import Path

import pytest

from tests import small_shop, stand_in
from tests.support import assert_rows_equal
from tillworks import cli
from tillworks.catalog import QUERIES


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed.keys() == QUERIES.keys()


def test_readme_documents_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []


def test_query_writes_parquet_to_output_dir(spark, shop, tmp_path):
    cli.main(["query", "daily_sales", shop, "--out", f"{tmp_path}/out"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"), small_shop.EXPECTED_DAILY_SALES
    )


def test_query_accepts_only_declared_parameters(spark, shop, tmp_path, capsys):
    cli.main(
        [
            "query",
            "customer_rfm",
            shop,
            "--set",
            "day=2024-01-02",
            "--out",
            f"{tmp_path}/out",
        ]
    )
    recency_df = spark.read.parquet(f"{tmp_path}/out").select(
        "customer_id", "recency_days"
    )
    assert_rows_equal(recency_df, [(1, 1), (2, 1)])
    with pytest.raises(SystemExit):
        cli.main(["query", "customer_rfm", shop, "--set", "k=3"])
    assert "no parameter k" in capsys.readouterr().err


def test_query_without_storage_rejects_root_option(shop, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "daily_sales", shop, "--root", "anywhere"])
    assert "takes no --root" in capsys.readouterr().err


def test_census_counts_records_per_json_key(spark, tmp_path):
    (tmp_path / "all.json").write_text(
        '{\n  "login_users": [{}, {}],\n  "note": "none"\n}'
    )
    cli.main(["census", f"{tmp_path}/all.json", "--out", f"{tmp_path}/out"])
    counts_df = spark.read.parquet(f"{tmp_path}/out").drop("path")
    assert_rows_equal(counts_df, [("login_users", 2), ("note", None)])


def test_retail_pipeline_loads_csv_files_into_warehouse(spark, tmp_path):
    root = small_shop.write_csv_inputs(tmp_path)
    target = f"{tmp_path}/warehouse"
    cli.main(["retail-run", root, "--retries", "0"])
    cli.main(["export-gold", root, target, "--files", "1"])
    cli.main(["export-silver", root, target])
    assert_rows_equal(
        spark.read.parquet(f"{target}/daily_sales"), small_shop.EXPECTED_DAILY_SALES
    )
    assert spark.read.parquet(f"{target}/silver_orders").count() == 4


@pytest.mark.parametrize(
    ("command", "stored"), [("ingest-feeds", "bundles"), ("snapshot", "snapshots")]
)
def test_feed_commands_read_credentials_from_environment(
    spark, tmp_path, monkeypatch, command, stored
):
    # Fake token, used only in this test.
    token = "Bearer not-a-real-token"
    monkeypatch.setenv(cli.AUTHORIZATION_ENV_VAR, token)
    stub_transport = partial(cli.HttpTransport, opener=stand_in.opener(tmp_path))
    monkeypatch.setattr(cli, "HttpTransport", stub_transport)
    cli.main([command, str(tmp_path), "--url", "http://feeds.invalid"])
    assert {
        request["authorization"] for request in stand_in.read_logged_requests(tmp_path)
    } == {token}
    assert spark.read.json(f"{tmp_path}/{stored}").count() == 1
