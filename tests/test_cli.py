import json

import pytest

from tallyflow import catalog
from tallyflow.cli import main
from tallyflow.sources.outbox import ParquetOutbox
from tests.shop import (
    CITY_LEADERS,
    COUNTRY_LEADER,
    TABLE_SALES,
    Shop,
    make_pending_sales_df,
)
from tests.support import collect_sorted_rows


def read_printed_records(capsys):
    return [
        tuple(json.loads(line).values())
        for line in capsys.readouterr().out.splitlines()
    ]


def test_ingestion_and_processing_as_separate_commands(spark, tmp_path, capsys):
    shop = Shop(spark, tmp_path)
    source_args = [
        f"--table={tmp_path}/table",
        f"--inbox={shop.inbox}",
        f"--feed={shop.feed.as_uri()}",
    ]
    common_args = [f"--state={tmp_path}/state", f"--log={tmp_path}/log"]
    output_arg = f"--output={tmp_path}"
    common_args += ["--lineage-namespace=coast", "--lineage-producer=urn:coast"]
    main(["ingest", *source_args, *common_args])
    for _ in range(2):
        main(["process", *common_args, output_arg])

    lineage_df = spark.read.json(f"{tmp_path}/state/lineage")
    assert (
        collect_sorted_rows(lineage_df, "job_namespace", "producer")
        == [("coast", "urn:coast")] * 6
    )
    progress_df = spark.read.parquet(f"{tmp_path}/state/processing/progress")
    assert collect_sorted_rows(
        progress_df.filter("metric = 'stream_backlog_rows'"), "sample_value"
    ) == [(0,), (0,)]
    assert collect_sorted_rows(
        progress_df.filter("metric = 'stream_state_rows'"), "sample_value"
    ) == [(19,), (19,)]

    main(["top-sales-per-city", output_arg])
    assert read_printed_records(capsys) == CITY_LEADERS
    main(["top-salesman-country", output_arg])
    assert read_printed_records(capsys) == [COUNTRY_LEADER[1:]]


def test_load_is_idempotent(spark, folder):
    long_city_sale = ("t7", "x" * 121, "Bo", "1", "DB")
    make_pending_sales_df(spark, [*TABLE_SALES, long_city_sale]).drop(
        "published"
    ).write.parquet(f"{folder}/in")
    for _ in range(2):
        main(
            [
                "load",
                f"{folder}/in",
                f"--table={folder}/table",
                f"--quarantine={folder}/bad",
            ]
        )
        assert collect_sorted_rows(
            ParquetOutbox(spark, f"{folder}/table").read()
        ) == collect_sorted_rows(make_pending_sales_df(spark))
    rejected_df = spark.read.parquet(f"{folder}/bad/batch=0")
    assert collect_sorted_rows(rejected_df, "sale_id", "broken_rules") == [
        ("t7", ["long_city"])
    ]


def test_run_requires_a_source(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--state=state", "--output=output"])
    assert "--inbox" in capsys.readouterr().err


def test_report_accepts_parameters(spark, odd_tables, folder):
    override_args = ["--set", "percentage=100", "--set", "allow_override=false"]
    main(
        [
            "report",
            "rollout_cohorts",
            "--data",
            odd_tables,
            *override_args,
            "--save",
            f"{folder}/out",
        ]
    )
    report_df = spark.read.parquet(f"{folder}/out")
    assert set(collect_sorted_rows(report_df, "reason")) == {
        ("percentage rollout 100%",)
    }


def test_all_reports_are_listed(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.discover_queries())
