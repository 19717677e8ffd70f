"""CLI tests, run in the shared test Spark session."""

import uuid
from datetime import datetime

import pytest

from spokehouse.cli import main
from spokehouse.datasets import LINES
from spokehouse.registry import all_jobs
from spokehouse.session import RECOMMENDED_SETTINGS
from tests.tables import (
    make_valid_tables,
    make_tables_with_orphan,
    write_csv_folder,
    write_tables,
)

TOP_COLOR_LINE = "|2023     |Red  |28.5000|"


@pytest.fixture(autouse=True)
def settings_restored_afterwards(configure):
    configure(RECOMMENDED_SETTINGS)


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(all_jobs())


@pytest.fixture
def target(tmp_path):
    return [
        "--schema",
        f"cli_{uuid.uuid4().hex}",
        "--location",
        str(tmp_path / "tables"),
    ]


@pytest.mark.parametrize(("quantity", "status"), [("3", 0), ("3 pcs", 3)])
def test_strict_refresh_exit_code_reflects_validation_result(
    tmp_path, target, capsys, quantity, status
):
    tables = make_valid_tables()
    tables[LINES.name][0]["OrderQty"] = quantity
    assert (
        main(["refresh", write_csv_folder(tmp_path, tables), "--strict", *target])
        == status
    )
    assert (TOP_COLOR_LINE in capsys.readouterr().out) == (status == 0)


@pytest.mark.parametrize(
    ("tables", "status"), [(make_valid_tables(), 0), (make_tables_with_orphan(), 3)]
)
def test_offer_publishes_only_when_keys_are_valid(
    tmp_path, target, capsys, tables, status
):
    assert main(["offer", write_csv_folder(tmp_path, tables), *target]) == status
    assert (TOP_COLOR_LINE in capsys.readouterr().out) == (status == 0)


def test_salvage_output_is_queryable_by_location(tmp_path, target, capsys):
    assert (
        main(
            ["salvage", write_csv_folder(tmp_path, make_tables_with_orphan()), *target]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "|sales_order_detail|no_order|1 " in stdout and TOP_COLOR_LINE in stdout

    assert (
        main(["run", "color_revenue_ranking", "--location", str(tmp_path / "tables")])
        == 0
    )
    assert "|24.5000 " in capsys.readouterr().out


def test_downstream_steps_require_only_warehouse_location(tmp_path, capsys):
    def run_cli(*arguments):
        target = [
            "--schema",
            f"cli_{uuid.uuid4().hex}",
            "--location",
            str(tmp_path / "tables"),
        ]
        assert main([*arguments, *target]) == 0
        return capsys.readouterr().out

    change = {
        "update_id": 1,
        "changed_at": datetime(2026, 1, 1),
        "ProductID": "1",
        "Color": "Tan",
    }
    exports = write_tables(
        tmp_path / "exports", **make_valid_tables(), product_updates=[change]
    )
    run_cli("refresh", exports, "--parquet", "--stop-after", "store")
    run_cli("run", "publish_product")
    run_cli("run", "publish_orders")
    assert TOP_COLOR_LINE in run_cli("run", "top_color_by_year")
    assert "|Bikes" in run_cli("run", "avg_leadtime_by_category")
    run_cli("land", exports)
    assert "|2023-12-29" in run_cli("run", "lead_time_with_holidays")
    assert "|Tan" in run_cli("update", exports, "--bucketing", "10x4")
    assert "|archived_rows" in run_cli("archive", "2024-01-01")
    assert "|stopped" in run_cli("log")


def test_run_accepts_job_parameters_and_writes_output(spark, tmp_path):
    folder = write_tables(tmp_path, **make_valid_tables())
    output = str(tmp_path / "result")
    options = ["--set", "share=1", "--output", output]
    assert main(["run", "consistent_order_sample", folder, *options]) == 0
    assert spark.read.parquet(output).count() == 2


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("consistent_order_sample unread --set share=half", "must be a float"),
        ("consistent_order_sample unread --set size=1", "has no parameter"),
        ("consistent_order_sample unread --schema s", "keeps no tables"),
        ("consistent_order_sample", "or the --schema of a load"),
        ("store_products --schema s", "needs a folder of exports"),
    ],
)
def test_run_rejects_invalid_job_options(arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(["run", *arguments.split()])
