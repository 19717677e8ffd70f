"""Tests for streaming recovery from mid-batch failures and for late or out-of-order data."""

import uuid
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.crosscheck import load_statements
from spokehouse.datasets import HEADERS, LINES, PRODUCTS
from spokehouse.plans.analysis import TOP_COLORS
from spokehouse.plans.layers import Layers
from spokehouse.registry import all_jobs
from spokehouse.sources.warehouse import Warehouse
from spokehouse.streaming import runner
from spokehouse.streaming.orphans import ORPHANS, OrphanDetector
from spokehouse.streaming.pairing import PAIRED_LINES, pair_lines_with_headers
from spokehouse.streaming.runner import catch_up
from spokehouse.streaming.totals import stream_feed_quality, track_top_colors
from tests.support import assert_same_table, create_df, query, collect_sorted_rows
from tests.tables import arrow_table, make_valid_tables, write_tables

STREAM_JOBS = [name for name in all_jobs() if name.startswith("stream_")]
STREAMED_TABLES = {
    "stream_current_order_lines": [LINES.feed],
    "stream_feed_quality": [HEADERS.feed],
    "stream_join_lines_to_orders": [LINES.feed, HEADERS.feed],
    "stream_land_inbox": ["inbox_files"],
    "stream_orphan_lines": [LINES.feed, HEADERS.feed],
    "stream_store_products": [PRODUCTS.name],
    "stream_top_color_by_year": [LINES.name],
}
START = datetime(2026, 1, 31, 23, 30)


class StreamHarness:
    """Writes test rows for an export table to a directory and exposes it as a Parquet stream."""

    def __init__(self, spark, base_dir, table):
        self._table = table
        self._folder = base_dir / table
        self._numbers = count()
        self._folder.mkdir()
        schema = from_arrow_schema(
            arrow_table(table, []).schema, prefer_timestamp_ntz=True
        )
        self.stream = spark.readStream.schema(schema).parquet(str(self._folder))

    def deliver(self, *rows):
        path = self._folder / f"{next(self._numbers)}.parquet"
        pq.write_table(arrow_table(self._table, list(rows)), path)


def upsert(update_id: int, order: int | None, minutes: float) -> dict:
    timestamp = START + timedelta(minutes=minutes)
    metadata = {
        "update_id": update_id,
        "changed_at": timestamp,
        "received_at": timestamp,
    }
    return {**metadata, "change_type": "upsert", "SalesOrderID": order and str(order)}


@pytest.fixture
def feeds(spark, tmp_path):
    return StreamHarness(spark, tmp_path, LINES.feed), StreamHarness(
        spark, tmp_path, HEADERS.feed
    )


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_replaying_uncommitted_batch_is_idempotent(spark, folders, monkeypatch, job):
    attempted_batch_ids = []
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_failure(writer, process_batch):
        def process_and_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            attempted_batch_ids.append(batch_id)
            if attempted_batch_ids == [0, 1]:
                raise OSError("made-up loss of the cluster")

        return original_foreach_batch(writer, process_and_fail_once)

    def catch_up_with_retry(writer, checkpoint):
        try:
            catch_up(writer, checkpoint)
        except StreamingQueryException:
            catch_up(writer, checkpoint)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)
    monkeypatch.setattr(runner, "catch_up", catch_up_with_retry)
    result = all_jobs()[job](spark, folders["awkward"]).toArrow()
    assert attempted_batch_ids == [0, 1, 1, 2]
    assert_same_table(result, query(folders["awkward"], load_statements()[job]))


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_incremental_runs_across_applications_match_batch_result(
    spark, warehouse, folders, configure, tmp_path, job
):
    """A third of the rows arrive before the first run, and two more files before the second."""
    configure({runner.BATCH_BYTES_SETTING: "1"})
    exports_dir = tmp_path / "exports"
    pending_files = {}
    for source in Path(folders["awkward"]).iterdir():
        rows = pq.read_table(source)
        (exports_dir / source.name).mkdir(parents=True)
        if source.stem in STREAMED_TABLES[job]:
            rows = (
                rows.sort_by("received_at")
                if "received_at" in rows.column_names
                else rows
            )
            rows, *chunks = (
                rows[n * len(rows) // 3 : (n + 1) * len(rows) // 3] for n in range(3)
            )
            pending_files |= {
                exports_dir / source.name / f"{n}.parquet": chunk
                for n, chunk in enumerate(chunks)
            }
        pq.write_table(rows, exports_dir / source.name / "first.parquet")

    first_run_kwargs = {"final": False} if job == "stream_orphan_lines" else {}
    all_jobs()[job](spark, str(exports_dir), warehouse.reopened(), **first_run_kwargs)
    for path in reversed(pending_files):
        pq.write_table(pending_files[path], path)
    result = all_jobs()[job](spark, str(exports_dir), warehouse.reopened()).toArrow()
    assert_same_table(result, query(folders["awkward"], load_statements()[job]))
    assert (
        len(
            list(
                Path(urlparse(warehouse.location).path).glob("checkpoints/*/commits/?")
            )
        )
        == 3
    )


def test_header_lookup_is_rebuilt_only_when_headers_change_and_lines_arrive(
    spark, warehouse, tmp_path
):
    tables = make_valid_tables()
    exports_dir = tmp_path / "my exports"
    lines = StreamHarness(spark, tmp_path, LINES.name)

    def run_and_list_lookup_files():
        layers = Layers(spark, str(exports_dir))
        reopened = warehouse.reopened()
        writer = track_top_colors(
            lines.stream, layers.headers, layers.products, reopened
        )
        catch_up(writer, str(tmp_path / "checkpoint"))
        return reopened.read("state_order_years").inputFiles()

    write_tables(exports_dir, **tables)
    lines.deliver(tables[LINES.name][0])
    initial_files = run_and_list_lookup_files()
    lines.deliver(tables[LINES.name][1])
    assert run_and_list_lookup_files() == initial_files

    tables[HEADERS.name][1]["OrderDate"] = "2030-01"
    write_tables(exports_dir, **tables)
    assert run_and_list_lookup_files() == initial_files
    lines.deliver(tables[LINES.name][2])
    assert run_and_list_lookup_files() != initial_files
    assert collect_sorted_rows(warehouse.read(TOP_COLORS).select("OrderYear")) == [
        (2023,),
        (2030,),
    ]


def test_late_orphan_line_is_reported_in_batch_without_headers(
    spark, warehouse, feeds, tmp_path
):
    lines, headers = feeds
    detector = OrphanDetector(create_df(spark, [], "SalesOrderID bigint"), warehouse)
    writer = detector.watch(lines.stream, headers.stream)
    headers.deliver(upsert(1, order=1, minutes=5000))
    catch_up(writer, str(tmp_path / "checkpoint"))
    lines.deliver(upsert(1, order=2, minutes=0), upsert(2, order=3, minutes=4990))
    catch_up(writer, str(tmp_path / "checkpoint"))
    assert collect_sorted_rows(warehouse.read(ORPHANS).select("update_id")) == [(1,)]


def test_scheduled_stream_processes_only_new_files_with_new_catalog(spark, tmp_path):
    export_dir = tmp_path / f"{HEADERS.feed}.parquet"
    export_dir.mkdir()

    def run_and_collect_metrics():
        schema = f"stream_{uuid.uuid4().hex}"
        warehouse = Warehouse.open(spark, schema, location=str(tmp_path / "tables"))
        metrics_df = stream_feed_quality(spark, str(tmp_path), warehouse)
        return collect_sorted_rows(metrics_df.select("deliveries", "changes"))

    first = upsert(1, order=7, minutes=0)
    second = upsert(2, order=8, minutes=1)
    pq.write_table(arrow_table(HEADERS.feed, [first]), export_dir / "monday.parquet")
    assert run_and_collect_metrics() == run_and_collect_metrics() == [(1, 1)]
    pq.write_table(
        arrow_table(HEADERS.feed, [first, second]), export_dir / "tuesday.parquet"
    )
    assert run_and_collect_metrics() == [(3, 2)]


def test_single_file_export_can_be_streamed(spark, warehouse, folders):
    job = "stream_current_order_lines"
    result = all_jobs()[job](spark, folders["awkward"], warehouse).toArrow()
    assert_same_table(result, query(folders["awkward"], load_statements()[job]))


def test_stream_join_emits_each_pair_once_regardless_of_lateness(
    warehouse, feeds, tmp_path
):
    lines, headers = feeds
    writer = pair_lines_with_headers(lines.stream, headers.stream, warehouse)

    def run_and_collect_pairs():
        catch_up(writer, str(tmp_path / "checkpoint"))
        return collect_sorted_rows(
            warehouse.read(PAIRED_LINES).select("detail_update_id", "header_update_id")
        )

    lines.deliver(upsert(1, order=7, minutes=0), upsert(2, order=9, minutes=500_000))
    headers.deliver(upsert(1, order=8, minutes=60), upsert(2, order=9, minutes=500_000))
    assert run_and_collect_pairs() == [(2, 2)]
    lines.deliver(upsert(3, order=8, minutes=0), upsert(2, order=9, minutes=500_000))
    headers.deliver(upsert(3, order=7, minutes=60), upsert(4, order=7, minutes=60.01))
    assert run_and_collect_pairs() == [(1, 3), (2, 2), (3, 1)]


def test_line_stays_pending_until_header_watermark_passes_deadline(
    spark, warehouse, feeds, tmp_path
):
    lines, headers = feeds
    detector = OrphanDetector(
        create_df(spark, [(5,)], "SalesOrderID bigint"), warehouse
    )
    writer = detector.watch(lines.stream, headers.stream)

    def run_and_collect_orphan_ids():
        catch_up(writer, str(tmp_path / "checkpoint"))
        return [
            update_id for update_id, *_ in collect_sorted_rows(warehouse.read(ORPHANS))
        ]

    lines.deliver(
        *[upsert(n, order, minutes=0) for n, order in enumerate([None, 5, 6, 7])]
    )
    headers.deliver(upsert(1, order=1, minutes=60))
    assert run_and_collect_orphan_ids() == [0]
    headers.deliver(upsert(2, order=6, minutes=60), upsert(3, order=7, minutes=61))
    lines.deliver(
        upsert(0, None, minutes=0), upsert(4, 8, minutes=30), upsert(5, 1, minutes=9000)
    )
    assert run_and_collect_orphan_ids() == [0, 3]
    detector.close()
    lines.deliver(upsert(4, 8, minutes=30))
    assert run_and_collect_orphan_ids() == [0, 3, 4]


def test_product_return_can_change_top_color(spark, warehouse, tmp_path):
    tables = make_valid_tables()
    layers = Layers(spark, write_tables(tmp_path / "exports", **tables))
    lines = StreamHarness(spark, tmp_path, LINES.name)
    writer = track_top_colors(lines.stream, layers.headers, layers.products, warehouse)

    red, other, _ = tables[LINES.name]
    for batch, top_color in (
        ([red, other], "Red"),
        ([red | {"OrderQty": "-3"}], "N/A"),
    ):
        lines.deliver(*batch)
        catch_up(writer, str(tmp_path / "checkpoint"))
        assert collect_sorted_rows(
            warehouse.read(TOP_COLORS).select("OrderYear", "Color")
        ) == [(2023, top_color)]
