"""Streaming output matches the specification regardless of batching, failures and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark import SparkFiles
from pyspark.errors import StreamingQueryException

from stallbook import streaming
from stallbook.jobs import JOBS
from stallbook.session import HEAVY_DUPLICATES
from stallbook.sources import batches
from stallbook.sources.catalog import Sources
from stallbook.sources.outputs import Outputs
from stallbook.streaming.repeats import deduplicate_stream
from tests.builders import (
    add_file,
    make_file_lines,
    item,
    order,
    make_point,
    read_sources,
    update,
)
from tests.comparison import assert_matches_specification, assert_same_rows

# (job name, source table, last output table written in each micro-batch)
STREAMING_JOBS = [
    ("stream_landing_files", "source_lines", "landed_file_accounts"),
    ("stream_order_tracking", "order_updates", "order_tracking"),
    ("stream_hourly_status_counts", "order_updates", "hourly_status_counts"),
    ("stream_seller_monthly_sales", "order_updates", "live_seller_sales_orders"),
    ("stream_late_delivery_alerts", "order_updates", "late_delivery_outbox"),
    ("stream_stalled_orders", "order_updates", "stalled_orders"),
    ("stream_zip_centroids", "geolocation", "live_zip_centroids"),
]


def _split_into_random_batches(
    rows: list[tuple], num_batches: int
) -> list[list[tuple]]:
    rows = random.Random(num_batches).sample(rows, len(rows))
    return [rows[start::num_batches] for start in range(num_batches)]


def _remove_last_checkpoint_commit(output_dir: str) -> None:
    """Simulate a crash after the last batch was written but before its checkpoint commit."""
    (commits_dir,) = Path(output_dir).glob("checkpoints/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(("name", "table", "output"), STREAMING_JOBS)
def test_out_of_order_batches_match_specification_after_failure_and_replay(
    spark,
    market,
    odd_dir,
    output_dir,
    stop_before_publishing,
    monkeypatch,
    name,
    table,
    output,
):
    monkeypatch.setattr(batches, "COMPACT_AFTER", 3)
    tables = read_sources(odd_dir)
    first, second, third, fourth = _split_into_random_batches(tables[table], 4)
    source_dir = market(**{**tables, table: first})
    add_file(source_dir, table, second)

    stop_before_publishing(output, after=1)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        JOBS[name](spark, source_dir, output_dir, files_per_batch=1)
    assert_matches_specification(
        JOBS[name](spark, source_dir, output_dir), name, source_dir
    )

    _remove_last_checkpoint_commit(output_dir)
    add_file(source_dir, table, third)
    add_file(source_dir, table, fourth)
    assert_matches_specification(
        JOBS[name](spark, source_dir, output_dir, files_per_batch=1), name, odd_dir
    )


def test_late_handovers_join_is_independent_of_arrival_order(
    spark, market, odd_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(streaming.alerts, "ITEMS_PER_BLOCK", 2)
    tables = read_sources(odd_dir)
    item_batches, update_batches = (
        _split_into_random_batches(tables[t], 2)
        for t in ("order_items", "order_updates")
    )
    source_dir = market(order_items=item_batches[0], order_updates=update_batches[0])
    streaming.stream_late_handovers(spark, source_dir, output_dir)
    for table, rows in (
        ("order_updates", update_batches[1]),
        ("order_items", item_batches[1]),
    ):
        _remove_last_checkpoint_commit(output_dir)
        add_file(source_dir, table, rows)
        late_handovers_df = streaming.stream_late_handovers(
            spark, source_dir, output_dir
        )
        assert_matches_specification(
            late_handovers_df, "stream_late_handovers", source_dir
        )
    assert_same_rows(
        Outputs(spark, output_dir).read("late_handovers").collect(),
        late_handovers_df.collect(),
    )


def test_late_handovers_stores_one_state_row_per_item_for_small_orders(
    spark, market, tmp_path
):
    items = [item(str(n), limit="2018-08-01") for n in range(100)]
    sources = Sources(spark, market(order_items=items))
    late_handovers_df = streaming.alerts.late_handovers(
        *map(sources.stream, ["order_items", "order_updates"])
    )
    writer = late_handovers_df.writeStream.format("noop").option(
        "checkpointLocation", str(tmp_path)
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert sum(
        operator.numRowsUpdated for operator in query.lastProgress.stateOperators
    ) == len(items)


@pytest.mark.parametrize("ahead", ["order_items", "order_updates"])
def test_late_handovers_joins_each_item_block_once_and_ignores_nulls(
    spark, market, output_dir, ahead
):
    block_size = streaming.alerts.ITEMS_PER_BLOCK
    item_ids = [-1, 0, block_size - 1, block_size, 7 * block_size]
    order_ids = ["o", None]
    items = [
        item(order_id, n, limit="2018-08-01")
        for order_id in order_ids
        for n in (*item_ids, None)
    ]
    handover_times = [
        None,
        "2018-08-01 23:00",
        "2018-08-02",
        "2018-08-02 09:00",
        "2018-08-04",
    ]
    order_rows = [
        order(order_id, handed_over=ts)
        for order_id in order_ids
        for ts in handover_times
    ]
    tables = {
        "order_items": [*items, item("o", 2, limit=None)],
        "order_updates": [
            update(n, row, "2018-08-05") for n, row in enumerate(order_rows)
        ],
    }
    source_dir = market(**{ahead: tables[ahead]})
    assert (
        streaming.stream_late_handovers(spark, source_dir, output_dir).collect() == []
    )
    for table, rows in tables.items():
        add_file(source_dir, table, rows * 2)
    late_handovers_df = streaming.stream_late_handovers(spark, source_dir, output_dir)
    assert_same_rows(
        late_handovers_df.select("order_id", "order_item_id", "days_late").collect(),
        [("o", n, days_late) for n in item_ids for days_late in (1, 3)],
    )


def test_stalled_warning_is_raised_on_timeout_then_updated_and_retracted(
    spark, market, output_dir
):
    source_dir = market(
        order_updates=[update(1, order("o", status="approved"), "2018-08-01")]
    )

    def get_warnings_after_update(
        update_id: int, order_id: str, changed_at: str
    ) -> list:
        add_file(
            source_dir,
            "order_updates",
            [update(update_id, order(order_id), changed_at)],
        )
        warnings_df = streaming.stream_stalled_orders(spark, source_dir, output_dir)
        return warnings_df.select("resumed_at", "silent_hours").collect()

    assert get_warnings_after_update(2, "other", "2018-08-08") == []
    assert get_warnings_after_update(3, "other", "2018-08-11") == [(None, 240)]
    assert get_warnings_after_update(4, "o", "2018-08-09") == [
        (datetime(2018, 8, 9), 192)
    ]
    assert get_warnings_after_update(5, "o", "2018-08-05") == []


def test_closed_warning_is_not_rewritten(spark, market, output_dir):
    stalled_update = update(1, order("o", status="approved"), "2018-08-01")
    source_dir = market(
        order_updates=[stalled_update, update(2, order("o"), "2018-08-20")]
    )
    streaming.stream_stalled_orders(spark, source_dir, output_dir)
    add_file(source_dir, "order_updates", [update(3, order("other"), "2018-09-01")])
    assert streaming.stream_stalled_orders(spark, source_dir, output_dir).count() == 1
    assert spark.read.parquet(f"{output_dir}/stalled_orders/v*").count() == 1


@pytest.mark.parametrize(
    "name", ["stream_seller_monthly_sales", "stream_late_delivery_alerts"]
)
def test_item_lookup_pushes_down_bucket_filter(
    spark, market, output_dir, written_plans, name
):
    def make_late_delivery_update(update_id: int) -> tuple:
        order_row = order(f"o{update_id}", arrived="2018-08-02", promised="2018-08-01")
        return update(update_id, order_row, "2018-08-02")

    source_dir = market(
        order_items=[item("o1"), item("o2", seller="t")],
        order_updates=[make_late_delivery_update(1)],
    )
    JOBS[name](spark, source_dir, output_dir)
    written_plans.clear()
    add_file(source_dir, "order_updates", [make_late_delivery_update(2)])
    rows = JOBS[name](spark, source_dir, output_dir).collect()
    assert sorted(row.seller_id for row in rows) == ["s", "t"]
    plan_lines = "".join(written_plans).splitlines()
    assert not any("order_items.parquet" in line for line in plan_lines)
    assert {
        "EqualTo(key_bucket" in line for line in plan_lines if "_sellers]" in line
    } == {True}


def test_seller_sales_moves_order_to_latest_status_and_ignores_stale_update(
    spark, market, output_dir
):
    source_dir = market(order_items=[item("o")])
    steps = [
        (2, "shipped", "shipped"),
        (3, "delivered", "delivered"),
        (1, "created", "delivered"),
    ]
    for update_id, status, expected_status in steps:
        order_update = update(update_id, order("o", status=status), "2018-08-01")
        add_file(source_dir, "order_updates", [order_update])
        summary_df = streaming.stream_seller_monthly_sales(
            spark, source_dir, output_dir
        )
        stored_df = Outputs(spark, output_dir).read("live_seller_sales")
        assert (
            summary_df.collect()
            == stored_df.collect()
            == [("201807", "s", expected_status, 1, 10.0, 1.0)]
        )


def test_landed_records_are_written_once_and_partitioned_by_view_name(
    spark, market, output_dir
):
    lines = make_file_lines("a/x_dataset.csv", "h", "1\r", "", "1") + make_file_lines(
        "y.csv", "h", "2"
    )
    source_dir = market(source_lines=lines[:2])
    streaming.stream_landing_files(spark, source_dir, output_dir)
    _remove_last_checkpoint_commit(output_dir)
    add_file(source_dir, "source_lines", lines[2:])
    streaming.stream_landing_files(spark, source_dir, output_dir)
    assert_same_rows(
        Outputs(spark, output_dir).read("landed_records").collect(),
        [
            ("a/x_dataset.csv", 2, "1", "x"),
            ("a/x_dataset.csv", 4, "1", "x"),
            ("y.csv", 2, "2", "y"),
        ],
    )
    partition_df = spark.read.parquet(f"{output_dir}/landed_records/view_name=y")
    assert partition_df.collect() == [("y.csv", 2, "2")]


def test_ingests_new_csv_files_from_landing_directory(
    spark, tmp_path, output_dir, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    landing_dir = tmp_path / "landing"
    (landing_dir / "drop").mkdir(parents=True)
    (landing_dir / "x.csv").write_text("".join(f"{n}\n" for n in range(1, 1001)))
    (landing_dir / "notes.txt").write_text("a\nb\n")
    streaming.stream_landing_files(spark, str(landing_dir), output_dir)
    _remove_last_checkpoint_commit(output_dir)
    (landing_dir / "drop/x_dataset.csv").write_bytes(b"1\r\n\r\n3\r\n")
    file_stats_df = streaming.stream_landing_files(spark, str(landing_dir), output_dir)
    assert_same_rows(
        file_stats_df.drop("file_path").collect(), [("x", 999, 1000), ("x", 1, 3)]
    )
    records_df = (
        Outputs(spark, output_dir).read("landed_records").select("line_no", "record")
    )
    assert_same_rows(records_df.collect(), [(n, str(n)) for n in (*range(2, 1001), 3)])


def test_heavy_duplicates_are_reduced_before_shuffle(
    spark, market, tmp_path, configure
):
    configure({HEAVY_DUPLICATES: "true"})
    source_dir = market(
        order_items=[item("copied", limit=None)] * 30_000 + [item("other")]
    )
    deduplicated_df = deduplicate_stream(
        Sources(spark, source_dir).stream("order_items"), "order_id"
    )
    writer = deduplicated_df.writeStream.format("noop").option(
        "checkpointLocation", str(tmp_path)
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    (operator,) = query.lastProgress.stateOperators
    assert operator.numRowsUpdated == 2
    assert operator.customMetrics["numDroppedDuplicateRows"] < 10


def test_state_stores_do_not_preallocate_disk_space(spark, market, tmp_path):
    local_dir = Path(SparkFiles.getRootDirectory()).parent
    existing_stores = set(local_dir.glob("StateStoreId*"))
    items_df = Sources(spark, market(order_items=[item("o")])).stream("order_items")
    writer = deduplicate_stream(items_df).writeStream.format("noop")
    query = writer.option("checkpointLocation", str(tmp_path)).start()
    try:
        query.processAllAvailable()
        stores = set(local_dir.glob("StateStoreId*")) - existing_stores
        allocated_bytes = [
            sum(path.stat().st_blocks * 512 for path in store.rglob("*"))
            for store in stores
        ]
    finally:
        query.stop()
    assert max(allocated_bytes) < 1_000_000


def test_local_session_defaults_to_one_state_store_per_core(spark, market, output_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    streaming.stream_zip_centroids(
        session, market(geolocation=[make_point("1", "a")]), output_dir
    )
    stores = list(Path(output_dir).glob("checkpoints/*/state/0/[0-9]*"))
    assert len(stores) == spark.sparkContext.defaultParallelism
    assert session.conf.get("spark.sql.shuffle.partitions", None) is None


def test_stream_without_checkpoint_fails_when_output_has_later_batch(
    spark, market, output_dir
):
    outbox = Outputs(spark, output_dir).table("late_delivery_outbox")
    batches.append_batch(outbox, spark.range(1), batch_id=5)
    with pytest.raises(
        StreamingQueryException, match="holds batch 5, but its stream is at 0"
    ):
        streaming.stream_late_delivery_alerts(spark, market(), output_dir)


def test_stream_without_input_files_returns_empty_dataframe(
    spark, tmp_path, output_dir
):
    (tmp_path / "geolocation.parquet").mkdir()
    centroids_df = streaming.stream_zip_centroids(spark, str(tmp_path), output_dir)
    assert (centroids_df.columns, centroids_df.count()) == (
        ["zip_prefix", "city", "n_points", "lat", "lng"],
        0,
    )


def test_processing_time_trigger_ingests_new_files(spark, market, output_dir):
    source_dir = market(geolocation=[make_point("1", "a")])
    centroids_table = Outputs(spark, output_dir).keyed_table("live_zip_centroids")

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not batches.is_replayed_batch(centroids_table, batch_id):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_zip_centroids,
            spark,
            source_dir,
            output_dir,
            interval="1 second",
        )
        try:
            wait_for_batch(0)
            add_file(source_dir, "geolocation", [make_point("1", "b")] * 2)
            wait_for_batch(1)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().select("city", "n_points").collect() == [("b", 2)]
