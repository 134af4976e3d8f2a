"""Tests for output tables and scratch storage."""

import math
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from stallbook.sources import batches, files
from stallbook.sources.files import TemporaryFolder
from stallbook.sources.outputs import Outputs
from stallbook.sources.scratch import materialize, shared_folder, staged
from tests.comparison import assert_same_rows, list_data_files


def test_csv_round_trip_is_lossless(spark, output_dir):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        " pad ",
        "01037",
        "ção",
        "#",
        "null",
    ]
    texts += [
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\ttab\t",
        "\N{BYTE ORDER MARK}x",
        "x" * 100_000,
    ]
    numbers = [None, 0.1 + 0.2, -1e-300, math.inf, math.nan]
    rows = [
        (text, n, Decimal("0.10"), date(2018, 1, 2), text)
        for text in texts
        for n in numbers
    ]
    rows.append((None,) * 5)
    source_df = spark.createDataFrame(
        rows, "a string, b double, c decimal(18,2), d date, e string"
    )
    stored_df = (
        Outputs(spark, output_dir).table("export", file_format="csv").write(source_df)
    )
    assert stored_df.dtypes == source_df.dtypes
    assert sorted(repr(tuple(row)) for row in stored_df.collect()) == sorted(
        map(repr, rows)
    )


def test_replace_partitions_preserves_other_partitions(spark, output_dir):
    def make_df(*rows: tuple):
        return spark.createDataFrame(list(rows), "month string, n int")

    table = Outputs(spark, output_dir).table("t", partition_by="month")
    table.write(make_df(("01", 1), ("02", 2), ("03", 3), (None, 4)))
    january_files = list_data_files(f"{table.root}/month=01")
    table.replace_partitions(
        make_df(("02", 20), (None, 40), ("04", 50)), ["02", "03", "04", None]
    )
    assert_same_rows(
        table.read().collect(), [("01", 1), ("02", 20), (None, 40), ("04", 50)]
    )
    assert_same_rows(
        table.write(make_df(("01", 1), ("02", 2))).collect(), [("01", 1), ("02", 2)]
    )
    assert list_data_files(f"{table.root}/month=01") == january_files

    table.replace_partitions(make_df(), ["01", "02", "04", None])
    assert table.read().collect() == []


def test_overwrite_writes_plain_parquet_at_fixed_path_and_retains_previous_version(
    spark, output_dir
):
    table = Outputs(spark, output_dir).table("t")
    table.write(spark.range(5))
    table.write(spark.range(2))
    assert sorted(pq.read_table(f"{output_dir}/t")["id"].to_pylist()) == [0, 1]
    assert pq.read_table(f"{output_dir}/_history/t/v00000002/replaced").num_rows == 5


def test_write_does_not_overwrite_unmanaged_folder(spark, output_dir):
    Path(output_dir, "t").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        Outputs(spark, output_dir).table("t").write(spark.range(1))


@pytest.mark.parametrize("partition_by", [None, "month"])
def test_write_is_atomic_when_interrupted_at_any_rename(
    spark, output_dir, monkeypatch, partition_by
):
    def make_df(n: int):
        return spark.sql(f"VALUES ('01', {n}), ('02', {n})").toDF("month", "n")

    def move_or_interrupt(*args) -> None:
        if not next(allowed_moves, False):
            raise InterruptedError
        original_move(*args)

    table = Outputs(spark, output_dir).table("t", partition_by)
    original_move = files.move_once
    table.write(make_df(0))
    for fail_at in range(7 if partition_by else 3):
        allowed_moves = iter([True] * fail_at)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "move_once", move_or_interrupt)
            table.write(make_df(fail_at + 1))
        assert [row.n for row in table.read().collect()] == [
            fail_at and fail_at + 1
        ] * 2
        assert Path(table.root, "_SUCCESS").exists()


def test_repeated_appends_keep_single_scan_and_constant_manifest_size(
    spark, output_dir, plan_of
):
    table = Outputs(spark, output_dir).table("t", partition_by="view")
    for batch_id in range(50):
        batches.append_batch(
            table, spark.sql(f"SELECT {batch_id} AS n, 'a' AS view"), batch_id
        )
    assert plan_of(table.read()).count("FileScan") == 1
    assert sorted(pq.read_table(f"{table.root}/view=a")["n"].to_pylist()) == list(
        range(50)
    )
    sizes = [
        path.stat().st_size for path in sorted(Path(output_dir).rglob("_manifest.json"))
    ]
    assert sizes[-1] == sizes[10]


def test_key_lookup_reads_only_matching_buckets(spark, output_dir, plan_of):
    table = Outputs(spark, output_dir).keyed_table("t", ["id"], "id long")
    table.upsert(spark.range(1000), 0)
    matched_df = table.read(matching=spark.range(2))
    assert "PushedFilters: [IsNotNull(is_removed), In(key_bucket" in plan_of(matched_df)
    assert sorted(matched_df.collect()) == [(0,), (1,)]


def test_keyed_table_keeps_latest_row_per_key_across_compactions(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(batches, "COMPACT_AFTER", 2)
    outputs, schema, expected = Outputs(spark, output_dir), "key string, n int", {}
    table = outputs.keyed_table("t", ["key"], schema)
    for batch_id, changes in enumerate(
        [{"a": 1, None: 1}, {"a": 0, "b": 2}, {None: 3}, {"a": 4}]
    ):
        updates_df = spark.createDataFrame(list(changes.items()), schema)
        table.upsert(updates_df, batch_id, remove_if=updates_df.n == 0)
        expected = {key: n for key, n in (expected | changes).items() if n}
        assert_same_rows(outputs.read("t").collect(), expected.items())
        assert len(table.folders()) <= 2
    assert len(table.superseded()) == 4


def test_uncommitted_write_is_not_visible_to_readers(
    spark, output_dir, stop_before_publishing
):
    table = Outputs(spark, output_dir).table("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    stop_before_publishing("t", after=1)
    table.write(spark.range(1))
    with pytest.raises(InterruptedError):
        table.write(spark.range(2))
    assert table.read().count() == 1
    assert table.write(spark.range(3)).count() == 3


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(checkpoint_dir) in path for path in materialize(spark.range(3)).inputFiles()
    )
    paths_before = set(checkpoint_dir.iterdir())
    with staged(spark, spark.range(3)) as staged_df:
        assert staged_df.count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, str(tmp_path))
