"""Tests for readers, writers, stored tables and the shared checkpoint directory."""

import logging
import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from highstreet import workspace
from highstreet.plans import conversions
from highstreet.session import default_settings, get_session
from highstreet.sources import files, sinks
from highstreet.sources.readers import read_export, read_json, read_lines
from highstreet.sources.stored_tables import KeyedTable
from tests.support.comparing import rows
from tests.support.tables import snapshot_files, make_df, listing, write_export


@pytest.fixture
def pairs(spark):
    return lambda *records: make_df(spark, "key string, value long", records).coalesce(
        1
    )


def test_explicit_schema_handles_nan_and_missing_fields(spark, tmp_path):
    path = write_export(
        tmp_path / "in.json", [listing("a", latitude="NaN"), {"business_id": "b"}]
    )
    (_, latitude), null_row = rows(
        read_export(spark, path, "business"), "business_id", "latitude"
    )
    assert math.isnan(latitude)
    assert null_row == ("b", None)


def test_read_json_infers_schema(spark, tmp_path):
    path = write_export(tmp_path / "in.json", [{"a": 1}, {"b": "x"}])
    assert read_json(spark, path, schema=None).dtypes == [
        ("a", "bigint"),
        ("b", "string"),
    ]


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_write_modes(spark, pairs, tmp_path, file_format):
    output_dir = tmp_path / "out"
    sinks.write(pairs(("old", 0)), output_dir, file_format)
    files_before = snapshot_files(output_dir)
    with pytest.raises(sinks.OutputExistsError):
        sinks.write(pairs(("refused", 0)), output_dir, file_format)
    assert snapshot_files(output_dir) == files_before

    sinks.write(pairs(("a", 1)), output_dir, file_format, "overwrite")
    sinks.write(pairs(("b", 2)), output_dir, file_format, "append")
    assert rows(spark.read.load(str(output_dir), file_format)) == [("a", 1), ("b", 2)]


def test_failed_write_raises_or_logs_error_with_location(pairs, tmp_path, caplog):
    (tmp_path / "file").touch()
    unwritable_path = str(tmp_path / "file" / "out")
    with pytest.raises(sinks.WriteError) as exc_info:
        sinks.write(pairs(("a", 1)), unwritable_path)
    assert exc_info.value.location == unwritable_path

    with caplog.at_level(logging.ERROR):
        assert not sinks.write(pairs(("a", 1)), unwritable_path, on_error="log")
    assert unwritable_path in caplog.text


def test_write_lines_serializes_multi_column_rows_as_json(spark, pairs, tmp_path):
    sinks.write_lines(pairs(("a", 1)), tmp_path / "out")
    assert rows(read_lines(spark, tmp_path / "out")) == [('{"key":"a","value":1}',)]


def test_upsert_replaces_all_rows_for_key_across_snapshots(spark, pairs, tmp_path):
    table = KeyedTable(spark, str(tmp_path), pairs().schema, ["key"], snapshot_every=2)
    assert rows(table.read()) == []
    table.upsert(pairs(("a", 1), ("a", 2), ("b", 1)), 0)
    table.upsert(pairs(("a", 3)), 1)
    table.upsert(pairs(("c", 1), ("b", 2)), 2)

    assert not table.upsert(pairs(("a", 9)), 1)
    assert rows(table.read()) == [("a", 3), ("b", 2), ("c", 1)]
    assert rows(table.read(only=pairs(("a", 0), ("a", 0), ("z", 0)))) == [("a", 3)]


def test_single_key_batch_reads_and_compacts_only_its_bucket(spark, pairs, tmp_path):
    def open_table(**kwargs):
        return KeyedTable(
            spark, str(tmp_path), pairs().schema, ["key"], snapshot_every=2, **kwargs
        )

    open_table(buckets=4).upsert(pairs(*((str(i), 0) for i in range(40))), 0)
    table = open_table(buckets=9)
    files_before = snapshot_files(tmp_path)
    assert len(table.read().inputFiles()) == 4
    assert len(table.read(only=pairs(("7", 1))).inputFiles()) == 1

    table.upsert(pairs(("7", 1)), 1)
    new_files = snapshot_files(tmp_path).keys() - files_before.keys()
    assert [path.parts[-4] for path in new_files if path.suffix == ".parquet"] == [
        "snapshots"
    ]
    assert (
        files_before.items() <= snapshot_files(tmp_path).items()
        and len(table.superseded()) == 1
    )
    assert dict(rows(table.read())) == {str(i): int(i == 7) for i in range(40)}


def test_archive_preserves_leading_byte_order_mark(spark, tmp_path):
    texts = {"a": "\ufeffsame\nsame\n\ufefflater\n", "b": "\ufeffunended", "c": "plain"}
    (tmp_path / "in").mkdir()
    for filename, text in texts.items():
        (tmp_path / "in" / filename).write_text(text, "utf-8")
    archived_df = conversions.archive_lines(spark, tmp_path / "in", tmp_path / "out")
    assert rows(archived_df) == sorted(
        (line,) for text in texts.values() for line in text.split()
    )


def test_conversion_keeps_undeclared_fields_and_reports_corrupt_records(
    spark, tmp_path, caplog
):
    # Synthetic records; the second is intentionally malformed.
    source = tmp_path / "in.json"
    output = tmp_path / "out"
    source.write_text('{"review_id": "a", "mood": "calm"}\n{"review_id": "cut of\n')
    with caplog.at_level(logging.WARNING):
        result_df = conversions.convert_to_parquet(
            spark, source, "review", output, all_fields=True
        )
    assert rows(result_df, "review_id", "mood") == [(None, None), ("a", "calm")]
    assert "1 lines of" in caplog.text
    assert b"cut of" in b"".join(snapshot_files(output / "_unreadable").values())


def test_uncommitted_batch_is_not_visible(spark, pairs, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), pairs().schema, ["key"])
    with monkeypatch.context() as patch:
        patch.setattr(files, "touch", lambda *_: None)
        table.upsert(pairs(("lost", 1)), 0)
    assert table.upsert(pairs(("a", 1)), 0)
    assert rows(table.read()) == [("a", 1)]


def test_scratch_table_uses_checkpoint_dir_and_deletes_old_versions(spark):
    table = workspace.ScratchTable(spark.range(5), "countdown", most=F.max("id"))
    table.replace(table.rows.filter("id < 3"))
    assert (table.size, table.metrics) == (3, {"most": 2})
    assert (
        len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/countdown-*")))
        == 1
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


def test_default_settings_preserve_session_config_and_are_unset_on_exit(spark):
    defaults = {"spark.sql.shuffle.partitions": "99", "highstreet.example": "on"}
    with default_settings(get_session(), defaults):
        assert [spark.conf.get(key) for key in defaults] == ["8", "on"]
    assert spark.conf.get("highstreet.example", None) is None
