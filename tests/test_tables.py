"""Tests that tables commit atomically, upsert by key and delete only the files they wrote."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    Stopped,
    assert_same_rows,
    get_final_plan,
    create_session,
    shuffled_rows,
    stop,
    collect_job_metrics,
)
from tillhouse.functions.rows import create_literal_df
from tillhouse.storage import files, scratch
from tillhouse.storage.files import Folder
from tillhouse.storage.keyed import KeyedTable, LastWriteTable
from tillhouse.storage.table import Table


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), ["id"], ["rank"])


def upsert(table, *rows):
    table.upsert(
        create_literal_df(
            table.spark, rows, "id string, rank int, value string, _deleted boolean"
        )
    )


def test_reading_unwritten_table_requires_schema(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()
    assert Table(spark, str(tmp_path), spark.range(0).schema).read().collect() == []


def test_failed_write_preserves_existing_data(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3), position=1)
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('no'), id) AS id"),
            position=2,
        )
    assert (table.read().count(), table.position) == (3, 1)


def test_uncommitted_rows_are_not_visible(spark, tmp_path, monkeypatch):
    Table(spark, str(tmp_path)).append(spark.range(3))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "create_text", stop)
        Table(spark, str(tmp_path)).append(spark.range(5))
    reopened = Table(spark, str(tmp_path))
    assert (reopened.read().count(), len(reopened.unused_parts())) == (3, 1)


def test_version_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("version", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("version", "second")
    assert (folder.read_text("version"), folder.names_in(".")) == ("first", ["version"])


def test_reader_sees_latest_commit_and_compaction_limits_part_count(spark, tmp_path):
    writer = Table(spark, str(tmp_path))
    reader = Table(spark, str(tmp_path))
    for i in range(9):
        writer.append(spark.range(i, i + 1, numPartitions=1), position=i)
        writer.compact()
    assert_same_rows(reader.read(), spark.range(9))
    assert reader.position == 8 and len(reader.version.parts) <= 4


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1))
    table.append(spark.range(1, 2).selectExpr("id", "'new' AS note"))
    assert_same_rows(table.read(), [(0, None), (1, "new")])
    with pytest.raises(TypeError, match="note"):
        table.append(spark.range(1).selectExpr("id", "1 AS note"))


def test_unused_parts_from_earlier_runs_are_listed_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    earlier_run_df = Table(spark, str(tmp_path)).replace(spark.range(1))
    monkeypatch.setattr(files, "RUN_ID", "later")
    for num_rows in (2, 3, 4):
        table = Table(spark, str(tmp_path))
        table.replace(spark.range(num_rows))
    assert earlier_run_df.count() == 1
    assert len(table.unused_parts()) == 2


def test_upsert_keeps_highest_rank_and_tombstones_survive_compaction(keyed):
    upsert(keyed, ("a", 2, "new", False), ("a", 1, "old", False), ("b", 5, None, True))
    upsert(keyed, ("c", 1, "only", False))
    keyed.compact(fully=True)
    assert "Exchange" not in get_final_plan(keyed.read())
    upsert(keyed, ("a", 0, "late", False), ("b", 4, "late", False))
    assert_same_rows(keyed.read(), [("a", 2, "new"), ("c", 1, "only")])


def test_changes_since_returns_only_keys_whose_latest_row_changed(keyed):
    upsert(
        keyed,
        *(
            (key, 5, "old", key == "revived")
            for key in ("updated", "deleted", "late", "repeated", "revived")
        ),
    )
    first_write = keyed.last_write
    upsert(
        keyed,
        ("updated", 6, "between", False),
        ("deleted", 6, None, True),
        ("repeated", 5, "old", False),
    )
    upsert(keyed, ("updated", 7, "new", False), ("late", 4, "x", False))
    upsert(keyed, ("revived", 6, "new", False), ("new", 1, "new", False))
    assert_same_rows(
        keyed.changes_since(first_write).select("id", "before.value", "after.value"),
        [
            ("updated", "old", "new"),
            ("deleted", "old", None),
            ("revived", None, "new"),
            ("new", None, "new"),
        ],
    )


def test_compaction_discards_intermediate_write_history(keyed):
    upsert(keyed, ("a", 1, "x", False))
    upsert(keyed, ("a", 2, "y", False))
    keyed.compact(fully=True)
    assert [keyed.remembers(write_no) for write_no in range(4)] == [
        True,
        False,
        True,
        False,
    ]
    assert keyed.changes_since(2).collect() == []
    with pytest.raises(ValueError, match="compacted"):
        keyed.changes_since(1)


def test_matching_ignores_superseded_rows(keyed, spark):
    upsert(
        keyed,
        ("left", 1, "x", False),
        ("null", 1, None, False),
        ("joined", 1, "y", False),
    )
    upsert(keyed, ("left", 2, "y", False), ("joined", 2, "x", False))
    values_df = create_literal_df(spark, [["x"], [None]], "value string")
    assert_same_rows(
        keyed.matching(values_df, scratch.materialize).select("id"),
        [["joined"], ["null"]],
    )


def test_small_change_lookup_avoids_full_table_shuffle(spark, tmp_path):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"})
    table = KeyedTable(session, str(tmp_path), ["id"], ["rank"])
    df = session.range(100_000)
    table.upsert(df.selectExpr("id", "1 AS rank", "id div 2 AS owner"))
    upserted_df = table.upsert(
        df.filter("id < 2").selectExpr("id", "2 AS rank", "id + 7 AS owner")
    )
    same_owner_df = table.matching(upserted_df.select("owner"), scratch.materialize)
    for lookup_df, expected_count in [(table.changes_since(1), 2), (same_owner_df, 6)]:
        assert len(lookup_df.collect()) == expected_count
        assert 0 < shuffled_rows(lookup_df) < 20


def test_small_upsert_read_and_compaction_shuffle_only_upserted_keys(spark, tmp_path):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"})
    table = KeyedTable(session, str(tmp_path), ["id"], ["rank"])
    df = session.range(100_000)
    table.upsert(df.selectExpr("md5(string(id)) AS id", "1 AS rank"))

    def upsert_read_and_compact():
        table.upsert(
            df.filter("id < 1000").selectExpr(
                "md5(string(id)) AS id", "int(id % 2 * 2) AS rank"
            )
        )
        assert table.read().selectExpr("count(*)", "sum(rank)").first() == (
            100_000,
            100_500,
        )
        table.compact(fully=True)

    assert (
        1000
        < collect_job_metrics(session, upsert_read_and_compact).shuffled_rows
        < 6000
    )
    assert (len(table.version.parts), table.read().count()) == (1, 100_000)


def test_filtered_read_excludes_superseded_and_deleted_rows(spark, tmp_path):
    table = LastWriteTable(spark, str(tmp_path), ["id"], ["rank"])
    upsert(
        table,
        *((key, 1, "x", False) for key in ("stays", "left", "deleted")),
        ("joined", 1, "y", False),
    )
    upsert(
        table,
        ("left", 2, "y", False),
        ("joined", 2, "x", False),
        ("deleted", 2, "x", True),
    )
    assert_same_rows(
        table.filtered(lambda df: df.filter("value = 'x'")).select("id"),
        [["stays"], ["joined"]],
    )


def test_scratch_files_are_deleted_on_context_exit(spark):
    with scratch.scratch_space() as materialize:
        (file,) = (
            Path(urlparse(uri).path)
            for uri in materialize(spark.range(3, numPartitions=1)).inputFiles()
        )
        assert file.exists() and file.is_relative_to(
            urlparse(scratch.get_shared_folder(spark)).path
        )
    assert not file.exists()


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={scratch.SHARED_FOLDER_SETTING: "hdfs:///shared"}, sparkContext=context
    )
    assert scratch.get_shared_folder(configured_session) == "hdfs:///shared"
