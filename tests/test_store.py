"""Tests for the versioned tables that streaming jobs and batch deliveries write to."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.sinks import layout as layout_module
from shoptrail.sinks import store as store_module
from shoptrail.sinks.layout import Layout
from shoptrail.sinks.members import UserIdStore
from shoptrail.sinks.store import AppendTable, CounterTable, KeyedTable, VersionedStore
from shoptrail.workspace import (
    discard,
    materialize,
    get_checkpoint_dir,
    get_materialization_info,
    temporary_intermediates,
)
from tests.comparing import collect_sorted_rows


def open_tables(spark, path):
    store = VersionedStore(spark, str(path))
    append_table = AppendTable(store, "log", "key string")
    counter_table = CounterTable(store, "counts", "key string", ["n"])
    return (
        store,
        append_table,
        counter_table,
        KeyedTable(store, "last", "key string", "n int"),
    )


def values(spark, values_sql: str):
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS rows (key, n)")


def test_tables_preserve_data_across_compactions_and_restarts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGE_FACTOR", 2)
    store, append_table, counter_table, keyed_table = open_tables(spark, tmp_path)
    for version in range(9):
        if version == 3:
            store, append_table, counter_table, keyed_table = open_tables(
                spark, tmp_path
            )
        batch_df = values(spark, f"('always', {version}), ('v{version}', 1)")
        with store.update():
            append_table.write(batch_df)
            assert (
                append_table.read().count()
                == append_table.read(before_write=True).count() + 2
                == 2 * (version + 1)
            )
            if version == 5:
                counter_table.write(values(spark, "('v0', -1)"))
                keyed_table.replace(
                    values(spark, "('v0', 0), ('v1', 0)"), values(spark, "('v1', 7)")
                )
            elif version != 6:
                counter_table.write(batch_df)
                keyed_table.write(batch_df)

    unchanged_rows = [(f"v{version}", 1) for version in (2, 3, 4, 7, 8)]
    assert append_table.read().count() == 18
    assert collect_sorted_rows(counter_table.read()) == [
        ("always", 25),
        ("v1", 1),
        *unchanged_rows,
    ]
    assert collect_sorted_rows(keyed_table.read()) == [
        ("always", 8),
        ("v1", 7),
        *unchanged_rows,
    ]
    assert {path.split("/")[-3] for path in append_table.read().inputFiles()} == {
        "0000000007-merged",
        "0000000008",
    }
    # After compaction, a run deletes only the superseded directories that it wrote itself.
    assert not (tmp_path / "log" / "0000000003").exists()
    assert (tmp_path / "log" / "0000000002").exists()


def test_compaction_stays_within_partition_and_drops_deleted_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGE_FACTOR", 2)
    store = VersionedStore(spark, str(tmp_path))
    table = KeyedTable(store, "last", "n int, key string", "value int", Layout("n", 10))
    for values_sql in ("('old', 1), ('gone', 11)", "('gone', 11), ('new', 12)"):
        with store.update():
            is_deleted = (F.col("key") == "gone") & F.lit(store.open_version == 1)
            table.write(
                values(spark, values_sql).withColumns(
                    {"value": F.lit(1), "deleted": is_deleted}
                )
            )
    assert store.committed()["last"] == [
        (0, 0, "0000000000"),
        (1, 1, "0000000001-merged"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "last" / "0000000001-merged")).select("key")
    ) == [("new",)]


def test_failed_update_is_not_visible_and_can_be_retried(spark, tmp_path):
    store, append_table, counter_table, _ = open_tables(spark, tmp_path)
    concurrent_reader = open_tables(spark, tmp_path)[2]
    with pytest.raises(ConnectionError), store.update():
        append_table.write(values(spark, "('lost', 1)"))
        counter_table.write(values(spark, "('a', 1)"))
        assert collect_sorted_rows(counter_table.read()) == [("a", 1)]
        assert (
            collect_sorted_rows(concurrent_reader.read())
            == collect_sorted_rows(counter_table.read(before_write=True))
            == []
        )
        raise ConnectionError
    assert collect_sorted_rows(counter_table.read()) == []
    with store.update():
        counter_table.write(values(spark, "('a', 1), ('a', 2)"))
    assert (
        collect_sorted_rows(concurrent_reader.read()) == [("a", 3)]
        and collect_sorted_rows(append_table.read()) == []
    )


def test_write_requires_open_update(spark, tmp_path):
    with pytest.raises(RuntimeError):
        open_tables(spark, tmp_path)[1].write(values(spark, "('a', 1)"))


def test_pruned_read_returns_all_matches_for_any_key_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout_module, "MAX_LISTED_KEYS", 400)
    store = VersionedStore(spark, str(tmp_path))
    table = AppendTable(
        store,
        "log",
        "time bigint, key string",
        Layout("time", 50, lookup=("time", "key")),
    )
    df = spark.range(6_000).selectExpr("id % 120 - 20 AS time", "string(id) AS key")
    with store.update():
        table.write(df.filter("time < 50"))
    with store.update():
        table.write(df.filter("time >= 50"))
        assert table.read(df.filter("int(key) < 120")).count() == 120
    for key_count in (0, 3, 390, 500):
        assert table.read(df.filter(f"int(key) < {key_count}")).count() == key_count
    assert table.read(between=(-1, 50)).count() == 52 * 50


def test_user_id_store_deduplicates_users(spark, tmp_path):
    user_store = UserIdStore(spark, str(tmp_path / "users"))
    for user_ids in (["7", "7", "07"], ["7", ""], ["07"]):
        user_store.add(
            spark.range(1).select(F.explode(F.lit(user_ids)).alias("user_id"))
        )
    assert collect_sorted_rows(user_store.read()) == [("",), ("07",), ("7",)]


def test_intermediates_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with temporary_intermediates(spark):
        temp_file = materialize(spark.range(3)).inputFiles()[0]
        assert temp_file.startswith(
            files.qualify_path(spark, get_checkpoint_dir(spark)).replace(
                "file:/", "file:///"
            )
        )
    assert not files.exists(spark, temp_file) and outer_df.count() == 3


def test_only_intermediates_can_be_discarded(spark):
    materialized_df = materialize(spark.range(3))
    path, row_count, size, _ = get_materialization_info(materialized_df)
    discard(spark.read.parquet(path))
    assert files.exists(spark, path) and (row_count, size) == (3, 72)
    discard(materialized_df)
    assert not files.exists(spark, path)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
