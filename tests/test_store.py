"""Tests that tables are published atomically and scratch data is cleaned up after use."""

from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_executed_plan, collect_rows
from thermoline import TableStore
from thermoline.operators.relational import create_literal_df
from thermoline.session import run_concurrently
from thermoline.sources.partitioned import Partitioned
from thermoline.sources.scratch import materialize, scratch_path, scratch_scope


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, rows, "key string, value bigint")


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: TableStore(spark, str(tmp_path))


def test_changes_are_visible_only_after_publish(reopen, pairs):
    store = reopen()
    store.replace_all({"a": pairs(("x", 1)), "b": pairs(("x", 1))})
    assert "a" not in reopen()
    store.publish(run=1)
    store.replace("a", pairs(("x", 2)))
    store.append("b", pairs(("y", 2)))
    assert (
        collect_rows(reopen().read("a"))
        == collect_rows(reopen().read("b"))
        == [("x", 1)]
    )
    store.publish()
    assert collect_rows(reopen().read("a")) == [("x", 2)]
    assert reopen().read("b").count() == 2
    assert reopen().notes == {"run": 1}


def test_store_opens_latest_release(reopen):
    for version in range(1, 12):
        reopen().publish(number=version)
        assert reopen().notes["number"] == version


def test_stale_writer_cannot_publish(reopen):
    stale_writer = reopen()
    concurrent_writer = reopen()
    concurrent_writer.publish()
    with pytest.raises(FileExistsError):
        stale_writer.publish()


def test_upsert_replaces_and_deletes_by_key(reopen, pairs):
    store = reopen()
    table = Partitioned("t", "key", ("key",))
    store.replace(
        "t", pairs(("a", 1), ("a", 2), ("b", 1), ("c", 1), ("d", 1), (None, 1))
    )
    table.upsert(
        store, pairs(("a", 3), (None, 3), (None, 4)), withdraw=pairs(("b", 0), ("c", 0))
    )
    table.upsert(store, pairs(("b", 5)))
    store.publish()
    assert_same_rows(
        collect_rows(reopen().read("t")),
        [("a", 3), ("b", 5), ("d", 1), (None, 3), (None, 4)],
    )
    assert "Join" not in get_executed_plan(reopen().read("t"))


def test_small_batches_rewrite_only_affected_partition(spark, reopen):
    def create_dated_df(*rows):
        return create_literal_df(
            spark,
            [(i, date(2024, 1, 1) + timedelta(day)) for i, day in rows],
            "no int, day date",
        )

    store = reopen()
    table = Partitioned("t", "day", ("no",))
    table.append(store, create_dated_df(*((-day, day) for day in range(1, 180))))
    before = store.partitions("t")
    for i in range(20):
        (table.append_unseen if i < 18 else table.upsert)(
            store, create_dated_df((i, 179), (0, 179))
        )
    after = store.partitions("t")
    (changed_partition,) = (
        partition for partition in after if after[partition] != before[partition]
    )
    assert len(after) > 20 and len(after[changed_partition]) == 1
    assert_same_rows(
        collect_rows(store.read("t").select("no")), [(i,) for i in range(-179, 20)]
    )
    assert len(table.around(store, create_dated_df((0, 179))).inputFiles()) == 1
    assert before[changed_partition][0] in store.superseded_folders()
    assert not any(
        path.startswith(tuple(store.superseded_folders())) for (path,) in after.values()
    )


def test_split_routes_rows_and_columns_to_each_table(reopen, pairs):
    store = reopen()
    store.split(
        pairs(("a", 1), ("b", 2)),
        F.col("key"),
        {"a": ["value"], "b": ["key", "value"], "c": ["key"]},
    )
    store.publish()
    assert [collect_rows(reopen().read(name)) for name in "abc"] == [
        [(1,)],
        [("b", 2)],
        [],
    ]
    assert store.superseded_folders() == []


def test_superseded_folders_are_listed_but_not_deleted(reopen, pairs):
    store = reopen()
    old_df = store.replace("t", pairs(("a", 1)))
    store.replace("t", pairs(("a", 2)))
    assert store.superseded_folders() == [
        str(Path(urlparse(old_df.inputFiles()[0]).path).parent)
    ]
    assert collect_rows(old_df) == [("a", 1)]


def test_scratch_scope_deletes_only_its_own_files(spark, pairs):
    unscoped_df = materialize(pairs(("a", 1)))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(pairs(("b", 2))))
    assert not Path(urlparse(scoped_df.inputFiles()[0]).path).exists()
    assert unscoped_df.count() == 1


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "step")
