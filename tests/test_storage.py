from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from tallyflow.operators.frames import create_literal_df
from tallyflow.storage.lookup import (
    COMPACTION_THRESHOLD,
    KeyedTable,
    BucketedLog,
    hash_bucket,
)
from tallyflow.storage.tables import BatchTable, store
from tallyflow.storage.workspace import get_checkpoint_root
from tests.support import collect_sorted_rows

SCHEMA = "key string, value int"


def test_batch_append_is_idempotent(spark, folder):
    table = BatchTable(spark, folder, SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    assert table.append(create_literal_df(spark, [("a", 1)], SCHEMA), 4)
    assert not table.append(create_literal_df(spark, [("a", 2)], SCHEMA), 4)
    assert table.append(create_literal_df(spark, [("b", 3)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 3)]
    assert collect_sorted_rows(table.read(before=5)) == [("a", 1)]


def test_failed_write_is_not_visible_to_readers(spark, folder):
    df = spark.range(4, numPartitions=4)
    store(df, folder)
    with pytest.raises(Exception, match="disk full"):
        store(df.filter(assert_true(col("id") < 3, "disk full").isNull()), folder)
    assert BatchTable(spark, folder, "id bigint").read_latest().count() == 4
    assert spark.read.parquet(folder).count() == 4


def test_upserts_survive_compaction_and_retries(spark, folder):
    table = KeyedTable(spark, folder, SCHEMA, ["key"], merge_after=3)
    expected = {}
    snapshots = []
    for batch_id in range(6):
        changes = [("hot", batch_id), (f"key{batch_id % 4}", batch_id)]
        assert table.upsert(create_literal_df(spark, changes, SCHEMA), batch_id)
        assert not table.upsert(
            create_literal_df(spark, [("hot", -1)], SCHEMA), batch_id
        )
        assert collect_sorted_rows(table.written_in(batch_id)) == changes
        expected.update(changes)
        snapshots.append(sorted(expected.items()))

    assert table.versions().count() == len(expected)
    assert [
        collect_sorted_rows(table.read(before=batch_id + 1)) for batch_id in range(6)
    ] == snapshots


def test_lookup_file_count_stays_bounded_as_history_grows(spark, folder):
    log = BucketedLog(spark, folder, "id bigint", hash_bucket("id"))
    for batch_id in range(43):
        log.append(
            spark.range(3 * batch_id, 3 * batch_id + 3, numPartitions=1), batch_id
        )

    lookup_keys = spark.range(7, 8)
    for before in (16, 31, 40, 43):
        candidates = log.read(before, near=lookup_keys)
        assert len(candidates.inputFiles()) <= before % COMPACTION_THRESHOLD + 2
        assert candidates.filter("id = 7").count() == 1
    assert collect_sorted_rows(log.read(before=30)) == [(n,) for n in range(90)]
    assert collect_sorted_rows(log.unseen(spark.range(131), ["id"])) == [(129,), (130,)]


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=str, setCheckpointDir=str)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_checkpoint_root(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:/a/"})
        )
        == "hdfs:/a"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(make_fake_session("yarn", {}))
