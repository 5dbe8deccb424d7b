from decimal import Decimal
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException

from haulsight.session import materialize, get_shared_folder, short_lived_tables
from haulsight.sources.store import Store, Transaction
from tests.comparison import assert_rows_equal


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key string, value int")


def test_replace_preserves_snapshot_isolation(spark, store, pairs):
    original_df = store.replace("t", pairs(("a", 1)))
    store.replace("t", pairs(("b", 2)))
    assert_rows_equal(original_df, [("a", 1)])
    assert_rows_equal(Store(spark, store.root).read("t"), [("b", 2)])
    assert [Path(folder).exists() for folder in store.unused_folders()] == [True]


def test_failed_transaction_commits_nothing(store, pairs):
    store.replace("t", pairs(("a", 1)))
    with pytest.raises(InterruptedError), store.transaction() as txn:
        txn.append("t", pairs(("b", 2)))
        txn.replace("other", pairs(("c", 3)))
        raise InterruptedError
    assert store.snapshot().table_names == ["t"]
    assert_rows_equal(store.read("t"), [("a", 1)])


def test_conflicting_commit_is_rejected(spark, store):
    with pytest.raises(FileExistsError), store.transaction(), Store(
        spark, store.root
    ).transaction() as concurrent_txn:
        concurrent_txn.properties["winner"] = "rival"
    assert store.snapshot().properties == {"winner": "rival"}


def test_snapshot_finds_latest_version_in_long_history(spark, store):
    for version in range(1, 20):
        with store.transaction():
            pass
        assert Store(spark, store.root).snapshot().version == version


def test_compaction_preserves_upserts_and_deletes(store, pairs):
    store.replace("t", pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    with store.transaction() as txn:
        txn.upsert("t", pairs(("a", 6), ("d", 7)), ["key"])
        txn.delete("t", pairs(("b", 0), ("c", 0)).select("key"))
    with store.transaction() as txn:
        txn.append("t", pairs(("b", 8)))
    expected = [("a", 6), ("b", 8), ("d", 7), (None, 5)]
    assert_rows_equal(store.read("t"), expected)
    store.compact(0)
    assert_rows_equal(store.read("t"), expected)
    assert len(store.snapshot().folders()) == 1


@pytest.mark.parametrize("values", ["'abcd', 1", "'abc', 1000", "'abc', 'text'"])
def test_declared_schema_is_enforced_on_write(spark, store, values):
    with store.transaction() as txn:
        txn.create("t", {"code": "varchar(3)", "amount": "decimal(5,2)"})
        txn.append("t", spark.sql("SELECT 1.005 AS amount, 'a🚚c' AS code"))
    with pytest.raises(PySparkException), Store(spark, store.root).transaction() as txn:
        txn.append("t", spark.sql(f"SELECT {values}").toDF("code", "amount"))
    assert_rows_equal(store.read("t"), [("a🚚c", Decimal("1.01"))])


def test_tables_can_be_queried_by_name(spark, store, pairs):
    store.replace("stock", pairs(("a", 1), ("b", 2)))
    store.create_views()
    assert_rows_equal(spark.sql("SELECT sum(value) FROM STOCK"), [(3,)])
    with pytest.raises(KeyError):
        store.read("missing")


def test_materialize_writes_to_the_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scope_exit_deletes_only_its_own_temporary_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with short_lived_tables():
        with short_lived_tables():
            result_df = materialize(unscoped_df, outlive_block=True)
        scoped_files = materialize(result_df).inputFiles() + result_df.inputFiles()
    assert scoped_files and not any(
        Path(urlsplit(path).path).exists() for path in scoped_files
    )
    assert unscoped_df.count() == 3


def test_root_path_may_contain_glob_characters(spark, tmp_path, pairs):
    assert_rows_equal(
        Store(spark, str(tmp_path / "[2026] {a}*")).replace("t", pairs(("a", 1))),
        [("a", 1)],
    )


def test_compaction_bounds_folder_count_without_rewriting_large_folder(spark, store):
    store.replace("t", spark.range(100, 50_000))
    (large_folder,) = store.snapshot().folders()
    for n in range(7):
        with store.transaction() as txn:
            txn.append("t", spark.range(n, n + 1, numPartitions=1))
            txn.delete("t", spark.range(n - 2, 200, 100, numPartitions=1))
        store.compact(2)
        assert (
            len(store.snapshot().folders()) <= 4
            and large_folder in store.snapshot().folders()
        )
    assert_rows_equal(store.read("t").where("id < 107"), [(5,), (6,), (105,), (106,)])


def test_compaction_preserves_concurrent_writes(store, pairs, monkeypatch):
    store.replace("t", pairs(("a", 1), ("b", 2)))
    original_merge = Transaction._merge_folders

    def merge_with_concurrent_write(compaction_txn, *args):
        original_merge(compaction_txn, *args)
        with store.transaction() as txn:
            txn.upsert("t", pairs(("a", 3)), ["key"])

    monkeypatch.setattr(Transaction, "_merge_folders", merge_with_concurrent_write)
    store.compact(0)
    assert_rows_equal(store.read("t"), [("a", 3), ("b", 2)])


def test_lookup_prunes_buckets_by_key(spark, store, configure):
    configure("spark.sql.files.maxPartitionBytes", 4000)
    with store.transaction() as txn:
        txn.ensure_keyed("t", spark.range(0), ["id"])
        for df in (spark.range(10_000), spark.range(1000), spark.range(5)):
            txn.append("t", df)
    keys_df = spark.sql("SELECT explode(array(3, 700, 9999, -1)) AS id")
    assert_rows_equal(
        store.snapshot().lookup("t", keys_df), [(3,)] * 3 + [(700,)] * 2 + [(9999,)]
    )
    assert (
        len(store.snapshot().read("t", near=keys_df).inputFiles())
        < len(store.read("t").inputFiles()) / 3
    )


def test_small_append_without_size_estimate_writes_a_single_file(store, pairs):
    df = pairs(*((str(n), n) for n in range(50))).coalesce(1)
    with store.transaction() as txn:
        txn.ensure_keyed("t", df, ["key"])
        assert len(txn.append("t", df).inputFiles()) == 1
