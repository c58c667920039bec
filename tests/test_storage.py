import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from starmill.operators.frames import create_local_df
from starmill.operators.upsert import INSERTED, UNCHANGED, UPDATED
from starmill.schema import TEXT, WHOLE
from starmill.session import MissingSetting
from starmill.storage import store as store_module
from starmill.storage.filesystem import FileSystem
from starmill.storage.scratch import (
    SHARED_FOLDER_SETTING,
    scratch_folder,
    shared_folder,
)
from starmill.storage.store import ConcurrentWriteError, TableStore
from tests.support.compare import sorted_rows

COLUMNS = {"k": WHOLE, "v": TEXT}


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    """Create a store with a table ``t`` containing keys 0 to 19."""
    store = TableStore(spark, str(tmp_path / "store"))
    with store.transaction():
        store.create("t", COLUMNS, ["k"])
        store.append(
            "t", create_local_df(spark, [(key, "old") for key in range(20)], COLUMNS)
        )
    return store


def reopen_store(store: TableStore, version: int | None = None) -> TableStore:
    return TableStore(store.spark, store.location, version)


def merge(store: TableStore, *changes: tuple[int, str, str]) -> None:
    store.merge(
        "t", create_local_df(store.spark, changes, {**COLUMNS, "outcome": TEXT})
    )


def test_commit_is_atomic_and_old_versions_stay_readable(store):
    with store.transaction():
        merge(
            store, (0, "new", UPDATED), (1, "ignored", UNCHANGED), (20, "new", INSERTED)
        )
        store.notes["done"] = True
        assert (reopen_store(store).row_count("t"), reopen_store(store).notes) == (
            20,
            {},
        )
    assert sorted_rows(reopen_store(store).read("t").filter("v != 'old'")) == [
        (0, "new"),
        (20, "new"),
    ]
    assert (reopen_store(store).row_count("t"), reopen_store(store).notes) == (
        21,
        {"done": True},
    )
    assert reopen_store(store, version=1).read("t").filter("v = 'old'").count() == 20


def test_failed_transaction_rolls_back_without_orphan_folders(store):
    with pytest.raises(KeyError), store.transaction():
        merge(store, (20, "new", INSERTED))
        store.read("absent")
    assert store.row_count("t") == reopen_store(store).row_count("t") == 20
    assert store.unused_folders() == []


def test_concurrent_write_is_rejected(store):
    stale_store = reopen_store(store)
    with store.transaction():
        merge(store, (20, "first", INSERTED))
    with pytest.raises(ConcurrentWriteError), stale_store.transaction():
        merge(stale_store, (20, "second", INSERTED))
    assert sorted_rows(reopen_store(store).read("t").filter("k = 20")) == [
        (20, "first")
    ]


def test_compaction_preserves_rows(store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 4)
    monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
    expected = dict.fromkeys(range(20), "old")
    for step in range(9):
        changes = [
            (key, f"v{step}", UPDATED) for key in (0, 2 * step + 1, 2 * step + 2)
        ]
        changes.append((20 + step, "new", INSERTED))
        with store.transaction():
            merge(store, *changes)
        expected |= {key: value for key, value, _ in changes}
        assert sorted_rows(reopen_store(store).read("t")) == sorted(expected.items())
        assert len(store.tables["t"].parts) <= 4 and len(store.tables["t"].patches) <= 2
    assert store.unused_folders()


def test_schema_change_on_non_empty_table_is_rejected(store):
    with pytest.raises(ValueError, match="other columns"):
        store.create("t", {"k": TEXT})


def test_copied_store_is_independent_of_original(spark, store, tmp_path):
    copied_store = TableStore(
        spark, str(shutil.copytree(store.location, tmp_path / "copy"))
    )
    assert all("/copy/" in path for path in copied_store.read("t").inputFiles())


def test_only_folders_created_by_same_instance_are_deleted(spark, store):
    [part] = store.tables["t"].parts
    other_store = reopen_store(store)
    with other_store.transaction():
        other_store.truncate("t")
    FileSystem(spark, store.location).discard(store.location)
    assert other_store.read("t").isEmpty()
    assert Path(part.folder).exists()


def test_scratch_folder_is_under_shared_folder(spark):
    assert scratch_folder(spark, "x").startswith(shared_folder(spark))


def test_cluster_requires_shared_folder_setting():
    conf = {"spark.master": "yarn"}
    mock_spark = SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
    )
    with pytest.raises(MissingSetting):
        shared_folder(mock_spark)
    conf[SHARED_FOLDER_SETTING] = "hdfs:///shared"
    assert shared_folder(mock_spark) == "hdfs:///shared"
