from __future__ import annotations

from pathlib import Path

import pytest

from tablewright import runtime
from tablewright.sources.warehouse import Journal, Table, Warehouse
from tests.support import FailingWarehouse, Outage, create_session

NUMBERS = Table("numbers", {"id": "bigint"})
KEYED_NUMBERS = Table("numbers", {"id": "bigint"}, key="id")


def read_stored_ids(warehouse) -> list[int]:
    return sorted(row.id for row in warehouse.read("numbers").collect())


def test_table_can_be_replaced_from_its_own_rows(spark, warehouse):
    warehouse.replace(NUMBERS, spark.range(3))
    warehouse.append(NUMBERS, spark.range(3, 5))
    snapshot_df = warehouse.read("numbers")
    warehouse.replace(NUMBERS, snapshot_df.filter("id > 2"))
    assert read_stored_ids(warehouse) == [3, 4]
    assert snapshot_df.count() == 5
    assert len(warehouse.unused_folders("numbers")) == 2


@pytest.mark.parametrize("write", ["replace", "append"])
def test_uncommitted_write_is_not_visible(spark, warehouse, write):
    warehouse.replace(NUMBERS, spark.range(2))
    with pytest.raises(Outage):
        getattr(FailingWarehouse(warehouse, "numbers"), write)(NUMBERS, spark.range(9))
    assert read_stored_ids(warehouse) == [0, 1]


def test_merge_rewrites_only_files_with_matching_keys(as_if_large, tmp_path):
    warehouse = Warehouse(as_if_large, str(tmp_path))
    step = 2**27
    warehouse.replace(KEYED_NUMBERS, as_if_large.range(-4 * step, 12 * step, step))
    assert (
        warehouse.files_holding(
            KEYED_NUMBERS, as_if_large.range(12 * step, 20 * step, 2**16)
        )
        == set()
    )
    assert warehouse.files_holding(KEYED_NUMBERS, as_if_large.range(1, 99)) == set()

    touched_files = warehouse.files_holding(
        KEYED_NUMBERS, as_if_large.range(7 * step, 9 * step, step)
    )
    assert sorted(
        row.id // step for row in warehouse.read("numbers", touched_files).collect()
    ) == list(range(4, 12))
    untouched_files = warehouse.files_holding(
        KEYED_NUMBERS, as_if_large.range(-step, step, step)
    )
    warehouse.replace_files(
        KEYED_NUMBERS, touched_files, as_if_large.range(5 * step, 6 * step, step)
    )
    assert read_stored_ids(warehouse) == [
        number * step for number in (*range(-4, 4), 5)
    ]
    assert untouched_files < warehouse.files_holding(
        KEYED_NUMBERS, warehouse.read("numbers")
    )

    warehouse.replace_files(KEYED_NUMBERS, untouched_files, as_if_large.range(0))
    assert (read_stored_ids(warehouse), len(warehouse.unused_folders("numbers"))) == (
        [5 * step],
        1,
    )


def test_compaction_preserves_rows_and_labels(spark, warehouse):
    for batch in range(3):
        warehouse.append(NUMBERS, spark.range(batch, batch + 1), batch=batch)
    warehouse.compact(NUMBERS)
    assert read_stored_ids(warehouse) == [0, 1, 2]
    assert warehouse.labels("numbers") == {"batch": 2}
    assert len(warehouse.unused_folders("numbers")) == 3


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.replace(NUMBERS, spark.range(2))
    with pytest.raises(ValueError, match="stored as"):
        warehouse.append(Table("numbers", {"id": "string"}), spark.range(2))


def test_journal_returns_latest_entry_at_every_length(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "notes"))
    assert journal.latest() == {}
    for number in range(18):
        journal.add({"number": number})
        assert journal.latest() == {"number": number}


def test_scratch_dir_is_under_checkpoint_dir_and_cleanup_preserves_other_files(
    spark, tmp_path
):
    (tmp_path / "someone_elses").touch()
    session = create_session(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with runtime.scratch_scope():
        (folder,) = runtime.run_concurrently(
            session, [lambda: runtime.scratch_dir(session, "test")]
        )
        assert Path(folder).parent == tmp_path
    assert [path.name for path in tmp_path.iterdir()] == ["someone_elses"]
