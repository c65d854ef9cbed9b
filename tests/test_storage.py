"""Tests that table writes are atomic and rewrite only the necessary files."""

from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tallyhouse.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
)
from tallyhouse.storage.upsert import upsert
from tallyhouse.storage.warehouse import Warehouse
from tests.support.tables import values

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 1, day) for day in (6, 7, 8))


@pytest.fixture
def rows(spark):
    def build_dataframe(*records):
        values_sql = ", ".join(
            f"(string({'NULL' if key is None else repr(key)}), DATE '{d}', {n})"
            for key, d, n in records
        )
        return spark.sql(f"VALUES {values_sql} AS rows(id, day, n)")

    return build_dataframe


@pytest.fixture
def table(warehouse, rows):
    seeded_table = warehouse.table("marts", "things", partition_by="day", key=["id"])
    seeded_table.replace(
        rows(("a", MONDAY, 1), ("b", TUESDAY, 2), (None, WEDNESDAY, 3)), {"run": 1}
    )
    return seeded_table


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("marts", "nothing").read()


def test_failed_write_leaves_rows_and_progress_unchanged(table):
    rows_before = values(table.read())
    failing_df = table.read().selectExpr(
        "id", "day", "if(n = 2, raise_error('stopped'), n) AS n"
    )
    for write in (table.replace, table.append, partial(upsert, table)):
        with pytest.raises(PySparkException):
            write(failing_df, progress={"run": 2})
    assert (values(table.read()), table.progress) == (rows_before, {"run": 1})


def test_overwriting_table_from_itself_preserves_snapshot_isolation(table):
    original_df = table.read()
    table.replace(original_df.where("n > 2"))
    assert (original_df.count(), values(table.read())) == (3, [(None, WEDNESDAY, 3)])


def test_upsert_inserts_moves_and_deletes_rows(table, rows, warehouse):
    upsert(table, rows(("a", TUESDAY, 10), ("c", MONDAY, 4), (None, MONDAY, 5)))
    replaced_keys_df = rows(
        ("a", TUESDAY, 0), ("b", TUESDAY, 0), ("c", MONDAY, 0)
    ).select("id")
    upsert(
        table,
        rows(("a", TUESDAY, 11)),
        [MONDAY, TUESDAY],
        {"batch": 7},
        instead_of=replaced_keys_df,
    )
    assert values(warehouse.table("marts", "things").read()) == [
        (None, MONDAY, 5),
        ("a", TUESDAY, 11),
    ]
    assert table.progress == {"run": 1, "batch": 7}


def test_upsert_uses_copy_on_write_for_affected_partitions_only(spark, table, rows):
    folders_before = set(table.data_folders())
    upsert(table, rows(("a", TUESDAY, 10)), [MONDAY, TUESDAY])
    assert [
        Path(folder).name for folder in folders_before & set(table.data_folders())
    ] == [f"day={WEDNESDAY}"]
    assert values(spark.read.parquet(*table.read().inputFiles()), "id", "n") == [
        (None, 3),
        ("a", 10),
        ("b", 2),
    ]


def test_append_writes_rows_to_their_date_partition(table, rows):
    table.append(rows(("a", MONDAY, 10), ("c", TUESDAY, 11)))
    assert values(table.read_dates([MONDAY]), "n") == [(1,), (10,)]
    assert (
        len(table.read_dates([MONDAY]).inputFiles()) == 2
        and table.read_dates([]).isEmpty()
    )


def test_replace_dates_clears_partitions_without_new_rows(table, rows):
    table.replace_dates(rows(("z", MONDAY, 9)), [MONDAY, TUESDAY])
    assert values(table.read()) == [(None, WEDNESDAY, 3), ("z", MONDAY, 9)]


def test_superseded_folders_contain_exactly_the_obsolete_files(table, rows, warehouse):
    table.replace(table.read())
    upsert(table, rows(("a", TUESDAY, 10)), [MONDAY, TUESDAY])
    table.append(rows(("b", TUESDAY, 20)))
    current_files = {
        Path(file.removeprefix("file://")) for file in table.read().inputFiles()
    }
    superseded_files = {
        file
        for folder in warehouse.superseded_folders()
        for file in Path(folder).rglob("*.parquet")
    }
    assert (
        superseded_files
        == set(Path(table.folder.location).rglob("*.parquet")) - current_files
    )


def test_only_the_run_that_wrote_a_folder_can_remove_it(spark, table, warehouse):
    table.replace(table.read())
    (superseded_folder,) = table.superseded_folders()
    assert not Warehouse(spark, warehouse.folder.location).folder.remove_if_own(
        superseded_folder
    )
    assert (
        not table.folder.remove_if_own(table.folder.location)
        and Path(superseded_folder).exists()
    )
    assert (
        table.folder.remove_if_own(superseded_folder)
        and not Path(superseded_folder).exists()
    )


def test_file_set_points_to_last_successful_write(warehouse):
    file_set = warehouse.files("exports", "notes")
    committed_folder = file_set.replace(lambda folder: Path(folder).mkdir(parents=True))
    with pytest.raises(ZeroDivisionError):
        file_set.replace(lambda _: 1 / 0)
    assert file_set.current() == committed_folder


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in file
        for file in materialized_df.inputFiles()
    )


def test_create_scratch_folder_raises_on_cluster_without_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "anything"
        )
