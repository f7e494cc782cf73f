"""Test loading data into Parquet, catalog and JDBC tables."""

import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from daybook.errors import LoadError, TableMissingError
from daybook.schemas import BIGINT, DATE, DOUBLE, STRING, struct
from daybook.sources import database as database_module
from daybook.sources.catalog_table import CatalogTable
from daybook.sources.database import (
    Database,
    DatabaseTable,
    session_database,
    transaction,
)
from daybook.sources.files import HadoopFileSystem
from daybook.sources.parquet_table import ParquetTable
from tests.build import day, make_df
from tests.compare import assert_same_rows, collect_rows

SCHEMA = struct(id=BIGINT, date=DATE, value=DOUBLE, note=STRING)
KEY = ("id", "date")
DDL = "id bigint, date date, value double, note string"
OLD_ROWS = [(1, day("2024-03-10"), 0.1, "тихо "), (2, day("1969-12-31"), None, None)]
NEW_ROWS = [(2, day("2024-11-03"), 1 / 3, ""), (3, day("2024-11-03"), -4.0, "b")]


@pytest.fixture(params=[False, True], ids=["copied", "renamed"])
def swapping(request, database):
    return replace(database, swap_by_rename=request.param)


@pytest.fixture(params=["folder", "catalog", "database"])
def table(request, spark, tmp_path):
    if request.param == "folder":
        return ParquetTable(spark, str(tmp_path / "days"), SCHEMA, KEY)
    if request.param == "database":
        return DatabaseTable(
            spark, request.getfixturevalue("database"), "days", SCHEMA, KEY, "id"
        )
    namespace = f"space_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {namespace} LOCATION '{tmp_path / 'catalog'}'")
    return CatalogTable(spark, f"{namespace}.days", SCHEMA, KEY)


@pytest.fixture
def by_id(spark, tmp_path) -> ParquetTable:
    table = ParquetTable(spark, str(tmp_path), SCHEMA, KEY, partition_by=F.col("id"))
    table.replace(make_df(spark, DDL, OLD_ROWS))
    return table


def test_ensure_creates_table_and_replace_preserves_declared_schema(spark, table):
    assert not table.exists()
    table.ensure()
    assert table.exists() and collect_rows(table.read()) == []

    assert table.replace(make_df(spark, DDL, OLD_ROWS)) == 2
    table.ensure()
    assert_same_rows(collect_rows(table.read()), OLD_ROWS)

    mistyped_df = make_df(spark, DDL, NEW_ROWS).selectExpr(
        "note", "value", "string(date)", "double(id)"
    )
    assert table.replace(mistyped_df) == 2
    assert table.read().dtypes == make_df(spark, DDL, []).dtypes
    assert_same_rows(collect_rows(table.read()), NEW_ROWS)


def test_failed_key_or_row_count_validation_leaves_table_unchanged(spark, table):
    table.replace(make_df(spark, DDL, OLD_ROWS))
    for rows in (
        NEW_ROWS + [(None, day("2024-01-01"), 1.0, "")],
        NEW_ROWS + [(*NEW_ROWS[0][:2], 9.0, "")],
    ):
        with pytest.raises(LoadError, match="null or repeated key"):
            table.replace(make_df(spark, DDL, rows))
    with pytest.raises(LoadError, match="expected 3 rows, found 2"):
        table.replace(make_df(spark, DDL, NEW_ROWS), expected_rows=3)
    assert_same_rows(collect_rows(table.read()), OLD_ROWS)


def test_ensure_fails_if_creation_had_no_effect(table, monkeypatch):
    monkeypatch.setattr(table, "_create", lambda: None)
    with pytest.raises(TableMissingError):
        table.ensure()


def test_merge_rewrites_only_affected_partitions(spark, by_id):
    unaffected_dirs = by_id.folders({"1"})
    assert by_id.merge(make_df(spark, DDL, NEW_ROWS), lambda df: df, {"batch": 4}) == {
        "2",
        "3",
    }
    assert by_id.folders({"1"}) == unaffected_dirs
    assert by_id.progress() == {"batch": 4}
    assert_same_rows(collect_rows(by_id.read()), OLD_ROWS + NEW_ROWS)


def test_upsert_across_multiple_tasks_keeps_latest_row_per_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("daybook.sources.parquet_table.ROWS_PER_UPSERT_TASK", 10)
    table = ParquetTable(
        spark, str(tmp_path), SCHEMA, KEY, partition_by=F.month("date")
    )
    date = day("2024-01-01")
    table.upsert(
        make_df(spark, DDL, [(n, date, 20.0, "stored") for n in range(40)]), ["value"]
    )
    updates = [(n, date, n + 0.5, "new") for n in range(10, 50)]
    table.upsert(make_df(spark, DDL, updates * 2), ["value"])
    assert [row[-1] for row in sorted(collect_rows(table.read()))] == [
        "stored"
    ] * 20 + ["new"] * 30


def test_merge_can_empty_partition_but_rejects_writes_to_unaffected_partitions(
    spark, by_id
):
    updates_df = make_df(spark, DDL, NEW_ROWS[:1])
    with pytest.raises(LoadError, match="partitions that are to stay"):
        by_id.merge(updates_df, lambda df: df.withColumn("id", F.lit(1)))
    by_id.merge(updates_df, lambda df: df.filter("value > 100"))
    assert collect_rows(by_id.read()) == OLD_ROWS[:1]


def test_failure_before_commit_leaves_table_unchanged(spark, by_id, stop_at_commit):
    with stop_at_commit():
        by_id.merge(make_df(spark, DDL, NEW_ROWS), lambda df: df, {"batch": 1})
    assert by_id.progress() == {}
    assert_same_rows(collect_rows(by_id.read()), OLD_ROWS)


def test_read_has_snapshot_isolation(spark, by_id):
    snapshot_df = by_id.read()
    by_id.replace(make_df(spark, DDL, NEW_ROWS))
    assert_same_rows(collect_rows(snapshot_df), OLD_ROWS)


def test_conflicting_merge_fails_and_preserves_concurrent_commit(spark, by_id):
    def merge_with_concurrent_write(df):
        by_id.replace(make_df(spark, DDL, NEW_ROWS))
        return df.distinct()

    with pytest.raises(FileExistsError):
        by_id.merge(make_df(spark, DDL, OLD_ROWS), merge_with_concurrent_write)
    assert_same_rows(collect_rows(by_id.read()), NEW_ROWS)


def test_detects_rows_lost_between_write_and_commit(spark, by_id, monkeypatch):
    original_scan = by_id._scan
    with monkeypatch.context() as patch, pytest.raises(
        LoadError, match="expected 2 rows, found 1"
    ):
        patch.setattr(by_id, "_scan", lambda dirs: original_scan(dirs[:1]))
        by_id.replace(make_df(spark, DDL, NEW_ROWS))
    assert_same_rows(collect_rows(by_id.read()), OLD_ROWS)


def test_parquet_table_rejects_schema_mismatch(spark, by_id):
    with pytest.raises(LoadError, match="other columns"):
        ParquetTable(spark, by_id.path, struct(id=BIGINT)).replace(spark.range(1))


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.json")
    HadoopFileSystem(spark, path).create_text(path, "первый")
    with pytest.raises(FileExistsError):
        HadoopFileSystem(spark, path).create_text(path, "second")
    assert (
        HadoopFileSystem(spark, path).read_text(path)
        == Path(path).read_text("utf-8")
        == "первый"
    )


def test_database_enforces_primary_key_after_load(spark, swapping):
    DatabaseTable(spark, swapping, 'my.odd "name"', SCHEMA, KEY).replace(
        make_df(spark, DDL, OLD_ROWS)
    )
    quoted_name = database_module.quote_table('my.odd "name"')
    with pytest.raises(Py4JJavaError, match="duplicate key"), transaction(
        spark, swapping
    ) as txn:
        txn.execute(f"INSERT INTO {quoted_name} SELECT * FROM {quoted_name}")


def test_exists_ignores_similarly_named_tables(spark, database):
    DatabaseTable(spark, database, "dailyXweather", SCHEMA, KEY).ensure()
    DatabaseTable(spark, database, "other.daily_weather", SCHEMA, KEY).ensure()
    assert not DatabaseTable(spark, database, "daily_weather", SCHEMA, KEY).exists()


def test_database_load_deduplicates_retried_writes_and_fails_on_missing_rows(
    spark, swapping, monkeypatch
):
    table = DatabaseTable(spark, swapping, "days", SCHEMA, KEY)
    append = database_module.append_rows

    monkeypatch.setattr(
        database_module, "append_rows", lambda df, *args: append(df.union(df), *args)
    )
    table.replace(make_df(spark, DDL, OLD_ROWS))

    monkeypatch.setattr(
        database_module, "append_rows", lambda df, *args: append(df.limit(1), *args)
    )
    with pytest.raises(LoadError, match="expected 2 rows, found 1"):
        table.replace(make_df(spark, DDL, NEW_ROWS))

    assert_same_rows(collect_rows(table.read()), OLD_ROWS)
    with transaction(spark, swapping) as txn:
        assert txn.first_row(
            "SELECT COUNT(*) FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'"
        ) == ["1"]


def test_parallel_load_uses_database_from_session_config(spark, database, configure):
    driver = "org.apache.derby.jdbc.EmbeddedDriver"
    settings = {"url": database.url, "writers": "4", "driver": driver}
    configure({f"spark.daybook.jdbc.{name}": value for name, value in settings.items()})
    rows = [(n, day("2024-01-01"), n / 7, None) for n in range(2000)]
    with session_database(spark) as configured_db:
        assert configured_db == Database(database.url, {"driver": driver}, writers=4)
        table = DatabaseTable(
            spark, configured_db, "days", SCHEMA, KEY, split_by="date"
        )
        table.replace(make_df(spark, DDL, rows).repartition(4))
    assert_same_rows(collect_rows(table.read()), rows)


def test_configured_jdbc_driver_is_loaded_before_connecting(spark, database):
    missing_driver_db = replace(database, properties={"driver": "no.such.Class"})
    with pytest.raises(Py4JJavaError, match="ClassNotFound"), transaction(
        spark, missing_driver_db
    ):
        pass


def test_database_repr_omits_credentials():
    # Dummy password used only in this test.
    assert "not-a-secret" not in repr(Database("jdbc:x", {"password": "not-a-secret"}))
