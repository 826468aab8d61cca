"""Tests for folder sinks, versioned tables and scratch storage."""

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from jamflow import filesystem
from jamflow.scratch import checkpoint, materialize, releasing_scratch, new_scratch_path
from jamflow.session import using_settings
from jamflow.sinks import folders
from jamflow.sinks.versioned import VersionedTable
from tests.compare import read_csv_parts, read_csv_rows, collect_sorted_rows
from tests.tables import make_df, write_files

NUMBER = st.none() | st.floats()
SIGHTING = st.fixed_dictionaries(
    {
        "city": st.none()
        | st.text(alphabet='a,"\\\r\n #é\t😀', max_size=6)
        | st.just("null"),
        "speed": NUMBER,
        "tiempo": st.none() | st.datetimes(datetime(1990, 1, 1), datetime(2090, 1, 1)),
        "line": st.none()
        | st.lists(st.none() | st.fixed_dictionaries({"x": NUMBER, "y": NUMBER})),
    }
)


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key string, value int")


def with_failing_column(df):
    return df.withColumn("value", expr("int(raise_error('stopped at ' || key))"))


@given(st.lists(SIGHTING, min_size=20, max_size=30))
def test_csv_round_trip_is_exact(spark, like_a_cluster, rows):
    df = make_df(spark, "jam_sightings", rows).select("city", "speed", "tiempo", "line")
    written_df = folders.write_csv(df, new_scratch_path(spark, "csv"))
    assert sorted(map(repr, collect_sorted_rows(written_df))) == sorted(
        map(repr, collect_sorted_rows(df))
    )


def test_rerun_overwrites_output_but_not_unrelated_files(spark, tmp_path):
    for value in (1, 2):
        folders.write_csv(
            make_key_value_df(spark, ("a", value)),
            f"{tmp_path}/new/out",
            ["value", "key"],
        )
    assert read_csv_rows(tmp_path / "new/out") == [{"value": "2", "key": "a"}]
    for folder, name in (("archive", "01/a.json"), ("new/out", "notes.txt")):
        write_files(tmp_path / folder, {name: "{}"})
        with pytest.raises(FileExistsError):
            folders.write_csv(make_key_value_df(spark), f"{tmp_path}/{folder}")
        assert (tmp_path / folder / name).exists()


def test_csv_append_requires_matching_columns(spark, tmp_path):
    for key in "ab":
        folders.append_csv(make_key_value_df(spark, (key, 1)), str(tmp_path))
    assert sorted(row["key"] for row in read_csv_rows(tmp_path)) == ["a", "b"]
    with pytest.raises(ValueError, match="Cannot append"):
        folders.append_csv(
            make_key_value_df(spark, ("c", 1)).select("value", "key"), str(tmp_path)
        )


def test_snapshot_csv_keeps_rows_contiguous_and_filters_by_time(
    spark, like_a_cluster, tmp_path
):
    tokens = [
        "2024-01-08_085459",
        "2024-01-08_085459",
        "2024-01-09 08:54:59",
        "late",
        "",
    ]
    rows = [
        (snapshot_id, pos, token)
        for pos in range(9)
        for snapshot_id, token in enumerate(tokens)
    ]
    sightings_df = spark.createDataFrame(rows, "snapshot_id long, pos int, time string")
    folders.write_snapshot_csv(sightings_df, str(tmp_path))
    for _, *records in read_csv_parts(tmp_path):
        assert [int(pos) for _, pos, _ in records] == list(range(9)) * (
            len(records) // 9
        )
    for token in tokens:
        matched_df = folders.read_snapshot_csv(
            spark, str(tmp_path), sightings_df.schema, time=token
        )
        assert matched_df.count() == 9 * tokens.count(token)


def test_pruned_snapshots_can_be_filtered_by_fecha(spark, tmp_path):
    tokens = ("20240108085459", "20240108090000", "x")
    rows = [(token, json.dumps({"fecha": token})) for token in tokens]
    snapshots_df = spark.createDataFrame(rows, "fecha string, snapshot_json string")
    folders.write_clean_json(snapshots_df, str(tmp_path))
    for row in rows:
        assert collect_sorted_rows(
            folders.read_clean_json(spark, str(tmp_path), fecha=row[0])
        ) == [row]


def test_upsert_replaces_all_rows_with_matching_keys(spark, like_a_cluster, tmp_path):
    table = VersionedTable(spark, str(tmp_path), keys=["key"], compact_after=3)
    table.replace(
        make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1))
    )
    table.upsert(make_key_value_df(spark, ("a", 3), ("d", 1), (None, 2)))
    table.upsert(
        make_key_value_df(spark, ("d", 2), ("d", 3)),
        cleared=make_key_value_df(spark, ("b", 0), ("d", 0)),
    )
    expected = [("a", 3), ("c", 1), ("d", 2), ("d", 3), (None, 2)]
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(
        table.read(only=make_key_value_df(spark, ("a", 0), ("b", 0)))
    ) == [("a", 3)]
    assert table.obsolete_folders() == []

    table.upsert(make_key_value_df(spark))
    assert len(table.obsolete_folders()) == 4
    assert collect_sorted_rows(table.read()) == expected


def test_small_upserts_do_not_rewrite_large_base_files(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path), keys=["key"], compact_after=5)
    table.replace(
        spark.range(50_000).selectExpr("string(id) AS key", "hash(id) AS value")
    )
    base_files = set(table.read().inputFiles())
    original_write = table._write
    written_row_counts = []

    def write_spy(*args):
        commit = original_write(*args)
        written_row_counts.append(len(pq.read_table(commit.folder)))
        return commit

    monkeypatch.setattr(table, "_write", write_spy)
    single_row_df = spark.range(0, 1, numPartitions=1)
    for i in range(16):
        updates_df = single_row_df.selectExpr(f"'{i}' AS key", "0 AS value")
        table.upsert(
            updates_df, cleared=single_row_df.selectExpr(f"'{100 + i}' AS key")
        )

    assert sum(written_row_counts) <= 4 * 32 and base_files <= set(
        table.read().inputFiles()
    )
    assert table.read().selectExpr("count(*)", "count_if(value = 0)").first() == (
        50_000 - 16,
        16,
    )
    assert len(list(tmp_path.rglob("_SUCCESS"))) <= 12


def test_active_commit_lookup_does_not_list_full_history(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path), compact_after=3)
    for version in (0, 150, 20_000, 30_099, 30_100):
        table.append(make_key_value_df(spark, ("a", version)), version)
    (tmp_path / "000009/00/v90000-from30101-unfinished").mkdir(parents=True)
    original_matching = filesystem.matching
    listed_paths = []

    def matching_spy(*args):
        listed_paths.extend(matches := original_matching(*args))
        return matches

    monkeypatch.setattr(filesystem, "matching", matching_spy)
    assert table.read().count() == 5
    assert {path[:9] for path in listed_paths if "_SUCCESS" in path} == {
        "000003/00",
        "000003/01",
    }


def test_replaying_a_version_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for version in (0, 1, 1):
        table.append(make_key_value_df(spark, ("a", version)), version)
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1)]


def test_commits_are_visible_when_session_disables_success_markers(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with using_settings(spark, dict.fromkeys(folders.SUCCESS_MARKER_OPTIONS, "false")):
        table.append(make_key_value_df(spark, ("a", 1)))
    assert table.exists()


def test_versioned_table_rejects_mismatched_columns(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(ValueError, match="has the columns"):
        table.append(make_key_value_df(spark, ("a", 1)).select("value", "key"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), keys=["key"])
    table.replace(make_key_value_df(spark, ("a", 1)))
    for write_fn in (table.replace, table.upsert):
        with pytest.raises(Exception, match="stopped at a"):
            write_fn(with_failing_column(table.read()))
        assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.replace(table.read().withColumn("value", col("value") + 1))
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )
    assert checkpoint(spark.range(3)).count() == 3
    assert list(Path(checkpoint_dir).glob("*/rdd-*"))


def test_scratch_scope_deletes_only_tables_it_created(spark):
    def data_exists(df):
        return filesystem.exists(spark, df.inputFiles()[0])

    with releasing_scratch(spark):
        outer_df = materialize(spark.range(3), "outer")
        with releasing_scratch(spark):
            inner_df = materialize(outer_df, "inner")
        assert data_exists(outer_df) and not data_exists(inner_df)
    assert not data_exists(outer_df)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(sparkContext=fake_context, conf={}), "anything"
        )
