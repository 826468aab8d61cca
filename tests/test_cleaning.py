"""Tests for the cleaning jobs and their output files. The malformed files are synthetic."""

import json
import logging
import random

import pytest
from pyspark.sql.functions import col, lit, nullif, udf

from jamflow.plans.audits.snapshots import run_validation
from jamflow.plans.cleaning import staging
from jamflow.plans.cleaning.archive import clean_year_folder, run_cleaning
from jamflow.plans.cleaning.flattening import save_sightings
from jamflow.plans.cleaning.joining import concat_csv_files
from jamflow.plans.cleaning.pruning import CorruptFileError, prune_snapshots
from jamflow.plans.steps import reducing, writing
from jamflow.schemas import ENVELOPE_KEYS, MISSING_MARKERS, EXCLUDED_JAM_KEYS
from jamflow.scratch import materialize
from jamflow.sinks.folders import read_clean_json
from jamflow.sinks.versioned import VersionedTable
from jamflow.sources.tables import load_archive, load_table
from tests.compare import assert_matches_sql, read_csv_rows, collect_sorted_rows
from tests.tables import START, make_file_table, make_df, snapshot_text, write_files


def make_twenty_sighting_archive():
    defaults = {"city": "A", "roadType": 1, "endNode": "E", "country": "XX"}
    jams = [defaults | {"uuid": n} for n in range(20)]
    jams[3]["city"], jams[9]["city"] = "NONE", "none"
    jams[5]["endNode"] = jams[6]["endNode"] = None
    del jams[7]["roadType"]
    later_jams = [jam | {"extraTag": "x", "laneCount": 2} for jam in jams[10:]]
    earlier_jams = [jam | {"laneCount": 1} for jam in jams[:10]]
    return {
        "2024/02/c000_20240101080000.json": snapshot_text(START, *earlier_jams),
        "2024/01/c000_20240102080000.json": snapshot_text(START, *later_jams),
        "2024/01/c000_cut.json": snapshot_text(START)[:-1],
        "2024/01/c000_tiny.json": "{}",
    }


def test_clean_year_folder_writes_expected_outputs(spark, like_a_cluster, tmp_path):
    write_files(tmp_path, make_twenty_sighting_archive())
    output_dir = tmp_path / "out"
    clean_year_folder(spark, f"{tmp_path}/2024", str(output_dir))

    clean_rows = read_csv_rows(output_dir / "clean")
    assert list(clean_rows[0]) == [
        "row_index",
        "uuid",
        "city",
        "roadtype",
        "lanecount",
        "time",
    ]
    assert [int(row["row_index"]) for row in clean_rows] == [
        n for n in range(20) if n not in (3, 7)
    ]
    assert all(row["row_index"] == row["uuid"] for row in clean_rows)
    report = read_csv_rows(output_dir / "null_fractions")
    null_fractions = {row["column_name"]: float(row["null_fraction"]) for row in report}
    assert null_fractions == {
        "uuid": 0,
        "city": 0.05,
        "endNode": 0.1,
        "roadType": 0.05,
        "extraTag": 0.5,
        "laneCount": 0,
        "time": 0,
    }
    assert [row["uuid"] for row in read_csv_rows(output_dir / "joined")] == [
        str(n) for n in range(20)
    ]
    assert len(read_csv_rows(output_dir / "snapshots/capture_day=2024-01-02")) == 10
    assert read_clean_json(spark, f"{output_dir}/pruned").count() == 2
    assert [
        (row["file_path"], row["status"])
        for row in read_csv_rows(output_dir / "set_aside")
    ] == [
        ("2024/01/c000_cut.json", "corrupt"),
        ("2024/01/c000_tiny.json", "too_small"),
    ]


def test_file_listing_scans_pruned_table_once(spark, tmp_path, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(path):
        read_count.add(1)
        return True

    def materialize_with_read_counter(df, label):
        return materialize(df, label).filter(udf(count_read, "boolean")("file_path"))

    monkeypatch.setattr(
        "jamflow.plans.cleaning.pruning.materialize", materialize_with_read_counter
    )
    run_cleaning(make_file_table(spark, make_twenty_sighting_archive()), str(tmp_path))
    # The listing reads all four files; saving and flattening each read the two valid snapshots.
    assert read_count.value == 4 + 2 + 2


def test_row_index_handles_null_contents_empty_snapshots_and_duplicate_files(
    spark, tmp_path
):
    line = [{"x": -0.0, "y": 1e-7}, None, {"x": None, "y": 0.1 + 0.2}]
    jams = {"uuid": "a", "line": line}, None, 7, {"uuid": None, "line": []}
    contents = {
        "2024/01/c000_1.json": snapshot_text(START),
        "2024/01/c000_2.json": snapshot_text(START, *jams),
        "2024/01/c000_3.json": "",
    }
    files_df = make_file_table(spark, contents).withColumn(
        "file_text", nullif("file_text", lit(""))
    )
    result = run_cleaning(files_df.union(files_df), str(tmp_path))
    assert result.fractions == {"uuid": 0.5, "line": 0, "time": 0}
    assert collect_sorted_rows(result.rows) == [
        (0, line, "2"),
        (1, [], "2"),
        (2, line, "2"),
        (3, [], "2"),
    ]
    assert [row["file_path"][-6:] for row in read_csv_rows(tmp_path / "set_aside")] == [
        "3.json"
    ] * 2


def test_rerun_overwrites_previous_output(spark, tmp_path):
    run_cleaning(make_file_table(spark, make_twenty_sighting_archive()), str(tmp_path))
    new_archive = {
        "2025/01/c000_20250101080000.json": snapshot_text(START, {"uuid": "new"})
    }
    run_cleaning(make_file_table(spark, new_archive), str(tmp_path))
    for name in ("snapshots", "joined", "clean"):
        assert [row["uuid"] for row in read_csv_rows(tmp_path / name)] == ["new"]
    assert read_clean_json(spark, f"{tmp_path}/pruned").count() == 1
    assert read_csv_rows(tmp_path / "set_aside") == []


def test_strict_mode_fails_before_writing(spark, tmp_path):
    with pytest.raises(CorruptFileError, match="c000_cut.json"):
        run_cleaning(
            make_file_table(spark, make_twenty_sighting_archive()),
            str(tmp_path),
            strict=True,
        )
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_pruning_preserves_other_fields(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    contents = dict(
        load_archive(spark, data_dir).select("file_path", "file_text").collect()
    )

    def drop_keys(value, keys):
        if not isinstance(value, dict):
            return value
        return {key: member for key, member in value.items() if key not in keys}

    pruned_rows = prune_snapshots(spark, data_dir).collect()
    assert pruned_rows
    for row in pruned_rows:
        expected = drop_keys(json.loads(contents[row["file_path"]]), ENVELOPE_KEYS)
        expected["fecha"] = row["fecha"]
        if expected.get("jams"):
            expected["jams"] = [
                drop_keys(jam, EXCLUDED_JAM_KEYS) for jam in expected["jams"]
            ]
        assert json.loads(row["snapshot_json"]) == expected


def test_concat_csv_files_unions_columns_by_name(spark, like_a_cluster, tmp_path):
    contents = {
        "b": 'lanes,city\n2,"x,\ny"\n3,NA\n',
        "a": "city,uuid\r\nNONE,1",
        "c": "unused\n",
    }
    files_df = spark.createDataFrame(
        contents.items(), "file_name string, file_text string"
    )
    concat_csv_files(files_df, str(tmp_path))
    assert [list(row.values()) for row in read_csv_rows(tmp_path)] == [
        ["0", "1", "NONE", "", ""],
        ["1", "", "x,\ny", "2", ""],
        ["2", "", "", "3", ""],
    ]
    assert list(read_csv_rows(tmp_path)[0]) == [
        "row_index",
        "uuid",
        "city",
        "lanes",
        "unused",
    ]


def test_sightings_are_partitioned_by_capture_day(spark, tmp_path):
    timestamps = ["2024-01-01 08:00:00", "2024-01-02 08:00:00", "soon"]
    rows = [
        {"snapshot_id": n, "tiempo": t, "jams": [{"uuid": "a"}]}
        for n, t in enumerate(timestamps)
    ]
    sightings_df = save_sightings(make_df(spark, "feed_snapshots", rows), str(tmp_path))
    assert (
        spark.read.parquet(f"{tmp_path}/capture_day=2024-01-02").first()["snapshot_id"]
        == 1
    )
    assert collect_sorted_rows(
        sightings_df.filter("capture_day IS NULL").select("snapshot_id")
    ) == [(2,)]


def test_validation_reports_each_rule(spark, tmp_path, caplog):
    rows = [{"snapshot_id": 1, "jams": [{"uuid": "a"}, None, {"uuid": "a"}]}] * 2
    with caplog.at_level(logging.INFO, "jamflow"):
        run_validation(make_df(spark, "feed_snapshots", rows), str(tmp_path))
    assert {"no_line: 3 findings", "repeated_uuid: 1 findings"} <= set(caplog.messages)
    counts = {
        row["rule"]: int(row["findings"])
        for row in read_csv_rows(tmp_path / "per_rule")
    }
    assert (
        sum(counts.values()) == spark.read.parquet(f"{tmp_path}/findings").count() == 7
    )


def test_staging_is_order_independent_idempotent_and_resumable(
    spark, awkward_dir, tmp_path, monkeypatch
):
    files_df = load_archive(spark, awkward_dir)
    paths = [row[0] for row in files_df.select("file_path").collect()]
    random.Random(0).shuffle(paths)
    first_df, second_df = (
        files_df.filter(col("file_path").isin(paths[start::3])) for start in (0, 1)
    )
    staging_area = staging.StagingArea(spark, str(tmp_path))
    staging_area.load(first_df)

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "append", interrupt)
        staging_area.load(second_df)
    staging_area.load(files_df)
    version = staging_area.sightings.version()
    staging_area.load(files_df)

    assert staging_area.sightings.version() == version
    assert (
        staging_area.ledger.read().count()
        == staging_area.ledger.read().distinct().count()
    )
    assert_matches_sql(
        staging_area.sightings.read(), staging.STAGE_NEW_FILES_SQL, awkward_dir
    )


def test_empty_snapshot_with_same_file_name_clears_staged_rows(spark, tmp_path):
    staging_area = staging.StagingArea(spark, str(tmp_path))
    staging_area.load(
        make_file_table(
            spark, {"2024/01/twin.json": snapshot_text(START, {"uuid": "a"})}
        )
    )
    staging_area.load(
        make_file_table(spark, {"2024/03/twin.json": snapshot_text(START)[:-1]})
    )
    assert staging_area.sightings.read().count() == 1
    staging_area.load(
        make_file_table(spark, {"2024/02/twin.json": snapshot_text(START)})
    )
    assert staging_area.sightings.read().isEmpty()


def is_missing(value):
    return (
        value is None
        or value != value
        or (isinstance(value, str) and value in MISSING_MARKERS)
    )


def expected_dense_columns(rows):
    return [
        name
        for name in rows[0]
        if 10 * sum(is_missing(row[name]) for row in rows) < len(rows)
    ]


def test_dropping_sparse_columns_keeps_every_row(spark, awkward_dir):
    rows = load_table(spark, awkward_dir, "jam_sightings").toArrow().to_pylist()
    result_df = reducing.sightings_in_dense_columns(spark, awkward_dir)
    assert (result_df.columns, result_df.count()) == (
        expected_dense_columns(rows),
        len(rows),
    )


def test_clean_feed_sightings_drops_sparse_columns_and_incomplete_rows(
    spark, small_dir
):
    snapshots_df = load_table(spark, small_dir, "feed_snapshots").orderBy(
        "file_name", "snapshot_id"
    )
    excluded_keys = {key.lower() for key in EXCLUDED_JAM_KEYS}
    rows = [
        {k: v for k, v in jam.items() if k not in excluded_keys}
        | {"time": snapshot["file_name"][5:-5]}
        for snapshot in snapshots_df.toArrow().to_pylist()
        for jam in snapshot["jams"] or []
    ]
    dense_columns = expected_dense_columns(rows)
    indexed_rows = [
        {"row_index": n} | {name: row[name] for name in dense_columns}
        for n, row in enumerate(rows)
    ]
    expected = [row for row in indexed_rows if not any(map(is_missing, row.values()))]
    assert (
        reducing.clean_feed_sightings(spark, small_dir).toArrow().to_pylist()
        == expected
    )


def test_json_serialization_preserves_values(spark, small_dir):
    sightings = load_table(spark, small_dir, "jam_sightings").toArrow().to_pylist()
    lines = {(row["snapshot_id"], row["pos"]): row["line"] for row in sightings}
    for snapshot_id, pos, text in writing.polylines_as_text(spark, small_dir).collect():
        assert (text and json.loads(text)) == lines[snapshot_id, pos]

    snapshots = load_table(spark, small_dir, "feed_snapshots").collect()
    lines = writing.snapshots_as_json(spark, small_dir).collect()
    parsed_snapshots = [json.loads(text) for _, text in lines]
    assert sorted(
        (s["fecha"], len(s.get("jams", []))) for s in parsed_snapshots
    ) == sorted((s["file_name"][5:-5], len(s["jams"] or [])) for s in snapshots)
