"""Tests for building, merging and upserting lifetimes. The malformed files are synthetic."""

import logging
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from jamflow.operators.lifetimes import merge_lifetimes
from jamflow.plans.lifetimes import blocks, from_sightings
from jamflow.plans.lifetimes.from_files import build_lifetimes, lifetimes_from_globs
from jamflow.plans.lifetimes.from_sightings import LifetimeStore, sighting_lifetimes
from jamflow.plans.lifetimes.options import LifetimeOptions
from jamflow.schemas import LIFETIME_COLUMNS
from jamflow.sinks.versioned import VersionedTable
from jamflow.sources.tables import load_table
from tests.compare import (
    assert_matches_sql,
    read_csv_parts,
    read_csv_rows,
    collect_sorted_rows,
)
from tests.tables import (
    START,
    time_at,
    make_file_table,
    make_df,
    make_polyline,
    snapshot_text,
    write_files,
)

HEADER = (
    "city,speedKMH,uuid,endNode,speed,severity,level,length,roadType,delay,updateMillis,pubMillis,"
    "tiempo_min,tiempo_max,x1,y1,x2,y2"
)
TIME_0800 = datetime(2024, 1, 1, 8)
TIME_0805 = datetime(2024, 1, 1, 8, 5)
FEBRUARY = datetime(2024, 2, 1, 8)


def jam(uuid, city, level, *points):
    return {"uuid": uuid, "city": city, "level": level, "line": make_polyline(*points)}


ARCHIVE = {
    "01/0800.json": snapshot_text(
        TIME_0800, jam("a", "A", 1, (1, 2), (3, 4), (5, 6)), jam("b", None, 2, (7, 8))
    ),
    "01/0805.json": snapshot_text(
        TIME_0805, jam("a", "A", 4, (9, 9)), jam("b", "B", 3), jam("c", "C", 5)
    ),
    "01/0810.json": snapshot_text("2024-01-01 08:10:00"),
    "01/0815.json": "{}",
    "01/0820.json": snapshot_text(FEBRUARY, jam("b", "B", 1), jam("d", "D", 1))
    + '\n{"jams": [',
    "01/0825.json": "",
    "02/0800.json": snapshot_text(
        FEBRUARY, jam("a", "A", 2, (0, 0)), {"city": "nameless"}
    ),
}


@pytest.mark.parametrize("block_mb", [1, 1_500])
def test_builds_lifetimes_from_files_on_disk(spark, tmp_path, caplog, block_mb):
    write_files(tmp_path / "2024", ARCHIVE)
    patterns = [f"{tmp_path}/2024/*/*.json", f"{tmp_path}/2024/01/*"]
    output_dir = tmp_path / "new/out"
    with caplog.at_level(logging.WARNING, "jamflow"):
        result_df = lifetimes_from_globs(
            spark, patterns, str(output_dir), block_mb, verbose=True
        )

    assert collect_sorted_rows(
        result_df.select("uuid", "city", "level", *LIFETIME_COLUMNS[-6:])
    ) == [
        ("a", "A", 1, TIME_0800, FEBRUARY, 1, 2, 5, 6),
        ("b", None, 2, TIME_0800, TIME_0805, 7, 8, 7, 8),
        ("c", "C", 5, TIME_0805, TIME_0805, None, None, None, None),
    ]
    assert {",".join(part[0]) for part in read_csv_parts(output_dir)} == {HEADER}
    assert sorted(caplog.messages) == [
        f"Skipped {tmp_path}/2024/01/0815.json (2 bytes): too_small",
        f"Skipped {tmp_path}/2024/01/0820.json ({len(ARCHIVE['01/0820.json'])} bytes): corrupt",
        f"Skipped {tmp_path}/2024/01/0825.json (0 bytes): too_small",
    ]


def test_infers_types_for_unknown_keys(spark):
    first_jam = {
        "uuid": "a",
        "lanes": 2,
        "slope": 1,
        "toll": True,
        "code": "7",
        "a.b": {"c": 1},
    }
    second_jam = {"uuid": "b", "lanes": None, "slope": 0.5, "code": 8}
    files_df = make_file_table(
        spark, {"f": snapshot_text(START, first_jam, second_jam)}
    )
    keys = ["lanes", "slope", "toll", "code", "a.b"]
    result_df = build_lifetimes(files_df, keys)
    assert result_df.dtypes[:5] == list(
        zip(keys, ["bigint", "double", "boolean", "string", "string"])
    )
    assert [row[:5] for row in collect_sorted_rows(result_df)] == [
        (2, 1.0, True, "7", '{"c":1}'),
        (None, 0.5, None, "8", None),
    ]


def test_strict_mode_rejects_mismatched_time_format(spark):
    contents = {
        "timed": snapshot_text("01/01/2024 08:00", {"uuid": "a"}),
        "not": snapshot_text(None),
    }
    files_df = make_file_table(spark, contents)
    assert build_lifetimes(files_df).first()["tiempo_min"] is None
    with pytest.raises(Exception, match="Not a readable time: 01/01/2024 08:00"):
        build_lifetimes(files_df, strict=True).collect()
    result_df = build_lifetimes(files_df, time_format="dd/MM/yyyy HH:mm", strict=True)
    assert result_df.first()["tiempo_min"] == TIME_0800


def test_accepts_uuid_as_only_selected_column(spark):
    result_df = build_lifetimes(make_file_table(spark, ARCHIVE), ["uuid"])
    assert (result_df.columns, result_df.count()) == (
        ["uuid", *LIFETIME_COLUMNS[-6:]],
        3,
    )


@pytest.mark.parametrize("keys", [["line"], ["city", "city"], ["speedkmh"], ["street"]])
def test_rejects_invalid_columns_before_writing(spark, tmp_path, keys):
    write_files(tmp_path / "2024", ARCHIVE)
    with pytest.raises(ValueError, match=keys[0]):
        lifetimes_from_globs(
            spark, [f"{tmp_path}/2024/*/*"], f"{tmp_path}/out", keys=keys
        )
    assert not (tmp_path / "out").exists()


@given(
    st.lists(
        st.tuples(st.sampled_from("abc"), st.integers(0, 2)), min_size=1, max_size=30
    ),
    st.randoms(),
)
def test_merged_lifetimes_are_independent_of_partitioning(spark, entries, rng):
    offsets = rng.sample(range(100), len(entries))
    rows = [
        {
            "snapshot_id": block_id,
            "pos": pos,
            "uuid": uuid,
            "tiempo": time_at(offsets[pos]),
            "level": pos,
        }
        for pos, (uuid, block_id) in enumerate(entries)
    ]
    sightings_df = make_df(spark, "jam_sightings", rows + rows[:3])
    partitions = [sightings_df.filter(col("snapshot_id") == n) for n in range(3)]
    first_df, second_df, third_df = map(sighting_lifetimes, partitions)
    merged_df = merge_lifetimes(
        first_df.union(second_df).union(third_df), ["tiempo_min"]
    )
    assert collect_sorted_rows(
        merged_df.select(*LIFETIME_COLUMNS)
    ) == collect_sorted_rows(sighting_lifetimes(sightings_df))


def test_append_blocks_resumes_after_interruption(
    spark, awkward_dir, tmp_path, monkeypatch
):
    snapshots_df = load_table(spark, awkward_dir, "feed_snapshots")
    table = VersionedTable(spark, str(tmp_path))
    original_append = VersionedTable.append

    def append_then_interrupt(self, df):
        original_append(self, df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "append", append_then_interrupt)
        blocks.append_blocks(snapshots_df, table, blocks_per_commit=2)
    first_commit_files = set(table.read().inputFiles())
    assert table.read().select("block_day").distinct().count() == 2

    for _ in range(2):
        blocks.append_blocks(snapshots_df, table, resume=True, blocks_per_commit=2)
    assert first_commit_files < set(table.read().inputFiles())
    assert_matches_sql(table.read(), blocks.APPEND_BLOCK_LIFETIMES_SQL, awkward_dir)

    blocks.append_blocks(snapshots_df.limit(0), table)
    assert table.read().isEmpty()


def test_resume_rejects_day_committed_with_partial_input_or_different_options(
    spark, tmp_path
):
    time_fields = {"loaded_at": TIME_0800, "tiempo": "01.01.2024 08:05"}
    rows = [
        time_fields | {"snapshot_id": n, "jams": [{"uuid": str(n), "street": "S"}]}
        for n in (1, 2)
    ]
    snapshots_df = make_df(spark, "feed_snapshots", rows)
    table = VersionedTable(spark, str(tmp_path))
    options = LifetimeOptions(("uuid", "tiempo", "street"), "dd.MM.yyyy HH:mm")
    partial_day_df = snapshots_df.filter("snapshot_id = 1")
    blocks.append_blocks(partial_day_df, table, options=options)
    assert [row[:4] for row in collect_sorted_rows(table.read())] == [
        (TIME_0800.date(), "1", TIME_0805, "S")
    ]
    for input_df, resume_options in [
        (snapshots_df, options),
        (partial_day_df, LifetimeOptions(options.keys)),
    ]:
        with pytest.raises(ValueError, match="block of 2024-01-01"):
            blocks.append_blocks(input_df, table, resume=True, options=resume_options)


def test_merge_in_place_is_idempotent(spark, awkward_dir, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table")
    table.replace(load_table(spark, awkward_dir, "block_lifetimes"))
    for _ in range(2):
        blocks.merge_in_place(table, f"{tmp_path}/csv")
    assert_matches_sql(table.read(), blocks.MERGE_LIFETIMES_SQL, awkward_dir)
    exported_rows = read_csv_rows(tmp_path / "csv")
    assert (",".join(exported_rows[0]), len(exported_rows)) == (
        HEADER,
        table.read().count(),
    )


def test_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    store = LifetimeStore(spark, str(tmp_path))
    store.fill(load_table(spark, awkward_dir, "stored_lifetimes"))
    for _ in range(2):
        store.upsert(load_table(spark, awkward_dir, "jam_sightings"))
    assert_matches_sql(
        store.table.read(), from_sightings.UPSERT_LIFETIMES_SQL, awkward_dir
    )
