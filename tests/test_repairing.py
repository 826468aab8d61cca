"""Tests for filling missing values in sightings. All test data is synthetic."""

from collections import Counter
from math import nan

import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id

from jamflow.plans.cleaning.repairing import (
    MAX_AGE_SECONDS,
    fill_missing_values,
    run_repair,
)
from jamflow.sinks.folders import write_parquet
from jamflow.sources.tables import load_table
from tests.compare import read_csv_rows, collect_sorted_rows
from tests.tables import time_at, make_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def sighting(
    snapshot_id: int, uuid: str | None, offset_seconds: float | None, **fields
) -> dict:
    timestamp = None if offset_seconds is None else time_at(offset_seconds)
    return {
        "snapshot_id": snapshot_id,
        "pos": 0,
        "uuid": uuid,
        "tiempo": timestamp,
    } | fields


def test_forward_fill_max_age_is_independent_of_time_of_day(spark):
    rows = []
    for start in (n * 900 + shift for n in range(96) for shift in (-1e-6, 0)):
        for age, level in [
            (0, 3),
            (MAX_AGE_SECONDS, None),
            (MAX_AGE_SECONDS + 1e-6, None),
        ]:
            rows.append(sighting(len(rows), str(start), start + age, level=level))
    filled_df = fill_missing_values(make_df(spark, "jam_sightings", rows))
    results = collect_sorted_rows(
        filled_df.select(col("snapshot_id") % 3, "level", "filled_columns")
    )
    assert Counter(results) == {
        (0, 3, ""): 192,
        (1, 3, "level"): 192,
        (2, None, ""): 192,
    }


def test_fill_handles_null_keys_duplicate_rows_and_duplicate_ids(spark):
    rows = [
        *[sighting(0, "a", -1, level=2, speed=nan, line=[])] * 3,
        sighting(0, "a", -1, level=1, speed=nan, line=[]),
        *[sighting(1, "a", 0)] * 2,
        sighting(2, "a", None, speed=1.0),
        sighting(2, "a", None),
        *[sighting(3, None, 0, level=4)] * 2,
        sighting(3, None, 0, speed=2.0),
        sighting(4, None, 1),
    ]
    filled_df = fill_missing_values(make_df(spark, "jam_sightings", rows))
    assert collect_sorted_rows(
        filled_df.select("snapshot_id", "level", "speed", "line", "filled_columns")
    ) == [
        (0, 1, None, [], ""),
        (0, 2, None, [], ""),
        (1, 2, None, [], "level,line"),
        (2, None, 1.0, None, ""),
        (2, None, None, None, ""),
        (3, 4, None, None, ""),
        (3, None, 2.0, None, ""),
        (4, None, None, None, ""),
    ]


@pytest.mark.parametrize(
    "uuid, step", [("closure", 3_000), (None, 0), ("closure", None)]
)
def test_hot_and_null_keys_do_not_skew_partitions(spark, uuid, step):
    rows = [sighting(n, uuid, step and n * step) for n in range(500)]
    filled_df = fill_missing_values(make_df(spark, "jam_sightings", rows))
    partition_sizes = Counter(
        collect_sorted_rows(filled_df.select(spark_partition_id()))
    )
    assert partition_sizes.total() == 500 and max(partition_sizes.values()) < 200


@pytest.mark.parametrize(
    "folder, condition",
    [("awkward_dir", "true"), ("awkward_dir", "false"), ("empty_dir", "true")],
)
def test_report_counts_match_written_output(
    spark, request, tmp_path, folder, condition
):
    sightings_df = load_table(
        spark, request.getfixturevalue(folder), "jam_sightings"
    ).filter(condition)
    rows = run_repair(sightings_df, str(tmp_path)).collect()
    assert read_csv_rows(tmp_path / "report") == [
        {
            "column_name": name,
            "filled": str(
                sum(name in row["filled_columns"].split(",") for row in rows)
            ),
            "still_missing": str(sum(row[name] is None for row in rows)),
        }
        for name in sightings_df.drop("snapshot_id", "pos", "tiempo", "uuid").columns
    ]


def test_report_does_not_read_repaired_table(spark, tmp_path, monkeypatch):
    def write_and_fail_on_read(df, path):
        return write_parquet(df, path).filter(raise_error("read again").isNull())

    monkeypatch.setattr(
        "jamflow.plans.cleaning.repairing.write_parquet", write_and_fail_on_read
    )
    rows = [sighting(0, "a", 0, speedkmh=9.0), sighting(1, "a", 60)]
    run_repair(make_df(spark, "jam_sightings", rows), str(tmp_path))
    report = {tuple(row.values()) for row in read_csv_rows(tmp_path / "report")}
    assert {("speedkmh", "1", "0"), ("speed", "0", "2")} <= report
