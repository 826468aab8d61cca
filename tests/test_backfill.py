"""Tests for the cutover from batch backfill to streaming. The malformed files are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from jamflow.plans.lifetimes.options import LifetimeOptions
from jamflow.sources.tables import load_archive, stream_table, with_file_size
from jamflow.streaming.backfill import (
    BACKFILLED_LIFETIMES_SQL,
    BACKFILL_OPTIONS,
    BackfilledLifetimes,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.tables import START, time_at, make_file_table, snapshot_text


def test_backfill_recovers_from_mid_block_interruption(spark, awkward_dir, tmp_path):
    files_df = load_archive(spark, awkward_dir)
    mtimes = sorted(row[0] for row in files_df.select("modified_at").collect())
    cutoff = mtimes[len(mtimes) * 3 // 4]
    block_bytes = files_df.agg(F.sum("size_bytes")).first()[0] // 3
    interrupted_job = BackfilledLifetimes(
        spark, str(tmp_path), cutoff, BACKFILL_OPTIONS
    )
    original_append = interrupted_job.blocks.append

    def append_then_interrupt(df):
        original_append(df)
        if interrupted_job.blocks.version() == 1:
            raise InterruptedError

    interrupted_job.blocks.append = append_then_interrupt
    with pytest.raises(InterruptedError):
        interrupted_job.backfill(files_df, block_bytes)

    job = BackfilledLifetimes(spark, str(tmp_path), cutoff, BACKFILL_OPTIONS)
    job.backfill(files_df, block_bytes)
    job.backfill(
        files_df.withColumn("file_text", expr("string(raise_error(file_path))"))
    )
    result_df = job.catch_up(
        with_file_size(stream_table(spark, awkward_dir, "archive_files"))
    )
    assert_matches_sql(result_df, BACKFILLED_LIFETIMES_SQL, awkward_dir)
    assert job.files.read().count() == len(mtimes)


def test_invalid_input_is_reported_or_raises_in_strict_mode(spark, tmp_path):
    lines = [
        snapshot_text(time, {"uuid": "a"}) for time in ("soon", START, None, "later")
    ]
    files_df = make_file_table(
        spark, {"times": "\n".join(lines), "cut": lines[0][:60], "tiny": "{}"}
    )
    lenient_job = BackfilledLifetimes(spark, f"{tmp_path}/lenient", time_at(1))
    lenient_job.backfill(files_df)
    report_df = lenient_job.files.read().select(
        "file_path", "status", "unreadable_times"
    )
    assert collect_sorted_rows(report_df) == [
        ("cut", "corrupt", 0),
        ("times", "ok", 2),
        ("tiny", "too_small", 0),
    ]

    strict_job = BackfilledLifetimes(
        spark, f"{tmp_path}/strict", time_at(1), LifetimeOptions(strict=True)
    )
    with pytest.raises(Exception, match="Not a readable time"):
        strict_job.backfill(files_df)


@pytest.mark.parametrize("change", [{"keys": ("uuid",)}, {"time_format": None}])
def test_rejects_state_created_with_different_options(spark, tmp_path, change):
    BackfilledLifetimes(spark, str(tmp_path), START, BACKFILL_OPTIONS)
    with pytest.raises(ValueError, match="other input or settings"):
        BackfilledLifetimes(
            spark, str(tmp_path), START, replace(BACKFILL_OPTIONS, **change)
        )
