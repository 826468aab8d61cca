"""Test that streaming results match batch results regardless of arrival order, batching and restarts."""

import os
import random
from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from jamflow.ml.store import get_latest_network
from jamflow.ml.training import TrainingConfig
from jamflow.plans.lifetimes.from_files import JAM_LIFETIMES_SQL
from jamflow.sources.files import stream_folder
from jamflow.sources.tables import load_table, stream_table, with_file_size
from jamflow.streaming import cleaning, scoring, traffic
from jamflow.streaming.lifetimes import LifetimeStream
from jamflow.streaming.retraining import RetrainingStream, stream_retrain_model
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.tables import make_arrow_table, time_at, snapshot_text, write_files


def run_with_crash_recovery(spark, make_job, data_dir, table_name, work_dir):
    """Stream a shuffled table in four batches, crashing and restarting after the second is written."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(0).sample(range(len(table)), len(table))
    input_dir = work_dir / f"{table_name}.parquet"
    input_dir.mkdir()

    def write_and_stream_parts(*parts):
        for part in parts:
            pq.write_table(
                table.take(shuffled_indices[part::4]), input_dir / f"{part}.parquet"
            )
        stream_df = stream_table(spark, str(work_dir), table_name, max_bytes=1)
        return with_file_size(stream_df) if table_name == "archive_files" else stream_df

    failing_job = make_job(spark, f"{work_dir}/job")
    original_commit = failing_job.commit

    def commit_then_crash(batch, batch_id):
        original_commit(batch, batch_id)
        if batch_id == 1:
            raise InterruptedError("made-up crash")

    failing_job.commit = commit_then_crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        failing_job.catch_up(write_and_stream_parts(0, 1, 2))
    restarted_job = make_job(spark, f"{work_dir}/job")
    restarted_job.catch_up(write_and_stream_parts(3))
    return restarted_job


@pytest.mark.parametrize(
    ("make_job", "name", "statement"),
    [
        (LifetimeStream, "archive_files", JAM_LIFETIMES_SQL),
        (cleaning.CleaningStream, "feed_snapshots", cleaning.SETTLED_SIGHTINGS_SQL),
        (cleaning.NullProfileStream, "jam_sightings", cleaning.DAILY_NULL_PROFILE_SQL),
        (traffic.CityWindowStream, "jam_sightings", traffic.CITY_WINDOWS_SQL),
        (traffic.EpisodeStream, "jam_sightings", traffic.ONGOING_EPISODES_SQL),
    ],
    ids=["lifetimes", "cleaning", "null_profile", "city_windows", "episodes"],
)
def test_restarted_stream_matches_batch_result(
    spark, awkward_dir, tmp_path, make_job, name, statement
):
    job = run_with_crash_recovery(spark, make_job, awkward_dir, name, tmp_path)
    assert_matches_sql(job.result(), statement, awkward_dir)


def test_restarted_scoring_stream_matches_batch_result(spark, awkward_dir, tmp_path):
    model_id, network = get_latest_network(
        load_table(spark, awkward_dir, "saved_networks")
    )
    make_job = partial(scoring.ScoringStream, model_id=model_id, network=network)
    job = run_with_crash_recovery(
        spark, make_job, awkward_dir, "jam_sightings", tmp_path
    )
    assert_matches_sql(job.result(), scoring.FIRST_SIGHTING_SCORES_SQL, awkward_dir)


def test_late_file_updates_lifetime_and_invalid_files_are_recorded(spark, tmp_path):
    input_dir = tmp_path / "2024"
    job = LifetimeStream(spark, f"{tmp_path}/job")
    # The invalid files are synthetic test data.
    on_time_snapshot = snapshot_text(time_at(300), {"uuid": "a", "level": 2})
    write_files(input_dir, {"01/b 08:05.json": on_time_snapshot, "01/tiny": "{}"})
    job.catch_up(stream_folder(spark, str(input_dir)))
    late_snapshot = snapshot_text(time_at(0), {"uuid": "a", "level": 1})
    write_files(input_dir, {"01/a.json": late_snapshot, "01/cut": "{" * 50})
    os.utime(input_dir / "01/a.json", (1e9, 1e9))
    result = job.catch_up(stream_folder(spark, str(input_dir)))

    assert collect_sorted_rows(result.select("level", "tiempo_min", "tiempo_max")) == [
        (1, time_at(0), time_at(300))
    ]
    expected_skipped = [
        ("2024/01/cut", 50, "corrupt"),
        ("2024/01/tiny", 2, "too_small"),
    ]
    assert collect_sorted_rows(job.skipped.read()) == expected_skipped


def test_late_sighting_merges_episodes_after_compaction(spark, tmp_path):
    input_dir = tmp_path / "jam_sightings.parquet"
    input_dir.mkdir()
    job = traffic.EpisodeStream(spark, f"{tmp_path}/job")
    job.episodes = replace(job.episodes, compact_after=2)

    def ingest_and_get_episodes(uuid, offset_seconds):
        table = make_arrow_table(
            "jam_sightings", [{"uuid": uuid, "tiempo": time_at(offset_seconds)}]
        )
        pq.write_table(table, input_dir / f"{offset_seconds}.parquet")
        result = job.catch_up(stream_table(spark, str(tmp_path), "jam_sightings"))
        return collect_sorted_rows(
            result.filter("uuid = 'a'").select("tiempo_min", "tiempo_max", "ongoing")
        )

    assert ingest_and_get_episodes("a", 0) == [(time_at(0), time_at(0), True)]
    assert ingest_and_get_episodes("a", 3_600) == [
        (time_at(0), time_at(0), False),
        (time_at(3_600), time_at(3_600), True),
    ]
    assert ingest_and_get_episodes("b", 5_401) == [
        (time_at(0), time_at(0), False),
        (time_at(3_600), time_at(3_600), False),
    ]
    assert job.episodes.obsolete_folders()
    assert ingest_and_get_episodes("a", 1_800) == [(time_at(0), time_at(3_600), False)]


def test_running_stream_uses_rocksdb_state_store(spark, small_dir, tmp_path):
    job = cleaning.NullProfileStream(spark, str(tmp_path))
    query = job.start(
        stream_table(spark, small_dir, "jam_sightings"), interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive and not job.result().isEmpty()
        assert "rocksdb" in query.recentProgress[0].json
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_start_rejects_existing_tables_without_checkpoint(spark, small_dir, tmp_path):
    job = cleaning.NullProfileStream(spark, str(tmp_path))
    job.profile.replace(spark.range(1))
    with pytest.raises(FileExistsError, match="no checkpoint"):
        job.start(stream_table(spark, small_dir, "jam_sightings"))


def test_quarantine_records_missing_columns(spark, tmp_path):
    jams = [{"uuid": "a", "city": "A"}, {"uuid": "b", "city": "NONE"}, None]
    rows = [{"snapshot_id": 1, "file_name": "c000_now.json", "jams": jams}]
    pq.write_table(
        make_arrow_table("feed_snapshots", rows * 2),
        tmp_path / "feed_snapshots.parquet",
    )
    job = cleaning.CleaningStream(spark, f"{tmp_path}/job", fields=["uuid", "city"])
    clean_df = job.catch_up(stream_table(spark, str(tmp_path), "feed_snapshots"))
    assert collect_sorted_rows(clean_df) == [(1, 0, "now", "a", "A")]
    quarantined_df = job.quarantine.read().select("pos", "missing_columns")
    assert collect_sorted_rows(quarantined_df) == [(1, ["city"]), (2, ["uuid", "city"])]


def test_retraining_publishes_candidate_iff_mae_improves(spark, medium_dir, tmp_path):
    saved_networks_df = load_table(spark, medium_dir, "saved_networks")
    make_job = partial(RetrainingStream, saved=saved_networks_df)
    job = run_with_crash_recovery(
        spark, make_job, medium_dir, "stored_lifetimes", tmp_path
    )
    decisions = job.result().orderBy("batch_id").collect()
    assert [row["batch_id"] for row in decisions] == [0, 1, 2, 3]
    assert all(
        row["published"] == (row["candidate_mae"] < row["current_mae"])
        for row in decisions
    )

    published_count = sum(row["published"] for row in decisions)
    assert (
        published_count > 0
        and job.networks().count() == saved_networks_df.count() + published_count
    )
    assert get_latest_network(job.networks())[0] == decisions[-1]["model_id"]
    (single_batch_decision,) = stream_retrain_model(spark, medium_dir).collect()
    assert single_batch_decision["n_train"] == sum(row["n_train"] for row in decisions)
    assert single_batch_decision["n_holdout"] == decisions[-1]["n_holdout"]


@pytest.mark.parametrize("rate", [50, 1e30], ids=["worse", "diverged"])
def test_worse_candidate_is_not_published(spark, small_dir, tmp_path, rate):
    saved_networks_df = load_table(spark, small_dir, "saved_networks")
    job = RetrainingStream(
        spark,
        str(tmp_path),
        saved_networks_df,
        TrainingConfig(learning_rate=rate, epochs=1),
    )
    (decision,) = job.catch_up(
        stream_table(spark, small_dir, "stored_lifetimes")
    ).collect()
    assert not decision["published"]
    assert (
        get_latest_network(job.networks())[0]
        == decision["model_id"]
        == get_latest_network(saved_networks_df)[0]
    )
