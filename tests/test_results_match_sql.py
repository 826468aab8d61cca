"""Compare every job that can be expressed in SQL with its reference query in DuckDB."""

import pytest

from jamflow.plans.audits import collectors, files, snapshots
from jamflow.plans.cleaning import (
    archive,
    flattening,
    joining,
    pruning,
    repairing,
    sightings,
    staging,
    typed,
)
from jamflow.plans.features import encoding, exploration, history, table
from jamflow.plans.lifetimes import blocks, from_csvs, from_files, from_sightings
from jamflow.plans.models import scoring
from jamflow.plans.steps import learning, reading, reducing, reshaping, writing
from jamflow.plans.traffic import cities, estimates, incidents, jams, roads
from jamflow.streaming import backfill
from jamflow.streaming import cleaning as live_cleaning
from jamflow.streaming import lifetimes as live_lifetimes
from jamflow.streaming import scoring as live_scoring
from jamflow.streaming import traffic as live_traffic
from tests.compare import assert_matches_sql

SQL_BY_JOB = {
    archive.clean_archive: archive.CLEAN_ARCHIVE_SQL,
    flattening.flatten_snapshots: flattening.FLATTEN_SNAPSHOTS_SQL,
    flattening.export_snapshot_csvs: flattening.EXPORT_SNAPSHOT_CSVS_SQL,
    joining.concat_snapshot_csvs: joining.CONCAT_SNAPSHOT_CSVS_SQL,
    sightings.clean_sightings: sightings.CLEAN_SIGHTINGS_SQL,
    sightings.null_profile: sightings.NULL_PROFILE_SQL,
    sightings.sparse_threshold_sweep: sightings.SPARSE_THRESHOLD_SWEEP_SQL,
    sightings.cleaning_effect: sightings.CLEANING_EFFECT_SQL,
    staging.stage_new_files: staging.STAGE_NEW_FILES_SQL,
    from_files.jam_lifetimes: from_files.JAM_LIFETIMES_SQL,
    from_files.lifetimes_by_globs: from_files.LIFETIMES_BY_GLOBS_SQL,
    from_csvs.lifetimes_from_csvs: from_csvs.LIFETIMES_FROM_CSVS_SQL,
    from_sightings.upsert_lifetimes: from_sightings.UPSERT_LIFETIMES_SQL,
    from_sightings.attach_time_bounds: from_sightings.ATTACH_TIME_BOUNDS_SQL,
    blocks.append_block_lifetimes: blocks.APPEND_BLOCK_LIFETIMES_SQL,
    blocks.merge_lifetimes: blocks.MERGE_LIFETIMES_SQL,
    files.audit_files: files.AUDIT_FILES_SQL,
    files.repeated_files: files.REPEATED_FILES_SQL,
    files.infer_jam_schema: files.INFER_JAM_SCHEMA_SQL,
    snapshots.validate_snapshots: snapshots.VALIDATE_SNAPSHOTS_SQL,
    collectors.compare_clocks: collectors.COMPARE_CLOCKS_SQL,
    collectors.capture_gaps: collectors.CAPTURE_GAPS_SQL,
    table.duration_features: table.DURATION_FEATURES_SQL,
    table.first_lifetimes: table.FIRST_LIFETIMES_SQL,
    table.feature_moments: table.FEATURE_MOMENTS_SQL,
    table.standardize_features: table.STANDARDIZE_FEATURES_SQL,
    encoding.ordinal_encode: encoding.ORDINAL_ENCODE_SQL,
    encoding.one_hot_encode: encoding.ONE_HOT_ENCODE_SQL,
    exploration.pairwise_histogram: exploration.PAIRWISE_HISTOGRAM_SQL,
    exploration.feature_correlations: exploration.FEATURE_CORRELATIONS_SQL,
    exploration.feature_drift: exploration.FEATURE_DRIFT_SQL,
    jams.jam_episodes: jams.JAM_EPISODES_SQL,
    jams.jam_evolution: jams.JAM_EVOLUTION_SQL,
    jams.level_transitions: jams.LEVEL_TRANSITIONS_SQL,
    jams.duration_survival: jams.DURATION_SURVIVAL_SQL,
    cities.duration_summary: cities.DURATION_SUMMARY_SQL,
    cities.weekly_profile: cities.WEEKLY_PROFILE_SQL,
    cities.concurrent_jams: cities.CONCURRENT_JAMS_SQL,
    cities.top_end_nodes: cities.TOP_END_NODES_SQL,
    roads.recurring_stretches: roads.RECURRING_STRETCHES_SQL,
    roads.congestion_grid: roads.CONGESTION_GRID_SQL,
    roads.segment_load: roads.SEGMENT_LOAD_SQL,
    incidents.nearby_jam_pairs: incidents.NEARBY_JAM_PAIRS_SQL,
    incidents.congestion_clusters: incidents.CONGESTION_CLUSTERS_SQL,
    incidents.spillback_roots: incidents.SPILLBACK_ROOTS_SQL,
    estimates.approx_frequent_streets: estimates.FREQUENT_STREETS_SQL,
    scoring.score_lifetimes: scoring.SCORE_LIFETIMES_SQL,
    scoring.evaluate_networks: scoring.EVALUATE_NETWORKS_SQL,
    scoring.feature_importance: scoring.FEATURE_IMPORTANCE_SQL,
    live_lifetimes.stream_lifetimes: from_files.JAM_LIFETIMES_SQL,
    live_cleaning.stream_clean_snapshots: live_cleaning.SETTLED_SIGHTINGS_SQL,
    live_cleaning.stream_null_profile: live_cleaning.DAILY_NULL_PROFILE_SQL,
    live_traffic.stream_city_windows: live_traffic.CITY_WINDOWS_SQL,
    live_traffic.stream_jam_episodes: live_traffic.ONGOING_EPISODES_SQL,
    live_scoring.stream_score_jams: live_scoring.FIRST_SIGHTING_SCORES_SQL,
    backfill.backfill_then_watch: backfill.BACKFILLED_LIFETIMES_SQL,
    typed.clean_with_inferred_types: typed.INFERRED_TYPES_SQL,
    history.place_history_features: history.PLACE_HISTORY_SQL,
    repairing.repair_sightings: repairing.REPAIRED_SIGHTINGS_SQL,
    repairing.unify_place_names: repairing.UNIFIED_NAMES_SQL,
    reading.large_enough_files: reading.LARGE_ENOUGH_FILES_SQL,
    reading.sound_files: reading.SOUND_FILES_SQL,
    reading.document_snapshots: reading.DOCUMENT_SNAPSHOTS_SQL,
    reading.line_snapshots: reading.LINE_SNAPSHOTS_SQL,
    reading.raw_sightings: reading.RAW_SIGHTINGS_SQL,
    reading.file_name_parts: reading.FILE_NAME_PARTS_SQL,
    reading.files_in_joining_order: reading.FILES_IN_JOINING_ORDER_SQL,
    reading.capture_times: reading.CAPTURE_TIMES_SQL,
    writing.sightings_as_snapshot_csv: writing.SIGHTINGS_AS_SNAPSHOT_CSV_SQL,
    writing.lifetimes_as_csv: writing.LIFETIMES_AS_CSV_SQL,
    writing.lifetimes_appended_as_csv: writing.LIFETIMES_APPENDED_AS_CSV_SQL,
    writing.complete_lifetimes_as_indexed_csv: writing.COMPLETE_LIFETIMES_SQL,
    reshaping.snapshots_without_envelope: reshaping.SNAPSHOTS_WITHOUT_ENVELOPE_SQL,
    reshaping.snapshots_without_unwanted_keys: reshaping.SNAPSHOTS_WITHOUT_UNWANTED_KEYS_SQL,
    reshaping.stamped_snapshots: reshaping.STAMPED_SNAPSHOTS_SQL,
    reshaping.listed_jams: reshaping.LISTED_JAMS_SQL,
    reshaping.polls_with_their_jams: reshaping.POLLS_WITH_THEIR_JAMS_SQL,
    reshaping.jam_causes: reshaping.JAM_CAUSES_SQL,
    reshaping.sighting_endpoints: reshaping.SIGHTING_ENDPOINTS_SQL,
    reshaping.lifetime_overview: reshaping.LIFETIME_OVERVIEW_SQL,
    reshaping.lifetimes_for_the_model: reshaping.LIFETIMES_FOR_THE_MODEL_SQL,
    reshaping.lifetimes_in_english: reshaping.LIFETIMES_IN_ENGLISH_SQL,
    reshaping.stored_and_block_lifetimes: reshaping.STORED_AND_BLOCK_LIFETIMES_SQL,
    reducing.sightings_with_plain_nulls: reducing.SIGHTINGS_WITH_PLAIN_NULLS_SQL,
    reducing.sightings_lacking_nothing: reducing.SIGHTINGS_LACKING_NOTHING_SQL,
    reducing.numbered_sightings: reducing.NUMBERED_SIGHTINGS_SQL,
    reducing.first_sightings: reducing.FIRST_SIGHTINGS_SQL,
    reducing.sighting_time_bounds: reducing.SIGHTING_TIME_BOUNDS_SQL,
    reducing.lifetimes_in_epoch_seconds: reducing.LIFETIMES_IN_EPOCH_SECONDS_SQL,
    reducing.lifetime_durations: reducing.LIFETIME_DURATIONS_SQL,
    reducing.longest_jams: reducing.LONGEST_JAMS_SQL,
    learning.feature_vectors: learning.FEATURE_VECTORS_SQL,
    learning.predicted_and_true_durations: learning.PREDICTED_AND_TRUE_DURATIONS_SQL,
    learning.errors_by_city: learning.ERRORS_BY_CITY_SQL,
    learning.distinct_end_nodes: learning.DISTINCT_END_NODES_SQL,
    learning.sightings_with_street_codes: learning.SIGHTINGS_WITH_STREET_CODES_SQL,
    learning.sightings_with_city_slots: learning.SIGHTINGS_WITH_CITY_SLOTS_SQL,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_edge_case_tables(spark, like_a_cluster, awkward_dir, job):
    assert_matches_sql(job(spark, awkward_dir), SQL_BY_JOB[job], awkward_dir)


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, small_dir, job):
    assert_matches_sql(job(spark, small_dir), SQL_BY_JOB[job], small_dir)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    if job is from_files.lifetimes_by_globs:
        with pytest.raises(FileNotFoundError, match="No file matches"):
            job(spark, empty_dir)
    else:
        assert_matches_sql(job(spark, empty_dir), SQL_BY_JOB[job], empty_dir)


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir", "empty_dir"])
def test_pruned_snapshot_keys_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    metadata_df = pruning.prune_snapshots(spark, data_dir).drop("snapshot_json")
    assert_matches_sql(metadata_df, pruning.PRUNED_KEYS_SQL, data_dir)
