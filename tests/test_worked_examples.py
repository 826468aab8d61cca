"""Test jobs end to end on small synthetic inputs against hand-computed results."""

from datetime import date
from math import inf, nan

import pytest

from jamflow.ml.features import FEATURES
from jamflow.plans.audits.files import infer_jam_schema
from jamflow.plans.cleaning import repairing, sightings
from jamflow.plans.cleaning.archive import run_cleaning
from jamflow.plans.cleaning.typed import clean_with_inferred_types
from jamflow.plans.features.exploration import feature_drift
from jamflow.plans.features.history import place_history_features
from jamflow.plans.lifetimes.from_csvs import lifetimes_from_csvs
from jamflow.plans.lifetimes.from_sightings import attach_time_bounds
from jamflow.plans.models import scoring
from jamflow.plans.traffic import cities, estimates, jams
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.tables import START, time_at, make_file_table, snapshot_text, write_tables

MARCH = date(2024, 3, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, tables))


def make_sightings(columns: str, *rows: tuple) -> list[dict]:
    """Build sightings from tuples of ``uuid``, time offset in seconds and values for ``columns``."""
    return [
        {
            "snapshot_id": i,
            "pos": 0,
            "uuid": uuid,
            "tiempo": None if offset is None else time_at(offset),
        }
        | dict(zip(columns.split(), values, strict=True))
        for i, (uuid, offset, *values) in enumerate(rows)
    ]


def make_lifetimes(columns: str, *rows: tuple) -> list[dict]:
    """Build valid lifetimes from tuples of start and end offsets in seconds and values for ``columns``."""
    return [
        dict.fromkeys(FEATURES, 1)
        | {"uuid": str(i), "tiempo_min": time_at(start), "tiempo_max": time_at(end)}
        | dict(zip(columns.split(), values, strict=True))
        for i, (start, end, *values) in enumerate(rows)
    ]


def network(model_id: int, bias: float) -> dict:
    """Build a saved network record that predicts ``bias + 10 * (speed - 2) / 2``."""
    layer = {"weights": [[10.0], *[[0.0]] * 10], "bias": [bias]}
    return {
        "model_id": model_id,
        "means": [2.0] * 11,
        "variances": [4.0] * 11,
        "layers": [layer],
    }


def test_drops_column_when_missing_rate_equals_threshold(run):
    rows = make_sightings("city", *[("a", 0, "X")] * 4, ("b", 0, "NONE"))
    sweep_df = run(sightings.sparse_threshold_sweep, jam_sightings=rows)
    results_by_threshold = {row[0]: row[1:] for row in collect_sorted_rows(sweep_df)}
    assert results_by_threshold[1] == results_by_threshold[20] == ("tiempo,uuid", 5, 2)
    assert (
        results_by_threshold[50]
        == results_by_threshold[100]
        == ("city,tiempo,uuid", 4, 1)
    )


def test_cleaning_effect_classifies_jams_as_lost_shortened_or_same(run):
    rows = [("kept", offset, 1) for offset in range(20)]
    rows += [("cut", 0, 1), ("cut", 5, 1), ("cut", 7.5, None), ("gone", 0, None)]
    assert collect_sorted_rows(
        run(sightings.cleaning_effect, jam_sightings=make_sightings("level", *rows))
    ) == [
        ("cut", 3, 2, 7.5, 5, "shortened"),
        ("gone", 1, 0, 0, None, "lost"),
        ("kept", 20, 20, 19, 19, "same"),
    ]


def test_keys_are_counted_by_json_type(run):
    jams_per_snapshot = [{"k": "1"}, {"k": 1}, {"K": None}], [{"k": 2}]
    texts = [snapshot_text(START, *records) for records in jams_per_snapshot]
    files = [
        {"file_path": text, "modified_at": START, "file_text": text} for text in texts
    ]
    assert collect_sorted_rows(run(infer_jam_schema, archive_files=files)) == [
        (MARCH, "K", "null", 1, 1, 0.25),
        (MARCH, "k", "number", 2, 2, 0.5),
        (MARCH, "k", "string", 1, 1, 0.25),
    ]


def test_reconstructs_lifetimes_from_csv_text(run):
    line = "\"[{'x': 1, 'y': 2}, {'x': 3, 'y': 4}]\""
    texts = {
        "a.csv": "uuid,time,city\nj,2024-03-10_010500,Late\nj,soon,Untimed\nNONE,soon,X\n",
        "b.csv": f"time,level,line,uuid\n2024-03-10 01:00:00 (1),3.0,{line},j\n",
    }
    files = [{"file_name": name, "file_text": text} for name, text in texts.items()]
    expected = [("j", None, 3, 3, time_at(0), time_at(300), 1, 2, 3, 4)]
    assert (
        collect_sorted_rows(run(lifetimes_from_csvs, snapshot_csvs=files)) == expected
    )


def test_adds_elapsed_and_remaining_time_to_each_sighting(run):
    rows = make_sightings("", ("a", 10), ("a", 0.5), ("a", None), (None, 3))
    assert [
        row[4:]
        for row in collect_sorted_rows(run(attach_time_bounds, jam_sightings=rows))
    ] == [
        (time_at(0.5), time_at(10), 9.5, 0),
        (time_at(0.5), time_at(10), 0, 9.5),
        (time_at(0.5), time_at(10), None, None),
        (None, None, None, None),
    ]


def test_feature_drift_is_scaled_by_latest_network_stddev(run):
    rows = make_lifetimes("speed", (0, 1, 8), (0, 1, 12))
    networks = [network(1, 0)]
    result = run(feature_drift, stored_lifetimes=rows, saved_networks=networks)
    expected = [(MARCH, "level", 2, -0.5, 0, 0), (MARCH, "speed", 2, 4, 1, 1)]
    assert (
        collect_sorted_rows(result.filter("feature IN ('speed', 'level')")) == expected
    )


def test_jam_peak_is_first_sighting_at_max_level(run):
    observations = [
        (0, None, 50, nan),
        (1, 4, 80, 10),
        (2, 4, None, inf),
        (3, 2, 20, 20),
    ]
    rows = make_sightings(
        "level length speedkmh", *(("a", *obs) for obs in observations)
    )
    result = run(jams.jam_evolution, jam_sightings=rows + rows[1:2])
    assert collect_sorted_rows(result) == [("a", 4, None, 2, 4, time_at(1), 80, 15)]


def test_weekly_profile_excludes_road_closures_from_delay(run):
    rows = [("a", 0, "NONE", 5, -1, 0), ("a", 3_599, None, 2, 60, 30)]
    rows.append((None, 3_600, "X", 1, -1, nan))
    result = run(
        cities.weekly_profile,
        jam_sightings=make_sightings("city level delay speedkmh", *rows),
    )
    assert collect_sorted_rows(result) == [
        ("X", 7, 2, 1, 0, 0, None, None),
        (None, 7, 1, 2, 1, 1, 15, 60),
    ]


def test_end_nodes_rank_by_total_duration_then_jam_count_then_name(run):
    node_durations = [("c", 5), ("c", 5), ("b", 10), ("a", 10), ("d", 11), ("NONE", 99)]
    rows = make_lifetimes(
        "city endnode", *((0, seconds, "X", node) for node, seconds in node_durations)
    )
    expected = [(1, "d", 1, 11), (2, "c", 2, 10), (3, "a", 1, 10), (4, "b", 1, 10)]
    assert (
        collect_sorted_rows(
            run(cities.top_end_nodes, stored_lifetimes=rows).drop("city")
        )
        == expected
    )


def test_durations_are_summarized_at_three_grains(run):
    rows = make_lifetimes(
        "city roadtype", (0, 0, "X", 1), (0, 10, "X", 1), (0, 50, "X", None)
    )
    assert collect_sorted_rows(run(cities.duration_summary, stored_lifetimes=rows)) == [
        ("all", None, None, 3, 1, 20, 10, 50, 50),
        ("city", "X", None, 3, 1, 20, 10, 50, 50),
        ("city_roadtype", "X", 1, 2, 1, 5, 0, 10, 10),
        ("city_roadtype", "X", None, 1, 0, 50, 50, 50, 50),
    ]


def test_top_100_streets_exclude_least_frequent(run):
    streets = [*map(str, range(100))] * 5 + ["rare"] + ["N/A"] * 9
    rows = make_sightings("city street", *(("a", 0, "X", street) for street in streets))
    result = run(estimates.approx_frequent_streets, jam_sightings=rows)
    assert_same_rows(
        collect_sorted_rows(result), [("X", str(street), 5) for street in range(100)]
    )


def test_evaluates_all_300_networks(run):
    rows = make_lifetimes("speed level", (0, 100, 2, 1), (0, 10, 4, 2))
    networks = [network(i, i) for i in range(300)]
    result = run(
        scoring.evaluate_networks, stored_lifetimes=rows, saved_networks=networks
    )
    expected = []
    for i in range(300):
        expected.append((i, "all", None, 2, (abs(i - 100) + i) / 2, i - 50.0))
        expected.append((i, "level", 1, 1, abs(i - 100.0), i - 100.0))
        expected.append((i, "level", 2, 1, float(i), float(i)))
    assert_same_rows(collect_sorted_rows(result), expected)


def test_feature_importance_is_nonzero_only_for_used_feature(run):
    rows = make_lifetimes("speed", (0, 110, 4), (0, 130, 8))
    networks = [network(1, 100)]
    result = run(
        scoring.feature_importance, stored_lifetimes=rows, saved_networks=networks
    )
    assert_same_rows(
        collect_sorted_rows(result),
        [(f, *[20.0 * (f == "speed")] * 2) for f in FEATURES],
    )


def test_infers_column_type_compatible_with_all_values(run):
    first_csv = "Whole,part,flag,text,rare\n3.0,1,TRUE,1,x\n1e2,9223372036854775808,false,2,NA\n"
    second_csv = "text,flag,part,Whole\n 3,True,2.00000000000000000001,-1\n"
    files = [{"file_name": text, "file_text": text} for text in (first_csv, second_csv)]
    assert collect_sorted_rows(run(clean_with_inferred_types, snapshot_csvs=files)) == [
        ("Whole", "bigint", 0, True, 3, -1, 100, 34),
        ("flag", "boolean", 0, True, 3, None, None, None),
        ("part", "double", 0, True, 3, 1, 2.0**63, 2.0**63 / 3),
        ("rare", "string", 2, False, 3, None, None, None),
        ("text", "string", 0, True, 3, None, None, None),
    ]


def test_archive_cleaning_infers_types_for_unknown_keys(spark, tmp_path):
    text = snapshot_text(START, {"uuid": "a", "heading": 90, "slope": 0.5, "note": "x"})
    clean_df = run_cleaning(
        make_file_table(spark, {"2024/01/c00a_1.json": text}), str(tmp_path)
    ).rows
    assert collect_sorted_rows(clean_df.select("heading", "slope", "note")) == [
        (90, 0.5, "x")
    ]


def test_forward_fills_up_to_30_minutes_and_never_backfills(run):
    observations = [
        (0, None),
        (1_000, 3),
        (2_800, None),
        (2_800.000001, None),
        (None, None),
    ]
    rows = make_sightings(
        "level city",
        *(("a", *obs, "NONE") for obs in observations),
        (None, 1_001, None, "X"),
    )
    result = run(repairing.repair_sightings, jam_sightings=rows + rows[:1])
    assert collect_sorted_rows(
        result.select("snapshot_id", "level", "city", "filled_columns")
    ) == [
        (0, None, None, ""),
        (1, 3, None, ""),
        (2, 3, None, "level"),
        (3, None, None, ""),
        (4, None, None, ""),
        (5, None, "X", ""),
    ]


def test_normalizes_place_names_to_most_frequent_spelling_per_vocabulary(run):
    place_names = [("ÉA", "éa ", "éa"), ("Éa", "ÉA", " none"), (None, "ea", None)]
    rows = make_sightings(
        "city street endnode", *(("a", 0, *row) for row in place_names)
    )
    result = run(repairing.unify_place_names, jam_sightings=rows + rows[1:2] * 3)
    expected = [
        ("ÉA", "éa", "éa", True),
        ("ÉA", "éa", None, True),
        (None, "ea", None, False),
    ]
    assert [row[3:] for row in collect_sorted_rows(result)] == expected


def test_history_features_use_only_data_before_jam_start(run):
    intervals = [
        (0, 100, "n"),
        (50, 350, "m"),
        (350, 400, "n"),
        (3700, 3699, "n"),
        (4001, 4002, ""),
    ]
    rows = make_lifetimes("endnode city", *((*row, "X") for row in intervals))
    assert [
        row[2:]
        for row in collect_sorted_rows(
            run(place_history_features, stored_lifetimes=rows)
        )
    ] == [
        (0, None, None, 0, None),
        (0, None, None, 0, None),
        (1, 100, 250, 1, 100),
        (2, 75, 3_300, 3, 150),
        (0, None, None, 0, None),
    ]
