"""Boundary condition tests for the reports, with hand-calculated expected results."""

from datetime import date

import pytest

from jamflow.plans.audits.collectors import report_clock_skew, find_outages
from jamflow.plans.audits.files import find_duplicate_files
from jamflow.plans.traffic import cities, incidents, jams, roads
from jamflow.schemas import ENDPOINTS
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.tables import time_at, make_file_table, make_df, make_polyline

SECONDS_PER_DAY = 86_400


def sightings(spark, *rows):
    rows_with_ids = [
        {"snapshot_id": n, "pos": 0, "uuid": "a"} | row for n, row in enumerate(rows)
    ]
    return make_df(spark, "jam_sightings", rows_with_ids + rows_with_ids[:1])


def lifetime(uuid, start, end, tail=(0, 0), head=(1, 1), **fields):
    endpoints = dict(zip(ENDPOINTS, (*tail, *head), strict=True))
    return {
        "uuid": uuid,
        "tiempo_min": time_at(start),
        "tiempo_max": time_at(end),
        **endpoints,
        **fields,
    }


def lifetimes(spark, *rows):
    return make_df(spark, "stored_lifetimes", list(rows))


def test_gap_of_exactly_30_minutes_does_not_split_episode(spark):
    df = sightings(
        spark, *({"tiempo": time_at(second)} for second in (0, 0, 1_800, 3_600.000001))
    )
    assert collect_sorted_rows(jams.split_into_episodes(df)) == [
        ("a", 1, time_at(0), time_at(1_800), 3, None),
        ("a", 2, time_at(3_600.000001), time_at(3_600.000001), 1, 1_800.000001),
    ]


def test_transitions_span_hours_and_use_previous_road_type(spark):
    observations = [
        (0, 1, 7),
        (0, 5, 7),
        (60, None, 7),
        (120, 2, None),
        (9 * SECONDS_PER_DAY, 2, 3),
    ]
    rows = [
        {"tiempo": time_at(second), "level": level, "roadtype": road_type}
        for second, level, road_type in observations
    ]
    expected = [(7, 1, 2, 1, 1.0), (None, 2, 2, 1, 1.0)]
    assert_same_rows(
        collect_sorted_rows(jams.count_transitions(sightings(spark, *rows))), expected
    )


def test_survival_curve_censors_ongoing_jams(spark):
    intervals = {"a": (0, 0), "b": (0, 301), "c": (700, 1_000), "d": (0, 599)}
    df = lifetimes(
        spark, *(lifetime(uuid, *interval) for uuid, interval in intervals.items())
    )
    survival_df = jams.estimate_survival(df).select(
        "polls", "censored", "at_risk", "survival"
    )
    assert_same_rows(
        collect_sorted_rows(survival_df),
        [(0, 0, 4, 0.75), (1, 1, 3, 0.5), (2, 0, 1, 0.0)],
    )


def test_concurrency_uses_inclusive_bounds_and_fills_active_hours_without_events(spark):
    df = lifetimes(
        spark,
        lifetime("a", 0, 600),
        lifetime("b", 600, 7_200),
        lifetime("c", 14_400, 14_400),
    )
    assert collect_sorted_rows(cities.hourly_concurrency(df).drop("city")) == [
        (time_at(0), 2, 2, 1, 2),
        (time_at(3_600), 1, 0, 0, 1),
        (time_at(7_200), 1, 0, 1, 1),
        (time_at(14_400), 1, 1, 1, 1),
    ]


def test_longest_streak_counts_days_not_jams(spark):
    days = [0, 0, 2, 3, 4, 6]
    rows = [
        lifetime(str(n), day * SECONDS_PER_DAY, day * SECONDS_PER_DAY)
        for n, day in enumerate(days)
    ]
    opposite_direction_row = lifetime(
        "back", SECONDS_PER_DAY, SECONDS_PER_DAY, tail=(1, 1), head=(0, 0)
    )
    stretches_df = roads.find_recurring_stretches(
        lifetimes(spark, *rows, opposite_direction_row)
    )
    assert collect_sorted_rows(stretches_df) == [
        (0, 0, 1, 1, 6, 5, date(2024, 3, 10), date(2024, 3, 16), 3)
    ]


def test_looping_polyline_counts_once_per_segment_and_grid_cell(spark):
    point_a, point_b = (-0.001, 0.0), (0.005, 0.0)
    df = sightings(
        spark,
        {
            "line": make_polyline(point_a, point_b, point_b, point_a, point_b),
            "level": 2,
        },
    )
    segments_df = roads.aggregate_segment_load(df).select("from_x", "to_x", "sightings")
    assert_same_rows(
        collect_sorted_rows(segments_df), [(-0.001, 0.005, 1), (0.005, -0.001, 1)]
    )
    assert collect_sorted_rows(roads.build_heat_map(df)) == [
        (-1, 0, 1, 1, 2.0),
        (0, 0, 1, 1, 2.0),
    ]


def test_finds_nearby_pairs_across_antimeridian_and_pole(spark):
    heads = {"east": (179.999, 0), "west": (-179.999, 0), "far": (179.9963, 0)}
    heads |= {"north": (0, 89.999), "over": (180, 89.999)}
    rows = [lifetime(uuid, 0, 60, head=head) for uuid, head in heads.items()]
    rows.append(lifetime("late", 60.000001, 99, head=heads["east"]))
    pairs = collect_sorted_rows(incidents.find_nearby_pairs(lifetimes(spark, *rows)))
    distance_metres = pytest.approx(222.39, abs=0.01)
    assert pairs == [
        ("east", "west", distance_metres, 60),
        ("north", "over", distance_metres, 60),
    ]


def test_spillback_parent_is_latest_active_jam(spark):
    df = lifetimes(
        spark,
        lifetime("old", 0, SECONDS_PER_DAY),
        lifetime("newer", 100, 1_000),
        lifetime("over", 200, 999),
        lifetime("child", 1_000, 2_000, tail=(5, 5), head=(0, 0)),
        lifetime("twin", 1_000, 1_000, tail=(6, 6), head=(5, 5)),
        lifetime("grandchild", 1_001, 1_001, tail=(6, 6), head=(5, 5)),
    )
    assert collect_sorted_rows(
        incidents.trace_spillback(df).filter("tree_size > 1")
    ) == [
        ("child", "newer", "newer", 1, 3),
        ("grandchild", "child", "newer", 2, 3),
        ("newer", None, "newer", 0, 3),
    ]
    clusters_df = incidents.find_clusters(df).drop("uuid").distinct()
    assert collect_sorted_rows(clusters_df) == [
        ("child", 6, time_at(0), time_at(SECONDS_PER_DAY))
    ]


def test_outage_requires_gap_over_one_and_a_half_poll_intervals(spark):
    polls = [(0, "x"), (450, "ab"), (450, "bc"), (901, "cd")]
    rows = [
        {
            "file_name": "c000_",
            "tiempo": str(time_at(second)),
            "jams": [{"uuid": u} for u in uuids],
        }
        for second, uuids in polls
    ]
    outages_df = find_outages(make_df(spark, "feed_snapshots", rows))
    assert collect_sorted_rows(outages_df) == [
        ("c000_", time_at(450), time_at(901), 451, 3, 1)
    ]


def test_clock_report_tolerates_one_minute_skew_and_one_hour_load_delay(spark):
    file_name = f"c000_{time_at(0):%Y-%m-%d_%H%M%S}.json"
    rows = [
        {
            "snapshot_id": n,
            "file_name": file_name,
            "tiempo": str(timestamp),
            "loaded_at": time_at(3_660),
        }
        for n, timestamp in enumerate([time_at(60), time_at(-60.5), "soon"])
    ]
    report_df = report_clock_skew(make_df(spark, "feed_snapshots", rows * 2))
    assert collect_sorted_rows(report_df) == [
        ("c000_", date(2024, 3, 10), 3, 2, 1, 60.5, 1)
    ]


def test_finds_duplicate_files_by_name_and_content(spark):
    text_a, text_b = "1" * 50, "2" * 50
    text_by_path = {
        "01/a": text_a,
        "02/a": text_b,
        "02/b": text_a,
        "03/b": "tiny",
        "03/c": "3" * 50,
    }
    assert collect_sorted_rows(
        find_duplicate_files(make_file_table(spark, text_by_path))
    ) == [
        ("01/a", 2, 2, True, "01/a"),
        ("02/a", 2, 1, True, "02/a"),
        ("02/b", 1, 2, False, "01/a"),
    ]
