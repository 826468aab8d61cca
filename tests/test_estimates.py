"""Tests that the approximate reports stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from jamflow.plans.traffic import estimates
from jamflow.sources.tables import load_table


@pytest.fixture(params=["awkward", "large"])
def sightings(request, spark, awkward_dir):
    if request.param == "awkward":
        return load_table(spark, awkward_dir, "jam_sightings")
    return spark.range(120_000, numPartitions=16).selectExpr(
        "string(id % 50021) AS uuid",
        "string(id % 3) AS city",
        "timestamp_ntz '2024-01-28' + INTERVAL 5 SECONDS * id AS tiempo",
        "id % 2 AS roadtype",
        "exp(id / 20000) AS speedkmh",
        "hash(id) AS length",
        "id % 7 - 1 AS delay",
    )


def test_distinct_jam_estimates_are_within_tolerance(sightings):
    groups = defaultdict(list)
    for uuid, city, timestamp in sightings.select("uuid", "city", "tiempo").collect():
        if uuid is not None and timestamp is not None:
            day = timestamp.date()
            for group_key in [("day", city, day), ("month", city, day.replace(day=1))]:
                groups[group_key].append(uuid)
            for group_key in [("city", city, None), ("all", None, None)]:
                groups[group_key].append(uuid)
    result = estimates.roll_up_sketches(
        estimates.build_daily_sketches(sightings)
    ).collect()
    assert len(result) == len(groups)
    for *group_key, sighting_count, approx_jam_count in result:
        uuids = groups[tuple(group_key)]
        assert sighting_count == len(uuids)
        assert approx_jam_count == pytest.approx(len(set(uuids)), rel=0.03)


def test_quantile_estimates_are_within_rank_error(sightings):
    groups = defaultdict(list)
    for roadtype, *values in sightings.select(
        "roadtype", *estimates.MEASURES
    ).collect():
        for measure, value in zip(estimates.MEASURES, values, strict=True):
            if value is not None and 0 <= value < math.inf:
                groups[roadtype, measure].append(value)
    result = estimates.estimate_quantiles(sightings).orderBy("percent").collect()
    assert len(result) == len(groups) * len(estimates.PERCENTILES)
    previous_estimates = defaultdict(float)
    for roadtype, measure, percentile, n, estimate in result:
        sorted_values = sorted(groups[roadtype, measure])
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert n == len(sorted_values) and min_rank <= max_rank
        assert (
            min_rank - (0.002 * n + 1)
            <= percentile / 100 * n
            <= max_rank + (0.002 * n + 1)
        )
        assert estimate >= previous_estimates[roadtype, measure]
        previous_estimates[roadtype, measure] = estimate
