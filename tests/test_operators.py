"""Tests for operators on multi-partition data against Python reference implementations."""

import math
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, desc, expr, lit, spark_partition_id

from jamflow.operators import (
    columns,
    distributions,
    encoding,
    graphs,
    intervals,
    sampling,
)
from jamflow.operators.joins import salted_lookup
from jamflow.operators.ordering import with_row_index, with_running_total
from jamflow.operators.statistics import (
    Moments,
    exact_percentiles,
    feature_moments,
    pearson_matrix,
    running_percentiles,
    spearman_matrix,
    standardize,
)
from jamflow.session import using_settings
from tests.compare import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def max_partition_size(df):
    return max(
        Counter(row[0] for row in df.select(spark_partition_id()).collect()).values()
    )


def test_column_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`a.b` int, Level int, level2 int")
    assert columns.select_columns(df, ["level2", "a.b"]).first() == (3, 1)
    assert columns.drop_columns(df, ["level", "absent"]).columns == ["a.b", "level2"]
    swapped_df = columns.rename_columns(df, {"Level": "level2", "level2": "Level"})
    assert swapped_df.columns == ["a.b", "level2", "Level"]
    with pytest.raises(ValueError, match="No column named speed"):
        columns.select_columns(df, ["speed"])
    with pytest.raises(ValueError, match="named level"):
        columns.lowercase_columns(df.toDF("a", "Level", "LEVEL"))
    names = columns.make_unique_column_names(
        ["city", "City", "time", ""], reserved=["time"]
    )
    assert list(names.values()) == ["city", "City_2", "time_2", "_2"]


def test_union_aligns_columns_by_name_and_widens_to_string(spark):
    left = spark.createDataFrame([(1, 2)] * 2, "a int, b int")
    right = spark.createDataFrame([("x", True)], "b string, c boolean")
    expected = [(1, "2", None), (1, "2", None), (None, "x", True)]
    assert_same_rows(collect_sorted_rows(columns.union_by_name(left, right)), expected)


def test_row_index_spreads_duplicate_keys_across_partitions(spark):
    numbers = spark.range(3_000, numPartitions=10)
    keys = numbers.selectExpr("if(id % 3 = 0, id * 7 % 1000, 500) AS key")
    indexed_df = with_row_index(keys, ["key"])
    expected = list(enumerate(sorted(row[0] for row in keys.collect())))
    assert sorted(indexed_df.select("row_index", "key").collect()) == expected
    assert indexed_df.where("key = 999").first()["row_index"] == 2_999
    assert max_partition_size(indexed_df) < 1_000


def test_running_total(spark):
    rows = [(key, key % 7) for key in range(200)]
    df = spark.createDataFrame(rows[::-1], "key int, weight int")
    totals = with_running_total(df, ["key"], "weight", "total").orderBy("key").collect()
    assert [row["total"] for row in totals] == list(
        accumulate(weight for _, weight in rows)
    )


@pytest.mark.parametrize("unlisted", [7, 0], ids=["hot_key_listed", "hot_key_unlisted"])
def test_salted_lookup_spreads_hot_keys_and_preserves_rows(spark, unlisted):
    key_expr = "CASE WHEN id % 10 < 7 THEN 0 WHEN id % 10 < 9 THEN id END AS key"
    skewed_df = spark.range(4_000, numPartitions=40).selectExpr(key_expr)
    lookup_df = skewed_df.groupBy("key").count()
    joined_df = salted_lookup(
        skewed_df, lookup_df.where(f"NOT key <=> {unlisted}"), ["key"]
    )
    keys = [row[0] for row in skewed_df.collect()]
    expected_counts = {**Counter(keys), unlisted: None}
    assert_same_rows(
        collect_sorted_rows(joined_df), [(key, expected_counts[key]) for key in keys]
    )
    assert max_partition_size(joined_df) < 1_600


@pytest.mark.parametrize(
    ("n", "sizes"),
    [
        (0, (0, 0, 0)),
        (1, (0, 1, 0)),
        (7, (4, 2, 1)),
        (2_000, (1_280, 320, 400)),
        (100_003, (64_001, 16_001, 20_001)),
    ],
)
def test_split_sizes_are_exact(spark, n, sizes):
    split = sampling.split_exact(spark.range(n), "id")
    counts = dict(split.rows.groupBy("split").count().collect())
    assert tuple(counts.get(name, 0) for name in ("fit", "validation", "test")) == sizes
    assert (split.n_fit, split.n_validation, split.n_test) == sizes


def test_split_depends_on_seed_not_row_order(spark):
    keys = spark.range(500).selectExpr("string(id) AS uuid")
    split = sampling.split_exact(keys)
    assert collect_sorted_rows(
        sampling.split_exact(keys.orderBy(desc("uuid"))).rows
    ) == collect_sorted_rows(split.rows)
    assert collect_sorted_rows(
        sampling.split_exact(keys, seed=1).rows
    ) != collect_sorted_rows(split.rows)

    sample = sampling.sample_exact(keys)
    train_df = split.only("fit", "validation")
    test_df = split.only("test").drop("split")
    assert collect_sorted_rows(
        sampling.validation_split(sample).rows
    ) == collect_sorted_rows(train_df)
    assert collect_sorted_rows(
        sampling.holdout_complement(keys, sample)
    ) == collect_sorted_rows(test_df)


def test_label_and_one_hot_encoding(spark):
    rows = [(0, "B", "x"), (1, "A", None), (2, None, None), (3, "B", "A")]
    df = spark.createDataFrame(rows, "id int, city string, endnode string")
    encoded_df = encoding.join_code_tables(
        df, {"city": encoding.build_code_table(df, "city")}
    )
    assert [row["citynum"] for row in encoded_df.orderBy("id").collect()] == [
        1,
        0,
        2,
        1,
    ]

    place_cols = ["endnode", "city"]
    one_hot_df = encoding.one_hot(
        df, encoding.build_slot_table(df, place_cols), place_cols
    ).orderBy("id")
    vectors = one_hot_df.select(encoding.indicator_vector(lit(4), place_cols)).collect()
    assert [row[0]["indices"] for row in vectors] == [[1, 3], [2], [], [0, 3]]


def test_standardize_uses_population_stddev(spark):
    df = spark.createDataFrame(
        [(value, 1704067200.1) for value in (1.0, 2.0, 3.0)] * 7, ["a", "b"]
    )
    scaled_df = standardize(df, feature_moments(df, ["a", "b"])).distinct()
    assert_same_rows(
        collect_sorted_rows(scaled_df),
        [(-math.sqrt(1.5), 0.0), (0.0, 0.0), (math.sqrt(1.5), 0.0)],
    )


def test_constant_column_has_nan_correlation_and_single_bin(spark):
    df = spark.range(9).selectExpr("id", "double(id) AS a", "exp(id) AS b", "0.1D AS c")
    moments = feature_moments(df, ["a", "b", "c"])
    pearson = pearson_matrix(df, moments)
    spearman = spearman_matrix(df, moments, "id")
    assert pearson[0, 1] < 0.8 and spearman[0, 1] == pytest.approx(1)
    assert np.isnan(pearson[2]).all() and np.isnan(spearman[2]).all()
    histograms = distributions.pairwise_histogram(df, moments).where("variable_b = 'c'")
    assert collect_sorted_rows(histograms.groupBy("bin_b").sum("n")) == [(0, 18)]


def test_kernel_density_approximates_exact_kde(spark):
    rng = np.random.default_rng(0)
    values = {
        "smooth": rng.normal(1.7e9, 1e6, 3_000),
        "levels": rng.integers(1, 6, 3_000).astype(float),
        "outlier": np.append(rng.exponential(300, 2_999), 3e6),
        "constant": np.full(3_000, 0.1),
    }
    df = spark.createDataFrame(
        np.column_stack(list(values.values())).tolist(), list(values)
    )
    curves = distributions.kernel_density(
        df, feature_moments(df, list(values))
    ).toPandas()
    assert set(curves["variable"]) == {"smooth", "levels", "outlier"}
    for name, curve in curves.sort_values("point").groupby("variable"):
        sample = values[name]
        h = sample.std(ddof=1) * len(sample) ** -0.2
        grid = np.linspace(sample.min() - 3 * h, sample.max() + 3 * h, 200)
        kernels = np.exp(-(((grid[:, None] - sample) / h) ** 2) / 2) / math.sqrt(
            2 * math.pi
        )
        exact = kernels.mean(axis=1) / h
        np.testing.assert_allclose(curve["bandwidth"], h)
        np.testing.assert_allclose(curve["grid_value"], grid)
        assert np.abs(curve["density"] - exact).max() < 0.001 * exact.max()


@given(
    st.lists(
        st.tuples(st.sampled_from([None, "a"]), st.integers(-9, 30)),
        min_size=1,
        max_size=60,
    )
)
def test_percentiles(spark, rows):
    df = spark.createDataFrame(
        [(group, value / 4) for group, value in rows], "g string, v double"
    )
    percentiles = {"least": 1, "median": 50, "high": 90, "most": 100}
    expected = []
    for group in {group for group, _ in rows}:
        sorted_values = sorted(value / 4 for name, value in rows if name == group)
        ranks = [
            math.ceil(len(sorted_values) * percent / 100)
            for percent in percentiles.values()
        ]
        expected.append((group, *(sorted_values[rank - 1] for rank in ranks)))
    assert_same_rows(
        collect_sorted_rows(exact_percentiles(df, ["g"], "v", percentiles)), expected
    )


def test_running_percentiles_and_merged_moments_match_reference(spark):
    df = spark.range(60).selectExpr(
        "int(id % 5) AS period", "abs(hash(id)) % 40 / 8D AS v"
    )
    cutoffs, rows = [0, 1, 3, 9], df.collect()
    windows = {
        cutoff: sorted(v for period, v in rows if period < cutoff) for cutoff in cutoffs
    }
    expected = [
        (cutoff, values[(len(values) - 1) // 2])
        for cutoff, values in windows.items()
        if values
    ]
    assert (
        collect_sorted_rows(
            running_percentiles(df, "period", cutoffs, "v", {"median": 50})
        )
        == expected
    )
    partials = [
        feature_moments(df.where(condition), ["v"])
        for condition in ("period < 1", "period >= 1")
    ]
    merged = Moments.of_union(partials)
    assert (*merged.means, *merged.variances) == pytest.approx(
        (np.mean(windows[9]), np.var(windows[9]))
    )


def test_unseen_category_is_dropped_or_encoded_as_null(spark):
    df = spark.createDataFrame([("a",), (None,), ("new",)], "city string")
    code_tables = {
        "city": encoding.build_code_table(
            df.where("city IS DISTINCT FROM 'new'"), "city"
        )
    }
    assert collect_sorted_rows(encoding.join_code_tables(df, code_tables)) == [
        ("a", 0),
        (None, 1),
    ]
    assert ("new", None) in collect_sorted_rows(
        encoding.join_code_tables(df, code_tables, how="left")
    )


def test_collect_column_names_limit_is_configurable(spark):
    names = spark.range(10_001).selectExpr("string(id)")
    with pytest.raises(ValueError, match="max_columns"):
        columns.collect_column_names(names)
    assert len(columns.collect_column_names(names, max_columns=10_001)) == 10_001


def random_spans(seed):
    """Generate intervals of varied scale on both sides of the Unix epoch, many sharing endpoints."""
    rng = random.Random(seed)
    timestamps = sorted(
        rng.choice([-1, 1]) * int(2 ** rng.uniform(0, 39)) for _ in range(70)
    )
    start_indices = [rng.randrange(60) for _ in range(80)]
    return timestamps, [
        (
            node,
            node % 2,
            timestamps[start],
            timestamps[start + rng.choice([0, 0, 1, 2, 9])],
        )
        for node, start in enumerate(start_indices)
    ]


def reference_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(members) for members in component_by_node.values()}


@pytest.mark.parametrize("seed", range(3))
def test_interval_operators_match_brute_force(spark, seed):
    timestamps, rows = random_spans(seed)
    spans = spark.createDataFrame(rows, "node int, key int, first long, last long")
    probes = [
        (key, ts + offset)
        for key in (0, 1, 2)
        for ts in timestamps
        for offset in (-1, 0, 1)
    ]
    points = spark.createDataFrame(probes, "key int, at long")

    def find_covering_spans(key, ts):
        return [
            node
            for node, span_key, start, end in rows
            if span_key == key and start <= ts <= end
        ]

    pairs = intervals.join_starts_within_spans(spans, points, ["key"]).select(
        "key", "at", "node"
    )
    expected = [
        (*probe, node) for probe in probes for node in find_covering_spans(*probe)
    ]
    assert_same_rows(collect_sorted_rows(pairs), expected)
    min_nodes = intervals.min_over_covering_spans(points, spans, ["key"], "node")
    expected = [
        (*probe, min(find_covering_spans(*probe), default=None)) for probe in probes
    ]
    assert_same_rows(collect_sorted_rows(min_nodes), expected)
    edges = (
        intervals.build_overlap_edges(spans, ["key"], "node").select("a", "b").collect()
    )
    overlaps = [
        (a, b)
        for a, key, start, _ in rows
        for b in find_covering_spans(key, start)
        if a != b
    ]
    assert reference_components(edges) == reference_components(overlaps)
    assert len(edges) < len(rows)


def test_range_join_spreads_skewed_matches_across_partitions(spark):
    rows = [(span_id, 0, 5, 9) for span_id in range(120)]
    spans = spark.createDataFrame(rows, ["id", "key", "first", "last"])
    start_points = spans.selectExpr("id AS other", "key", "first AS at")
    pairs = intervals.join_starts_within_spans(spans, start_points, ["key"])
    assert pairs.distinct().count() == pairs.count() == 120**2
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    ):
        assert max_partition_size(pairs) < 0.4 * 120**2


@pytest.fixture
def small_blocks(spark):
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        yield


def test_connected_components_on_path_star_and_random_graphs(spark, small_blocks):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(400), 400))) + [
        (400, leaf) for leaf in range(401, 600)
    ]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(200)]
    rows = [(str(a), str(b), rng.randrange(1_000)) for a, b in edges]
    labels = graphs.connected_components(
        spark.createDataFrame(rows, ["a", "b", "near"])
    )
    components = (
        labels.groupBy("component").agg(collect_list(col("node").cast("int"))).collect()
    )
    assert {frozenset(members) for _, members in components} == reference_components(
        edges
    )
    assert labels.count() == len({node for edge in edges for node in edge})


@pytest.mark.parametrize("near", ["node", "hash(node)"])
def test_roots_of_deep_and_wide_trees(spark, near):
    parents = {node: node - 1 for node in range(1, 300)} | dict.fromkeys(
        range(301, 400), 300
    )
    edges = spark.createDataFrame(parents.items(), "node int, parent int")
    expected = [(n, p, 0, n) if n < 300 else (n, p, 300, 1) for n, p in parents.items()]
    assert_same_rows(
        collect_sorted_rows(graphs.find_roots(edges.withColumn("near", expr(near)))),
        expected,
    )
