"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re
from pathlib import Path

import pytest

from jamflow.operators import graphs, statistics
from jamflow.plans.cleaning import archive, joining, pruning, repairing
from jamflow.plans.cleaning.flattening import typed_sightings
from jamflow.plans.features.table import load_examples
from jamflow.plans.lifetimes.blocks import snapshot_lifetimes
from jamflow.plans.lifetimes.from_files import build_lifetimes
from jamflow.plans.traffic import cities, incidents, jams, roads
from jamflow.sources.files import scan_folder
from jamflow.sources.tables import load_archive, load_table
from tests.compare import collect_sorted_rows
from tests.tables import write_files


@pytest.fixture
def plan_of(capsys, spark):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_build_lifetimes_uses_one_scan_one_parse_and_one_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(build_lifetimes(load_archive(spark, small_dir)))
    assert len(re.findall(r"\) Scan parquet", plan)) == 1
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert sum("from_json" in operator for operator in plan.split("\n\n")) == 1
    assert "partial_min_by" in plan and "Python" not in plan


def test_fill_missing_values_uses_one_scan_and_no_join(spark, small_dir, plan_of):
    plan = plan_of(
        repairing.fill_missing_values(load_table(spark, small_dir, "jam_sightings"))
    )
    assert plan.count(") Scan parquet") == 1 and plan.count(") Exchange") == 2
    assert plan.count(") Window") == 1 and "Join" not in plan


@pytest.mark.parametrize("build", [snapshot_lifetimes, typed_sightings])
def test_unused_jam_fields_are_pruned_from_read_schema(
    spark, small_dir, plan_of, build
):
    plan = plan_of(build(load_table(spark, small_dir, "feed_snapshots")))
    (schema,) = re.findall(r"ReadSchema: .*", plan)
    assert "blockdescription" not in schema and "alerts" not in schema


def test_valid_row_filter_is_pushed_down_to_scan(spark, small_dir, plan_of):
    plan = plan_of(load_examples(spark, small_dir))
    assert re.search(r"PushedFilters: .*IsNotNull\(tiempo_max\)", plan)
    assert not re.search(r"ReadSchema: .*endnode", plan)


@pytest.mark.parametrize(
    "job",
    [
        jams.jam_episodes,
        jams.level_transitions,
        cities.duration_summary,
        cities.concurrent_jams,
        roads.segment_load,
        incidents.nearby_jam_pairs,
    ],
)
def test_reports_avoid_python_udfs_and_single_partition(
    spark, like_a_cluster, small_dir, plan_of, job
):
    plan = plan_of(job(spark, small_dir))
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|collect_list", plan
    )


@pytest.fixture
def plans_given_to(monkeypatch, plan_of):
    """Spy on a module's helper, recording the query plan of its first argument on each call."""

    def spy_on(module, name):
        original_fn, plans = getattr(module, name), []

        def wrapper(df, *args, **kwargs):
            plans.append(plan_of(df))
            return original_fn(df, *args, **kwargs)

        monkeypatch.setattr(module, name, wrapper)
        return plans

    return spy_on


def test_cleaning_shuffles_once_after_pruning(
    spark, small_dir, tmp_path, plans_given_to
):
    scan_plans = plans_given_to(pruning, "materialize")
    flattened_plans = plans_given_to(archive, "cached")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    archive.run_cleaning(load_archive(spark, small_dir), str(tmp_path))
    assert (
        "Exchange" not in scan_plans[0] and flattened_plans[0].count(") Exchange") == 1
    )
    assert (
        "file_text" not in flattened_plans[0]
        and "rangepartitioning" not in flattened_plans[0]
    )
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_concat_csv_files_avoids_range_partition_sampling(
    spark, small_dir, tmp_path, plan_of
):
    combined_df, _ = joining.concat_csv_files(
        load_table(spark, small_dir, "snapshot_csvs"), str(tmp_path)
    )
    assert plan_of(combined_df).count(
        ") Exchange"
    ) == 1 and "rangepartitioning" not in plan_of(combined_df)


def test_spearman_ranks_all_columns_with_one_join(spark, small_dir, plans_given_to):
    plans = plans_given_to(statistics, "cross_products")
    examples = load_examples(spark, small_dir)
    statistics.spearman_matrix(
        examples, statistics.feature_moments(examples, examples.columns[1:])
    )
    assert len(re.findall(r"\) \w+Join", plans[0])) == 1


def test_find_roots_salts_hot_ancestor_keys(spark, like_a_cluster, plans_given_to):
    plans = plans_given_to(graphs, "materialize")
    edges = spark.range(1, 200).selectExpr(
        "id AS node", "id div 2 AS parent", "hash(id) AS near"
    )
    assert collect_sorted_rows(graphs.find_roots(edges).select("root").distinct()) == [
        (0,)
    ]
    assert "_salt" in plans[-1] and "moved" in plans[-1]


def test_top_end_nodes_applies_partial_limit_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        cities.top_end_nodes(spark, small_dir)
    )


@pytest.mark.parametrize(
    "condition",
    ["size_bytes >= 50", "modified_at >= '2999-01-01'", "file_path LIKE '%.csv'"],
)
def test_scan_folder_prunes_files_by_metadata_filters(spark, tmp_path, condition):
    write_files(tmp_path, {"01/a.json": "{}"})
    files = scan_folder(spark, str(tmp_path))
    assert files.rdd.getNumPartitions() == 1
    assert files.filter(condition).rdd.getNumPartitions() == 0
