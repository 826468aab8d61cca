"""Clean the flat sightings table and measure the resulting data loss."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from jamflow.functions.times import duration_seconds
from jamflow.functions.values import all_of, text_or_null
from jamflow.operators import cleaning
from jamflow.operators.cleaning import (
    CleaningResult,
    dense_columns,
    is_complete,
    missing_fractions,
    missing_in,
)
from jamflow.operators.ordering import with_row_index
from jamflow.plans import sql
from jamflow.schemas import SIGHTING_ID, SPARSE_THRESHOLD
from jamflow.scratch import new_scratch_path
from jamflow.sinks.folders import write_csv, write_indexed_csv
from jamflow.sources.tables import load_table, create_small_df

log = logging.getLogger(__name__)

SWEEP_PERCENTS = (1, 2, 5, 10, 20, 50, 100)


def data_columns(sightings: DataFrame) -> list[str]:
    """Return the columns subject to cleaning: all except the sighting key columns."""
    return [name for name in sightings.columns if name not in SIGHTING_ID]


def save_clean(result: CleaningResult, output: str) -> DataFrame:
    """Write ``output/null_fractions`` and ``output/clean``, and return the latter as written."""
    fractions = result.fractions.items()
    report = [
        (name, fraction, name.lower() in result.kept) for name, fraction in fractions
    ]
    for name, fraction, is_retained in report:
        log.info(
            "%s: missing fraction %s, %s",
            name,
            fraction,
            "kept" if is_retained else "dropped",
        )
    schema = "column_name string, null_fraction double, kept boolean"
    write_csv(
        create_small_df(result.rows.sparkSession, report, schema),
        f"{output}/null_fractions",
    )
    return write_indexed_csv(result.rows, f"{output}/clean", result.kept)


def clean_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sparse columns, then incomplete sightings, preserving the original row indices.

    The table is profiled first, so that the sort only processes the retained columns.
    """
    sightings = load_table(spark, data_dir, "jam_sightings")
    columns = data_columns(sightings)
    fractions = missing_fractions(sightings, columns)
    dense_df = sightings.select(*SIGHTING_ID, *dense_columns(fractions))
    result = cleaning.clean_with_fractions(
        with_row_index(dense_df, SIGHTING_ID), fractions
    )
    save_clean(result, new_scratch_path(spark, "cleaning"))
    return result.in_fixed_shape(sightings.select(columns).schema)


def profile_sightings(
    sightings: DataFrame, threshold: float = SPARSE_THRESHOLD
) -> DataFrame:
    """Count nulls and missing-value markers per data column, and flag the columns cleaning keeps."""
    profile_df = cleaning.null_profile(sightings, data_columns(sightings))
    return profile_df.withColumn(
        "kept", coalesce(col("null_fraction") < threshold, lit(False))
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per sighting column, split into nulls and markers."""
    return profile_sightings(load_table(spark, data_dir, "jam_sightings"))


def sweep_thresholds(
    sightings: DataFrame, percents: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Report the columns, rows and jams retained at each threshold, using two scans in total."""
    fractions = missing_fractions(sightings, data_columns(sightings))
    columns_by_threshold = {
        percent: dense_columns(fractions, percent / 100) for percent in percents
    }
    is_present = {name: ~missing_in(sightings, name) for name in fractions}
    complete_row_counts = [
        count_if(all_of(is_present[name] for name in columns)).alias(f"rows_{percent}")
        for percent, columns in columns_by_threshold.items()
    ]
    summaries = [
        struct(
            lit(percent).alias("threshold_percent"),
            lit(",".join(sorted(columns))).alias("kept_columns"),
            coalesce(F.sum(f"rows_{percent}"), lit(0)).alias("rows_kept"),
            count(when(col(f"rows_{percent}") > 0, col("jam"))).alias("jams_kept"),
        )
        for percent, columns in columns_by_threshold.items()
    ]
    per_jam_df = sightings.groupBy(text_or_null("uuid").alias("jam")).agg(
        *complete_row_counts
    )
    return per_jam_df.agg(array(summaries).alias("outcomes")).select(inline("outcomes"))


def sparse_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data cleaning would retain at different sparse-column thresholds."""
    return sweep_thresholds(load_table(spark, data_dir, "jam_sightings"))


def compare_with_cleaned(
    sightings: DataFrame, threshold: float = SPARSE_THRESHOLD
) -> DataFrame:
    """Return each jam's sighting count and duration before and after cleaning, and its ``outcome``."""
    retained_columns = dense_columns(
        missing_fractions(sightings, data_columns(sightings)), threshold
    )

    def compute_duration(time_column: str) -> Column:
        return duration_seconds(F.min(time_column), F.max(time_column))

    outcome = (
        when(col("clean_sightings") == 0, "lost")
        .when(col("clean_duracion") < col("duracion"), "shortened")
        .otherwise("same")
    )
    return (
        sightings.dropna(subset=["uuid", "tiempo"])
        .withColumn(
            "clean_time", when(is_complete(sightings, retained_columns), col("tiempo"))
        )
        .groupBy("uuid")
        .agg(
            count("*").alias("sightings"),
            count("clean_time").alias("clean_sightings"),
            compute_duration("tiempo").alias("duracion"),
            compute_duration("clean_time").alias("clean_duracion"),
        )
        .withColumn("outcome", outcome)
    )


def cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which jams are dropped or shortened by cleaning."""
    return compare_with_cleaned(load_table(spark, data_dir, "jam_sightings"))


_TEXT_COLUMNS = ("uuid", "city", "endnode", "street", "extratag")

_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS total_rows,
               count(*) FILTER ({sql.is_missing(name)}) AS missing,
               count(*) FILTER ({sql.is_missing_marker(name) if name in _TEXT_COLUMNS else "false"})
                   AS markers
        FROM jam_sightings""" for name in sql.SIGHTING_COLUMNS
)

_IS_COMPLETE_SQL = " AND ".join(
    f"NOT ('{name}' IN names AND {sql.is_missing(name)})"
    for name in sql.SIGHTING_COLUMNS
)


def _retained_columns_sql(percent: str) -> str:
    return f"""(SELECT coalesce(list_sort(list(column_name)), []) FROM ({_COUNTS_SQL})
                WHERE 100 * missing < {percent} * total_rows)"""


NULL_PROFILE_SQL = f"""
SELECT column_name, total_rows, missing - markers AS null_cells, markers AS marker_cells,
       missing / nullif(total_rows, 0) AS null_fraction, 10 * missing < total_rows AS kept
FROM ({_COUNTS_SQL})
"""

CLEAN_SIGHTINGS_SQL = f"""
SELECT row_index, {sql.expand_template("CASE WHEN '@' IN names THEN @ END AS @", sql.SIGHTING_COLUMNS)},
       coalesce(array_to_string(names, ','), '') AS kept_columns
FROM (SELECT *, row_number() OVER (ORDER BY snapshot_id, pos) - 1 AS row_index,
             {_retained_columns_sql("10")} AS names
      FROM jam_sightings)
WHERE {_IS_COMPLETE_SQL}
"""

SPARSE_THRESHOLD_SWEEP_SQL = f"""
WITH thresholds AS MATERIALIZED (
    SELECT threshold_percent, {_retained_columns_sql("threshold_percent")} AS names
    FROM unnest({list(SWEEP_PERCENTS)}) t(threshold_percent))
SELECT threshold_percent, coalesce(array_to_string(names, ','), '') AS kept_columns,
       count(pos) AS rows_kept,
       count(DISTINCT uuid) FILTER (NOT {sql.is_missing_marker("uuid")}) AS jams_kept
FROM thresholds LEFT JOIN jam_sightings ON {_IS_COMPLETE_SQL}
GROUP BY threshold_percent, names
"""

CLEANING_EFFECT_SQL = f"""
SELECT uuid, count(*) AS sightings, count(clean_time) AS clean_sightings,
       {sql.seconds_between("min(tiempo)", "max(tiempo)")} AS duracion,
       {sql.seconds_between("min(clean_time)", "max(clean_time)")} AS clean_duracion,
       CASE WHEN clean_sightings = 0 THEN 'lost'
            WHEN clean_duracion < duracion THEN 'shortened' ELSE 'same' END AS outcome
FROM (SELECT uuid, tiempo, CASE WHEN {_IS_COMPLETE_SQL} THEN tiempo END AS clean_time
      FROM (SELECT *, {_retained_columns_sql("10")} AS names FROM jam_sightings))
WHERE uuid IS NOT NULL AND tiempo IS NOT NULL
GROUP BY uuid
"""
