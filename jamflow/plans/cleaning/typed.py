"""Clean staged CSV files into a typed table using schema inference."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, struct
from pyspark.sql.types import NumericType

from jamflow.functions.columns import named
from jamflow.functions.values import all_of
from jamflow.operators.cleaning import dense_columns
from jamflow.operators.columns import MAX_COLUMNS, make_unique_column_names
from jamflow.operators.inference import (
    parse_as,
    aggregate_text_type_flags,
    resolve_type,
)
from jamflow.plans import sql
from jamflow.schemas import MISSING_MARKERS, SPARSE_THRESHOLD, order_jam_keys
from jamflow.scratch import materialize, releasing_scratch, new_scratch_path
from jamflow.sinks.folders import write_parquet
from jamflow.sources.csv_files import (
    collect_csv_header_names,
    csv_records,
    describe_csv_files,
)
from jamflow.sources.tables import load_table, create_small_df, repartition_if_needed

_REPORT_SCHEMA = (
    "column_name string, column_type string, missing long, kept boolean, clean_rows long,"
    " min_value double, max_value double, mean_value double"
)


def run_typed_cleaning(
    files: DataFrame,
    output: str,
    threshold: float = SPARSE_THRESHOLD,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Write the complete records of each ``file_text`` to ``output`` as Parquet and return a report.

    Types are inferred from all values rather than a sample, so a single value can change a column's
    type. Sparse columns are dropped, and nothing is written if all are sparse. The report has one
    row per header name: its type, missing count, and min, max and mean in the written table.
    """
    spark = files.sparkSession
    files = files.select("file_text")
    header_names = order_jam_keys(
        collect_csv_header_names(describe_csv_files(files), max_columns)
    )
    if not header_names:
        return create_small_df(spark, [], _REPORT_SCHEMA)
    column_mapping = {name: f"c{index}" for index, name in enumerate(header_names)}
    with releasing_scratch(spark):
        records_df = materialize(
            csv_records(files, column_mapping, MISSING_MARKERS), "records"
        )
        profile_exprs = (
            struct(F.count(c), aggregate_text_type_flags(col(c)))
            for c in column_mapping.values()
        )
        total_rows, *profiles = records_df.agg(F.count("*"), *profile_exprs).first()
        null_counts = {
            name: total_rows - non_null_count
            for name, (non_null_count, _) in zip(header_names, profiles)
        }
        types = {
            name: resolve_type(type_flags)
            for name, (_, type_flags) in zip(header_names, profiles)
        }
        fractions = {
            name: count / total_rows if total_rows else None
            for name, count in null_counts.items()
        }
        unique_names = make_unique_column_names(dense_columns(fractions, threshold))
        retained = {name: column.lower() for name, column in unique_names.items()}
        clean_df = records_df.filter(
            all_of(col(column_mapping[name]).isNotNull() for name in retained)
        )
        if retained:
            cast_exprs = (
                parse_as(col(column_mapping[name]), types[name]).alias(retained[name])
                for name in retained
            )
            clean_df = write_parquet(clean_df.select(*cast_exprs), output)
        numeric_names = [
            name for name in retained if isinstance(types[name], NumericType)
        ]
        clean_rows, *stats = clean_df.agg(
            F.count("*"), *(_summary_stats(retained[n]) for n in numeric_names)
        ).first()
    stats = dict.fromkeys(header_names, (None, None, None)) | dict(
        zip(numeric_names, stats)
    )
    report = [
        (
            n,
            types[n].simpleString(),
            null_counts[n],
            n in retained,
            clean_rows,
            *stats[n],
        )
        for n in header_names
    ]
    return create_small_df(spark, report, _REPORT_SCHEMA)


def clean_with_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the staged CSV files into a typed table and report each column's type and statistics."""
    files = repartition_if_needed(
        load_table(spark, data_dir, "snapshot_csvs"), "file_name"
    )
    return run_typed_cleaning(files, new_scratch_path(spark, "typed"))


def _summary_stats(column: str) -> Column:
    value = named(column).cast("double")
    return struct(F.min(value), F.max(value), avg(value))


INFERRED_TYPES_SQL = rf"""
WITH records AS MATERIALIZED ({sql.csv_records(MISSING_MARKERS)}),
names AS (
    SELECT DISTINCT unnest(
        [CASE WHEN c[1] = '"' THEN replace(c[2:-2], '""', '"') ELSE c END FOR c IN
         regexp_extract_all(header || ',', '(("[^"]*")+|[^,"]*),', 1)]) AS column_name
    FROM (SELECT regexp_extract(file_text, '("[^"]*"|[^"\r\n])+') AS header FROM snapshot_csvs)
    WHERE header <> ''),
cells AS MATERIALIZED (
    SELECT *, regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(try_cast(cell AS DOUBLE)) IS TRUE AS is_number
    FROM (SELECT file_name, pos, unnest(map_keys(cells)) AS column_name,
                 unnest(map_values(cells)) AS cell FROM records)),
profile AS (
    SELECT column_name, (SELECT count(*) FROM records) - count(cell) AS missing,
           10 * count(cell) > 9 * (SELECT count(*) FROM records) AS kept,
           CASE WHEN count(cell) = 0 THEN 'string'
                WHEN bool_and(is_number AND {sql.parse_integer("cell")} IS NOT NULL) THEN 'bigint'
                WHEN bool_and(is_number) THEN 'double'
                WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
                ELSE 'string' END AS column_type
    FROM names LEFT JOIN cells USING (column_name) GROUP BY column_name),
survivors AS (
    SELECT file_name, pos FROM records
    WHERE list_has_all(map_keys(cells),
                       (SELECT coalesce(list(column_name), []) FROM profile WHERE kept))),
numbers AS (
    SELECT column_name, try_cast(cell AS DOUBLE) AS value
    FROM cells JOIN survivors USING (file_name, pos) JOIN profile USING (column_name)
    WHERE kept AND column_type IN ('bigint', 'double'))
SELECT column_name, column_type, missing, kept, (SELECT count(*) FROM survivors) AS clean_rows,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM profile LEFT JOIN numbers USING (column_name) GROUP BY column_name, column_type, missing, kept
"""
