"""Raw file audits: parse status, duplicate detection and schema profiling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    lit,
    map_values,
    sha2,
    split,
    struct,
    transform,
    transform_values,
    unhex,
    when,
)

from jamflow.functions.json_text import is_object, json_type
from jamflow.functions.names import file_name, in_tree
from jamflow.functions.times import truncate_to_month
from jamflow.operators.columns import with_column_evaluated_once
from jamflow.operators.joins import salted_lookup
from jamflow.plans import sql
from jamflow.scratch import materialize, new_scratch_path
from jamflow.sinks.folders import write_parquet
from jamflow.sources.files import skip_small_files
from jamflow.sources.snapshots import (
    UNTYPED_JAM_SCHEMA,
    CORRUPT,
    OK,
    TOO_SMALL,
    read_json_lines,
    syntax_only,
    make_typed_parser,
)
from jamflow.sources.tables import load_archive, repartition_if_needed


def audit_file_status(files: DataFrame) -> DataFrame:
    """Report each file's size and its parse status as a single JSON document and as JSON Lines."""
    snapshot_count = coalesce(array_size("lines"), lit(0))
    # Valid JSON Lines is a single document iff it has one record; only other files are reparsed.
    parses_as_object = is_object(col("file_text"))
    is_document = when(col("status") == OK, snapshot_count == 1).otherwise(
        parses_as_object
    )
    document_status = when(col("status") == TOO_SMALL, TOO_SMALL).when(is_document, OK)
    return read_json_lines(files, syntax_only).select(
        "file_path",
        "size_bytes",
        in_tree("file_path").alias("in_tree"),
        document_status.otherwise(CORRUPT).alias("document_status"),
        col("status").alias("lines_status"),
        "first_bad_line",
        snapshot_count.cast("long").alias("snapshots"),
    )


def audit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every archive file with its size and whether each of the two readers would accept it."""
    files = repartition_if_needed(load_archive(spark, data_dir), "file_path")
    return write_parquet(audit_file_status(files), new_scratch_path(spark, "audit"))


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files with a duplicate name or duplicate content, skipping undersized files.

    Content is read once and replaced by its SHA-256 digest, so it is never shuffled.
    """
    fingerprints = skip_small_files(files).select(
        "file_path",
        "modified_at",
        file_name("file_path").alias("name"),
        unhex(sha2("file_text", 256)).alias("digest"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")

    def with_duplicate_stats(
        df: DataFrame, key: str, count_col: str, agg: Column
    ) -> DataFrame:
        groups = (
            fingerprints.groupBy(key).agg(count("*").alias("n"), agg).filter("n > 1")
        )
        return salted_lookup(
            df, groups.withColumn(count_col, col("n")), [key], counts=groups
        )

    has_conflict = (F.min("digest") != F.max("digest")).alias("name_conflict")
    original_path = F.min(struct("modified_at", "file_path"))["file_path"].alias(
        "original_path"
    )
    name_stats = with_duplicate_stats(fingerprints, "name", "same_name", has_conflict)
    return (
        with_duplicate_stats(name_stats, "digest", "same_text", original_path)
        .filter("same_name > 1 OR same_text > 1")
        .fillna({"same_name": 1, "same_text": 1, "name_conflict": False})
        .withColumn("original_path", coalesce("original_path", "file_path"))
        .select("file_path", "same_name", "same_text", "name_conflict", "original_path")
    )


def repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive files that would be counted twice, or overwrite each other in a flat folder."""
    return find_duplicate_files(load_archive(spark, data_dir))


def profile_jam_keys(files: DataFrame) -> DataFrame:
    """Compute ``sightings``, ``files`` and ``share`` per arrival month, jam key and JSON type.

    Each file is one row, so deduplicating keys within the row avoids a distinct-count shuffle.
    """

    def build_key_labels(jam: Column) -> Column:
        labels = transform_values(
            jam, lambda key, value: concat_ws(":", json_type(value), key)
        )
        # Append one null sentinel per jam, so the same aggregation counts each month's jams.
        return array_append(map_values(labels), lit(None))

    jams = array_compact(flatten(array_compact("lines.snapshot.jams")))
    parsed = read_json_lines(
        skip_small_files(files), make_typed_parser(UNTYPED_JAM_SCHEMA)
    )
    labeled = with_column_evaluated_once(
        parsed, "labels", flatten(transform(jams, build_key_labels))
    )
    stacked = expr(
        "stack(2, false, labels, true, array_distinct(labels)) AS (per_file, labels)"
    )
    total_jams = F.max(when(col("label").isNull(), col("sightings")))
    month_window = Window.partitionBy("arrival_month")
    label_parts = split("label", ":", 2)
    return (
        labeled.select(truncate_to_month("modified_at").alias("arrival_month"), stacked)
        .withColumn("label", explode("labels"))
        .groupBy("arrival_month", "label")
        .agg(
            expr("count_if(NOT per_file) AS sightings"),
            expr("count_if(per_file) AS files"),
        )
        .select(
            "arrival_month",
            label_parts[1].alias("jam_key"),
            label_parts[0].alias("json_type"),
            "sightings",
            "files",
            (col("sightings") / total_jams.over(month_window)).alias("share"),
        )
        .filter(col("jam_key").isNotNull())
    )


def infer_jam_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the archive's jam keys and their types by month, to reveal schema drift."""
    return profile_jam_keys(
        repartition_if_needed(load_archive(spark, data_dir), "file_path")
    )


AUDIT_FILES_SQL = f"""
SELECT file_path, strlen(file_text) AS size_bytes, {sql.IN_TREE} AS in_tree,
       CASE WHEN size_bytes < 50 THEN 'too_small'
            WHEN {sql.is_json_object("file_text")} THEN 'ok' ELSE 'corrupt' END AS document_status,
       CASE WHEN size_bytes < 50 THEN 'too_small'
            WHEN first_bad_line IS NULL THEN 'ok' ELSE 'corrupt' END AS lines_status,
       first_bad_line,
       CASE WHEN first_bad_line IS NULL THEN coalesce(n, 0) ELSE 0 END AS snapshots
FROM archive_files LEFT JOIN (
    SELECT file_path, count(*) AS n, min(line_number) FILTER (NOT is_snapshot) AS first_bad_line
    FROM {sql.FILE_LINES} GROUP BY file_path) USING (file_path)
"""

REPEATED_FILES_SQL = """
SELECT file_path, count(*) OVER by_name AS same_name, count(*) OVER by_text AS same_text,
       min(file_text) OVER by_name <> max(file_text) OVER by_name AS name_conflict,
       first_value(file_path) OVER (PARTITION BY file_text ORDER BY modified_at, file_path)
           AS original_path
FROM archive_files WHERE strlen(file_text) >= 50
WINDOW by_name AS (PARTITION BY string_split(file_path, '/')[-1]),
       by_text AS (PARTITION BY file_text)
QUALIFY same_name > 1 OR same_text > 1
"""

INFER_JAM_SCHEMA_SQL = f"""
WITH jams AS (
    SELECT file_path, date_trunc('month', modified_at)::DATE AS arrival_month, jam,
           count(*) OVER (PARTITION BY date_trunc('month', modified_at)) AS total
    FROM {sql.LINE_JAMS})
SELECT arrival_month, jam_key,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(*) AS sightings, count(DISTINCT file_path) AS files, count(*) / max(total) AS share
FROM (SELECT *, unnest(json_keys(jam)) AS jam_key, unnest(json_type(jam, '$.*')) AS kind FROM jams)
GROUP BY ALL
"""
