"""Prune unused fields from raw snapshots before flattening.

Snapshots are processed as variants rather than with a fixed schema, so unknown keys and explicit
nulls are preserved.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    flatten,
    format_string,
    lit,
    map_concat,
    map_filter,
    map_keys,
    sort_array,
    substr,
    to_json,
    transform,
    try_variant_get,
    when,
)

from jamflow.functions.names import file_name, file_name_token, in_tree
from jamflow.operators.columns import with_column_evaluated_once
from jamflow.plans import sql
from jamflow.schemas import ENVELOPE_KEYS, EXCLUDED_JAM_KEYS
from jamflow.scratch import cached, materialize, new_scratch_path
from jamflow.session import alongside
from jamflow.sinks.folders import write_clean_json, write_csv
from jamflow.sources.snapshots import CORRUPT, OK, read_json_documents
from jamflow.sources.tables import load_archive, repartition_if_needed

_FILE_STATUS_COLUMNS = ("file_path", "size_bytes", "status")


class CorruptFileError(ValueError):
    """Raised in strict mode when a file is not exactly one JSON object."""


def prune_files(files: DataFrame) -> DataFrame:
    """Return each file's ``status`` and, if ``ok``, its pruned and timestamped ``snapshot_json``.

    ``fecha``, ``jam_count``, ``snapshot_keys`` and ``jam_keys`` describe the pruned snapshot, and
    ``sightings`` counts the jams that are JSON objects.
    """
    parsed_df = read_json_documents(files).withColumn(
        "fecha", file_name_token(file_name("file_path"))
    )
    jams = try_variant_get("snapshot", "$.jams", "array<map<string,variant>>")
    pruned_df = with_column_evaluated_once(
        parsed_df, "jams", transform(jams, _without_unwanted_keys)
    )
    pruned_df = with_column_evaluated_once(pruned_df, "rest", _snapshot_metadata())
    has_jams = col("jams").isNotNull()
    snapshot_keys = array_compact(
        array_append(map_keys("rest"), when(has_jams, "jams"))
    )
    jam_keys = array_distinct(flatten(transform(array_compact("jams"), map_keys)))
    metadata_json = to_json("rest")
    full_json = concat(
        lit('{"jams":'), _pruned_jams_json(), lit(","), substr(metadata_json, lit(2))
    )
    return pruned_df.select(
        "file_path",
        "size_bytes",
        "status",
        "fecha",
        coalesce(array_size("jams"), lit(0)).cast("long").alias("jam_count"),
        coalesce(array_size(array_compact("jams")), lit(0)).alias("sightings"),
        sort_array(snapshot_keys).alias("snapshot_keys"),
        sort_array(jam_keys).alias("jam_keys"),
        when(has_jams, full_json).otherwise(metadata_json).alias("snapshot_json"),
    )


@contextmanager
def saving_pruned(
    files: DataFrame, output: str, strict: bool = False
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the pruned snapshots while writing them in the background; see :func:`run_pruning`.

    Also yields a cached manifest of all files, without their contents: ``file_path``,
    ``size_bytes``, ``status``, ``sightings`` and ``jam_keys``.
    """
    pruned_df = materialize(prune_files(files.filter(in_tree("file_path"))), "pruned")
    snapshots = pruned_df.filter(col("status") == OK).drop("size_bytes", "status")
    with cached(
        pruned_df.select(*_FILE_STATUS_COLUMNS, "sightings", "jam_keys")
    ) as manifest_df:
        rejected_df = manifest_df.filter(col("status") != OK).select(
            *_FILE_STATUS_COLUMNS
        )
        if strict and (
            corrupt_file := rejected_df.filter(col("status") == CORRUPT).first()
        ):
            raise CorruptFileError(
                f"{corrupt_file['file_path']} is not exactly one JSON object"
            )
        with alongside(
            files.sparkSession, lambda: write_clean_json(snapshots, f"{output}/pruned")
        ):
            # Write before yielding, so that only one job populates the cache.
            write_csv(rejected_df.orderBy("file_path"), f"{output}/set_aside")
            yield snapshots, manifest_df


def run_pruning(files: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Prune the ``.json`` files in the month folders and return the valid snapshots.

    Writes them to ``output/pruned`` and lists rejected files in ``output/set_aside``. With
    ``strict``, a corrupt file fails the run before any output is written.
    """
    with saving_pruned(files, output, strict) as (snapshots, _):
        return snapshots


def prune_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop envelope and excluded keys from the archived snapshots and write them as nested JSON."""
    files = repartition_if_needed(load_archive(spark, data_dir), "file_path")
    snapshots = run_pruning(files, new_scratch_path(spark, "pruning")).drop("sightings")
    return snapshots.withColumns(
        {name: concat_ws(",", name) for name in ("snapshot_keys", "jam_keys")}
    )


def _without_unwanted_keys(jam: Column) -> Column:
    return map_filter(jam, lambda key, _: ~key.isin(*EXCLUDED_JAM_KEYS))


def _snapshot_metadata() -> Column:
    """Return the snapshot as a map, dropping the envelope and jams array and adding ``fecha``."""

    def is_metadata_key(key: Column, _: Column) -> Column:
        return ~key.isin(*ENVELOPE_KEYS, "fecha") & (
            (key != "jams") | col("jams").isNull()
        )

    metadata = map_filter(
        try_variant_get("snapshot", "$", "map<string,variant>"), is_metadata_key
    )
    return map_concat(metadata, create_map(lit("fecha"), col("fecha").cast("variant")))


def _pruned_jams_json() -> Column:
    """Serialize the pruned jams array to JSON, leaving non-object elements unchanged.

    Concatenating per-jam JSON strings avoids re-encoding most of the snapshot as a variant.
    """

    def serialize_jam(jam: Column, index: Column) -> Column:
        original = try_variant_get(
            "snapshot", format_string("$.jams[%d]", index), "variant"
        )
        return coalesce(to_json(jam), to_json(original))

    return concat(lit("["), array_join(transform("jams", serialize_jam), ","), lit("]"))


# Omits snapshot_json because its exact serialization is not guaranteed.
PRUNED_KEYS_SQL = f"""
SELECT file_path, {sql.token("file_name")} AS fecha,
       coalesce(json_array_length(file_text, '$.jams'), 0)::BIGINT AS jam_count,
       array_to_string(list_sort(list_distinct(list_append(list_filter(json_keys(file_text),
           lambda k: k NOT IN ({sql.expand_template("'@'", ENVELOPE_KEYS)})), 'fecha'))), ',')
           AS snapshot_keys,
       coalesce(array_to_string(list_sort(list_distinct(list_filter(
           flatten(json_keys(file_text, '$.jams[*]')),
           lambda k: k NOT IN ({sql.expand_template("'@'", EXCLUDED_JAM_KEYS)})))), ','), '') AS jam_keys
FROM {sql.DOCUMENTS}
"""
