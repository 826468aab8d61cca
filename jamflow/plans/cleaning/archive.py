"""The whole cleaning job: a year of raw snapshot files to one table of complete sightings."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, posexplode
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from jamflow.functions.names import file_name
from jamflow.operators.cleaning import CleaningResult, clean_observations
from jamflow.operators.columns import (
    MAX_COLUMNS,
    collect_column_names,
    make_unique_column_names,
)
from jamflow.operators.inference import with_inferred_types
from jamflow.operators.ordering import unnest_in_order
from jamflow.plans import sql
from jamflow.plans.cleaning.pruning import saving_pruned
from jamflow.plans.cleaning.sightings import save_clean
from jamflow.schemas import (
    JAM_COLUMNS,
    JAM_TYPES,
    SPARSE_THRESHOLD,
    EXCLUDED_JAM_KEYS,
    build_jam_schema,
    order_jam_keys,
)
from jamflow.scratch import cached, releasing_scratch, new_scratch_path
from jamflow.session import alongside
from jamflow.sinks.folders import (
    DAY_PARTITION_COLUMN,
    write_indexed_csv,
    write_snapshot_csv,
)
from jamflow.sources.files import scan_year_folder
from jamflow.sources.snapshots import OK, make_typed_parser
from jamflow.sources.tables import load_archive, repartition_if_needed

_METADATA_COLUMNS = ("row_index", "_file", "_pos")
_FILE_ORDER = ("file_name", "file_path")


def clean_year_folder(
    spark: SparkSession,
    year_folder: str,
    output: str,
    threshold: float = SPARSE_THRESHOLD,
    strict: bool = False,
    max_columns: int = MAX_COLUMNS,
) -> CleaningResult:
    """:func:`run_cleaning` on the files in the month folders of ``year_folder``."""
    return run_cleaning(
        scan_year_folder(spark, year_folder), output, threshold, strict, max_columns
    )


def run_cleaning(
    files: DataFrame,
    output: str,
    threshold: float = SPARSE_THRESHOLD,
    strict: bool = False,
    max_columns: int = MAX_COLUMNS,
) -> CleaningResult:
    """Clean a file table. The columns are whatever keys its jams turn out to have.

    More than ``max_columns`` keys are refused. An unknown key that is kept gets the type of its
    values. Replaces these folders of ``output``, without reading what they held:

    ============== ==============================================================
    set_aside      the files that are too small or corrupt; ``strict`` stops here
    pruned         the pruned snapshots, as JSON by day
    snapshots      the flat rows of each snapshot, as CSV by day
    joined         all rows in one CSV table, ordered by file name
    null_fractions every column's missing fraction
    clean          the complete rows in the columns that are not sparse
    ============== ==============================================================
    """
    with (
        releasing_scratch(files.sparkSession),
        saving_pruned(files, output, strict) as (snapshots, listing),
    ):
        found = collect_column_names(listing.select(explode("jam_keys")), max_columns)
        flatten = partial(_flatten, keys=order_jam_keys(set(found) - {"time"}))
        name = file_name("file_path").alias("file_name")
        sound = listing.filter(col("status") == OK)
        sizes = sound.select(name, "file_path", col("sightings").alias("n"))
        numbered = unnest_in_order(
            snapshots.select("*", name), flatten, sizes, _FILE_ORDER
        )
        listing.unpersist()
        with cached(numbered) as rows:
            return _clean_and_save(rows, output, threshold)


def clean_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the archive into one table of complete sightings, without unwanted or sparse columns."""
    files = repartition_if_needed(load_archive(spark, data_dir), "file_path")
    cleaned = run_cleaning(files, new_scratch_path(spark, "cleaning"))
    known = [StructField(key.lower(), kind) for key, kind in JAM_TYPES.items()]
    return cleaned.in_fixed_shape(
        StructType([StructField("time", StringType()), *known])
    )


def _clean_and_save(rows: DataFrame, output: str, threshold: float) -> CleaningResult:
    """The profile goes first, alone: it fills the cache that all three writes then read."""
    columns = [name for name in rows.columns if name not in _METADATA_COLUMNS]
    cleaned = clean_observations(rows, columns, threshold)
    with alongside(
        rows.sparkSession,
        lambda: write_snapshot_csv(
            rows, f"{output}/snapshots", "_file", "_pos", columns, regroup=False
        ),
        lambda: write_indexed_csv(rows, f"{output}/joined", columns),
    ):
        unknown = [name for name in cleaned.kept if name not in ("time", *JAM_COLUMNS)]
        typed = replace(cleaned, rows=with_inferred_types(cleaned.rows, unknown))
        return replace(typed, rows=save_clean(typed, output))


def _flatten(snapshots: DataFrame, keys: list[str]) -> DataFrame:
    """One row per jam, with a column for each of ``keys``, and ``time``."""
    names = make_unique_column_names(
        keys, reserved=(*_METADATA_COLUMNS, "time", DAY_PARTITION_COLUMN)
    )
    as_read = build_jam_schema(keys)
    as_named = StructType(
        [StructField(names[field.name], field.dataType) for field in as_read]
    )
    jams = make_typed_parser(as_read)(col("snapshot_json"))["jams"]
    return (
        snapshots.select(
            "file_path", "fecha", posexplode(jams.cast(ArrayType(as_named)))
        )
        .filter(col("col").isNotNull())
        .selectExpr("file_path AS _file", "pos AS _pos", "col.*", "fecha AS time")
    )


CLEAN_ARCHIVE_SQL = f"""
WITH sightings AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY file_name, file_path, pos) - 1 AS row_index,
           {sql.token("file_name")} AS time, jam
    FROM ({sql.unnest_jams(sql.DOCUMENTS, "file_text")})),
cells AS (
    SELECT row_index, key, jam ->> ('/' || replace(replace(key, '~', '~0'), '/', '~1')) AS cell
    FROM (SELECT *, unnest(json_keys(jam)) AS key FROM sightings)
    WHERE key NOT IN ('time', {sql.expand_template("'@'", EXCLUDED_JAM_KEYS)})
    UNION ALL SELECT row_index, 'time', time FROM sightings),
filled AS (SELECT * FROM cells WHERE NOT {sql.is_missing_marker("cell")}),
kept AS (SELECT key FROM filled GROUP BY key
         HAVING 10 * count(*) > 9 * (SELECT count(*) FROM sightings)),
survivors AS (
    SELECT row_index, time, {sql.jam_fields(JAM_TYPES)},
           (SELECT coalesce(list_sort(list(lower(key))), []) FROM kept) AS names
    FROM sightings LEFT JOIN (
        SELECT row_index, count(*) AS n FROM filled JOIN kept USING (key) GROUP BY row_index
    ) USING (row_index)
    WHERE coalesce(n, 0) = (SELECT count(*) FROM kept))
SELECT row_index, {sql.expand_template("CASE WHEN '@' IN names THEN @ END AS @", ("time", *JAM_COLUMNS))},
       coalesce(array_to_string(names, ','), '') AS kept_columns
FROM survivors
"""
