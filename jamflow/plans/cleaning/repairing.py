"""Repair sightings before cleaning: forward-fill missing values and normalize place names."""

import logging
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat_ws,
    count,
    expr,
    find_in_set,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from jamflow.functions.values import all_of
from jamflow.operators.cleaning import deduplicate_sightings, missing_in
from jamflow.operators.joins import key_counts, salted_lookup
from jamflow.operators.sequences import forward_fill
from jamflow.plans import sql
from jamflow.schemas import JAM_COLUMNS, MISSING_MARKERS, SIGHTING_ID
from jamflow.scratch import materialize, new_scratch_path
from jamflow.shipping import register_module_by_value
from jamflow.sinks.folders import write_csv, write_parquet
from jamflow.sources.tables import load_table, create_small_df

register_module_by_value(__name__)

log = logging.getLogger(__name__)

# Maximum age of a value that can still be forward-filled.
MAX_AGE_SECONDS = 1_800

# Maps each place-name column to its vocabulary.
VOCABULARIES = {"city": "city", "street": "street", "endnode": "street"}

_ID_COLUMNS = (*SIGHTING_ID, "tiempo", "uuid")


def fill_missing_values(
    sightings: DataFrame, max_age_seconds: int = MAX_AGE_SECONDS
) -> DataFrame:
    """Deduplicate sightings and forward-fill missing values per jam, up to ``max_age_seconds``.

    Only original values are propagated. Values that cannot be filled become null, and
    ``filled_columns`` lists the columns that were filled.
    """
    columns = [name for name in sightings.columns if name not in _ID_COLUMNS]
    nullify_exprs = {
        name: when(~missing_in(sightings, name), col(name)) for name in columns
    }
    df = sightings.withColumns(nullify_exprs).distinct()
    df = df.withColumn("gaps", struct(*(isnull(name).alias(name) for name in columns)))
    filled_df = forward_fill(
        df, "uuid", "tiempo", SIGHTING_ID, columns, max_age_seconds
    )
    filled_names = (
        when(col("gaps")[name] & isnotnull(name), name) for name in sorted(columns)
    )
    return filled_df.select(
        *sightings.columns, concat_ws(",", *filled_names).alias("filled_columns")
    )


def run_repair(sightings: DataFrame, output: str) -> DataFrame:
    """Write :func:`fill_missing_values` to ``output/sightings`` and its counts to ``output/report``.

    The counts are observed during the write, so the report needs no extra scan.
    """
    columns = [name for name in sightings.columns if name not in _ID_COLUMNS]
    was_filled = {
        name: find_in_set(lit(name), "filled_columns") > 0 for name in columns
    }
    observation = Observation()
    # Use count, since count_if is several times slower in an observation.
    observed_df = fill_missing_values(sightings).observe(
        observation,
        *(count(when(was_filled[name], 1)).alias(f"filled_{name}") for name in columns),
        *((count("*") - count(name)).alias(f"missing_{name}") for name in columns),
    )
    repaired_df = write_parquet(observed_df, f"{output}/sightings")
    metrics = observation.get
    report = [
        (name, metrics[f"filled_{name}"], metrics[f"missing_{name}"])
        for name in columns
    ]
    for row in report:
        log.info("%s: %d cells filled, %d still missing", *row)
    schema = "column_name string, filled long, still_missing long"
    write_csv(
        create_small_df(sightings.sparkSession, report, schema), f"{output}/report"
    )
    return repaired_df


def repair_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values from sightings of the same jam in the previous 30 minutes."""
    return run_repair(
        load_table(spark, data_dir, "jam_sightings"), new_scratch_path(spark, "repair")
    )


def build_name_mapping(sightings: DataFrame) -> DataFrame:
    """Map each ``vocabulary`` and raw ``text`` to a count (``cells``) and canonical name (``unified``).

    Values that differ only in case, surrounding spaces or Unicode form are the same name. The
    canonical name is the most frequent spelling, or null if it matches a missing-value marker
    case-insensitively.
    """
    name_structs = [
        struct(lit(v).alias("v"), col(c).alias("c")) for c, v in VOCABULARIES.items()
    ]
    raw_names_df = sightings.select(
        inline(array(*name_structs)).alias("vocabulary", "text")
    ).dropna()
    normalized_forms = arrow_udf(_normalize_unicode, "spelling string, folded string")(
        trim("text")
    )
    names_df = key_counts(raw_names_df, ["vocabulary", "text"]).withColumn(
        "forms", normalized_forms
    )
    names_df = materialize(
        names_df.select("vocabulary", "text", "n", "forms.*"), "spellings"
    )
    name_keys = ["vocabulary", "folded"]
    spellings_df = names_df.groupBy(*name_keys, "spelling").agg(F.sum("n").alias("n"))
    valid_df = spellings_df.filter(
        ~col("folded").isin([marker.lower() for marker in MISSING_MARKERS])
    )
    canonical_df = valid_df.groupBy(*name_keys).agg(
        expr("min_by(spelling, (-n, spelling)) AS unified")
    )
    mapping_df = names_df.join(canonical_df, name_keys, "left")
    return mapping_df.select("vocabulary", "text", col("n").alias("cells"), "unified")


def run_name_normalization(sightings: DataFrame, output: str) -> DataFrame:
    """Write :func:`build_name_mapping` to ``output`` and return sightings with canonical names."""
    df = deduplicate_sightings(sightings, "uuid", *VOCABULARIES)
    mapping_df = write_parquet(
        build_name_mapping(df), output, partition_by="vocabulary"
    )
    for column, vocabulary in VOCABULARIES.items():
        lookup_df = mapping_df.filter(col("vocabulary") == vocabulary).select(
            "text", "unified"
        )
        counts_df = key_counts(sightings, [column])
        df = salted_lookup(
            df, lookup_df.toDF(column, f"unified_{column}"), [column], counts_df
        )
    is_unchanged = all_of(
        col(column).eqNullSafe(col(f"unified_{column}")) for column in VOCABULARIES
    )
    canonical_columns = (
        col(f"unified_{column}").alias(column) for column in VOCABULARIES
    )
    return df.select(
        *SIGHTING_ID, "uuid", *canonical_columns, (~is_unchanged).alias("changed")
    )


def unify_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize city and street names so that spelling variants are not counted separately."""
    return run_name_normalization(
        load_table(spark, data_dir, "jam_sightings"), new_scratch_path(spark, "names")
    )


def _normalize_unicode(texts: pa.Array) -> pa.Array:
    """Return the NFC-normalized form of each string and its lowercase version.

    Spark has no built-in Unicode normalization. This UDF runs once per distinct value.
    """
    spellings = [unicodedata.normalize("NFC", text) for text in texts.to_pylist()]
    forms = spellings, [spelling.lower() for spelling in spellings]
    arrays = [pa.array(form, pa.string()) for form in forms]
    return pa.StructArray.from_arrays(arrays, ["spelling", "folded"])


_REPAIRED_COLUMNS = [name for name in JAM_COLUMNS if name != "uuid"]
_NULLIFY_MISSING_SQL = ", ".join(
    f"if({sql.is_missing(n)}, NULL, {n}) AS {n}" for n in _REPAIRED_COLUMNS
)
_FORWARD_FILL_SQL = """if(max(if(@ IS NULL, NULL, tiempo)) OVER jam >= tiempo - INTERVAL 1800 SECOND
    AND uuid IS NOT NULL, last(@ IGNORE NULLS) OVER jam, @) AS repaired_@"""

REPAIRED_SIGHTINGS_SQL = f"""
WITH plain AS (SELECT {", ".join(_ID_COLUMNS)}, {_NULLIFY_MISSING_SQL} FROM {sql.DISTINCT_SIGHTINGS}),
repaired AS (
    SELECT *, {sql.expand_template(_FORWARD_FILL_SQL, _REPAIRED_COLUMNS)} FROM plain
    WINDOW jam AS (PARTITION BY uuid ORDER BY tiempo NULLS LAST, snapshot_id, pos))
SELECT {", ".join(_ID_COLUMNS)}, {sql.expand_template("repaired_@ AS @", _REPAIRED_COLUMNS)}, concat_ws(',',
    {sql.expand_template("if(@ IS NULL AND repaired_@ IS NOT NULL, '@', NULL)", sorted(_REPAIRED_COLUMNS))}
    ) AS filled_columns
FROM repaired
"""

UNIFIED_NAMES_SQL = f"""
WITH cells AS (
    SELECT *, place = 'city' AS is_city, nfc_normalize(trim(text, ' ')) AS spelling
    FROM (UNPIVOT (SELECT snapshot_id, pos, city, street, endnode FROM {sql.DISTINCT_SIGHTINGS})
          ON city, street, endnode INTO NAME place VALUE text)),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY is_city, spelling) AS n FROM cells
    WHERE NOT {sql.is_missing_marker("lower(spelling)", [marker.lower() for marker in MISSING_MARKERS])}),
unified AS (
    SELECT snapshot_id, pos, {sql.expand_template("max(name) FILTER (place = '@') AS @", VOCABULARIES)}
    FROM (SELECT *, first(spelling) OVER (PARTITION BY is_city, lower(spelling)
                                          ORDER BY n DESC, spelling) AS name FROM counted)
    GROUP BY ALL)
SELECT snapshot_id, pos, uuid, {sql.expand_template("u.@", VOCABULARIES)},
       {sql.expand_template("u.@ IS DISTINCT FROM s.@", VOCABULARIES, " OR ")} AS changed
FROM {sql.DISTINCT_SIGHTINGS} s LEFT JOIN unified u USING (snapshot_id, pos)
"""
