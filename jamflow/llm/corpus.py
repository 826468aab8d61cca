"""Corpus loading, document join keys and bounded sampling for model training."""

from itertools import accumulate, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from jamflow.functions.columns import named
from jamflow.scratch import materialize
from jamflow.sources.tables import load_table, repartition_if_needed

NUM_FOLDS = 5

_SAMPLE_HASH_RANGE = 1 << 62


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``documents`` table, repartitioning if needed to use all cores."""
    return repartition_if_needed(load_table(spark, data_dir, "documents"))


def is_held_out(id_col: str = "doc_id") -> Column:
    """Check whether a row is in the 20% holdout set, which no model is trained on."""
    return crc32(named(id_col).cast("string")) % NUM_FOLDS == 0


def text_or_empty(text_col: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(named(text_col).cast("string"), lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build the join key for results. A text hash disambiguates duplicate and null ids."""
    # Keep the digest nullable to match its schema after a Parquet round trip. Otherwise a join
    # would cast the key and trigger another shuffle.
    digest = when(named(text_col).isNotNull(), xxhash64(text_or_empty(text_col)))
    return struct(named(id_col).alias("id"), digest.alias("digest"))


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the :func:`document_key` as ``doc``, along with ``text``."""
    return docs.select(
        document_key(id_col, text_col).alias("doc"),
        text_or_empty(text_col).alias("text"),
    )


def join_results(
    docs: DataFrame, results: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Left join ``results`` onto ``docs``. ``results`` must have at most one row per ``doc``."""
    key_col = unique_column_name(docs, "doc")
    result_col = unique_column_name(docs, "found")
    keyed_df = docs.withColumn(key_col, document_key(id_col, text_col))
    nested_df = results.select(
        col("doc").alias(key_col), struct(results.columns).alias(result_col)
    )
    new_columns = {
        name: col(result_col)[name] for name in results.columns if name != "doc"
    }
    # Restore the id from the join key to avoid shuffling a second copy of it.
    joined_df = keyed_df.join(nested_df, key_col, "left").withColumn(
        id_col, col(key_col)["id"]
    )
    return joined_df.withColumns(new_columns).drop(key_col, result_col)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def sample_by_hash(df: DataFrame, sample_key: Column, max_rows: int) -> DataFrame:
    """Deterministically sample the ``max_rows`` distinct rows with the lowest ``sample_key`` hash.

    The hash is returned as ``draw``. Rows above a hash threshold are filtered out during the scan,
    so only about twice the sample size is sorted, regardless of table size.
    """
    hashed_df = df.withColumn(
        "draw", pmod(xxhash64(sample_key), lit(_SAMPLE_HASH_RANGE))
    )
    distinct_count = hashed_df.agg(approx_count_distinct("draw")).first()[0]
    fraction = min(1.0, (2 * max_rows + 100) / max(distinct_count, 1))
    return (
        hashed_df.filter(col("draw") <= int(fraction * _SAMPLE_HASH_RANGE))
        .distinct()
        .sort("draw")
        .limit(max_rows)
    )


def collect_examples(
    df: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[str], list]:
    """Collect untruncated training examples from the ``text`` and ``label`` columns.

    Return at most ``max_rows`` rows and ``max_bytes`` of text. Rows are sampled by content hash, so
    duplicates count once and the result is independent of partitioning. Rows with a null or NaN
    are dropped.
    """
    valid_df = (
        df.select("text", "label").dropna().filter(octet_length("text") <= max_bytes)
    )
    df = valid_df.withColumn("digest", xxhash64("text", "label"))
    sizes_df = df.select("digest", octet_length("text").alias("size"))
    sample = sample_by_hash(sizes_df, col("digest"), max_rows).collect()
    in_budget = takewhile(
        lambda total: total <= max_bytes, accumulate(row["size"] for row in sample)
    )
    max_hash = max((row["draw"] for row, _ in zip(sample, in_budget)), default=-1)
    selected_df = df.filter(
        pmod(xxhash64("digest"), lit(_SAMPLE_HASH_RANGE)) <= max_hash
    )
    table = selected_df.dropDuplicates(["digest"]).toArrow().sort_by("digest")
    texts = [
        text.decode(errors="replace")
        for text in table["text"].cast("binary").to_pylist()
    ]
    return texts, table["label"].to_pylist()


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a sample of ``labels``, joined to ``docs`` on ``doc_id``.

    Sampling before the join bounds the broadcast size, and the texts are scanned once without a
    shuffle.
    """
    valid_labels_df = labels.select("doc_id", "label").dropna()
    sampled_labels_df = sample_by_hash(valid_labels_df, col("doc_id"), max_rows)
    sample_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    return materialize(sample_df.select("text", "label"), "sample")
