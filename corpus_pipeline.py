"""Pipeline that converts raw documents to token ids for language model training.

Each stage consumes the output of the previous one. Filters run first so that expensive
character-level processing only runs on the remaining documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from jamflow.llm.corpus import load_documents
from jamflow.llm.decontamination import drop_contaminated
from jamflow.llm.piece_encoding import encode_pieces, load_codec
from jamflow.llm.pii import redact_pii, generate_weak_labels
from jamflow.llm.quality_classifier import drop_low_quality, fit_on_labels
from jamflow.llm.simhash import drop_near_duplicates
from jamflow.llm.span_tagger import fit_tagger
from jamflow.scratch import releasing_scratch, new_scratch_path
from jamflow.sinks.folders import write_parquet
from jamflow.sources.tables import load_table


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    return drop_low_quality(
        docs, fit_on_labels(docs, load_table(spark, sf_dir, "labels"))
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``."""
    redacted_df = redact_pii(docs, fit_tagger(generate_weak_labels(docs)))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, verified by a round-trip decode."""
    return encode_pieces(docs, load_codec()).drop("text")


STAGES = [
    ("quality_classifier", keep_readable),
    ("simhash_near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("pii", mask_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared scratch directory."""
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        with releasing_scratch(spark):
            docs = write_parquet(
                stage(spark, docs, sf_dir), new_scratch_path(spark, name)
            )
    return docs
