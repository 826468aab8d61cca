"""Small synthetic corpora for tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jamflow.sources.tables import create_small_df

# Names that the operators use for their internal helper columns.
CONFLICTING_COLUMNS = (
    "doc",
    "_doc",
    "_result",
    "_found",
    "_computed",
    "key",
    "label",
    "n",
    "odd.name",
)


def generate_text(
    seed: int, n_words: int = 100, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return null, empty, blank and very long texts, a duplicate row, and duplicate or null ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, "?! 42"),
        (9005, "Ünïcödé İ ß 日本語 🦜\x00"),
        (9006, generate_text(9006, 50_000)),
        (9007, "a" * 20_000),
        (9008, generate_text(9008)),
        (9008, generate_text(9008)),
        (9009, generate_text(9009)),
        (9009, generate_text(9010)),
        (None, generate_text(9011)),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a two-partition DataFrame from (id, text) rows and add ``CONFLICTING_COLUMNS``."""
    docs = create_small_df(spark, rows, "doc_id long, text string").repartition(2)
    return with_conflicting_columns(docs)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that an operator must pass through unchanged."""
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def collect_and_check_passthrough(result: DataFrame) -> list:
    """Collect the rows and assert that the passthrough columns are unchanged."""
    rows = result.collect()
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows
