"""Ordinal and one-hot encoding of end nodes and cities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jamflow.ml.places import PLACE_COLUMNS
from jamflow.operators.encoding import (
    build_code_table,
    indicator_vector,
    join_code_tables,
    one_hot,
    build_slot_table,
)
from jamflow.scratch import new_scratch_path
from jamflow.sinks.folders import write_parquet
from jamflow.sources.tables import load_table


def encode_ordinal(df: DataFrame, columns: Sequence[str], output: str) -> DataFrame:
    """Add a dense code ``<column>num`` per column and write its lookup table to ``output/<column>``."""
    code_tables = {
        name: write_parquet(build_code_table(df, name), f"{output}/{name}")
        for name in columns
    }
    return join_code_tables(df, code_tables)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode each lifetime's end node and city, and save the code tables."""
    places = load_table(spark, data_dir, "stored_lifetimes").select(
        "uuid", *PLACE_COLUMNS
    )
    return encode_ordinal(places, PLACE_COLUMNS, new_scratch_path(spark, "codes"))


def encode_one_hot(df: DataFrame, columns: Sequence[str], output: str) -> DataFrame:
    """Replace ``columns`` with their slot indices and a single sparse vector, ``indicators``.

    Writes the category-to-slot mapping to ``output/slots`` and the result to ``output/vectors``.
    """
    slots_df = write_parquet(build_slot_table(df, columns), f"{output}/slots")
    vector = indicator_vector(lit(slots_df.count()).cast("long"), columns)
    encoded_df = (
        one_hot(df, slots_df, columns).drop(*columns).withColumn("indicators", vector)
    )
    return write_parquet(encoded_df, f"{output}/vectors")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each lifetime's end node and city, regardless of cardinality."""
    places = load_table(spark, data_dir, "stored_lifetimes").select(
        "uuid", *PLACE_COLUMNS
    )
    encoded_df = encode_one_hot(
        places, PLACE_COLUMNS, new_scratch_path(spark, "indicators")
    )
    return encoded_df.selectExpr(
        "uuid", "indicators.size AS width", "endnode_slot", "city_slot"
    )


ORDINAL_ENCODE_SQL = """
SELECT uuid, endnode, city,
       dense_rank() OVER (ORDER BY endnode NULLS LAST) - 1 AS endnodenum,
       dense_rank() OVER (ORDER BY city NULLS LAST) - 1 AS citynum
FROM stored_lifetimes
"""

ONE_HOT_ENCODE_SQL = f"""
SELECT uuid, (SELECT count(DISTINCT endnode) + count(DISTINCT city) FROM stored_lifetimes) AS width,
       CASE WHEN endnode IS NOT NULL THEN endnodenum END AS endnode_slot,
       CASE WHEN city IS NOT NULL
            THEN citynum + (SELECT count(DISTINCT endnode) FROM stored_lifetimes) END AS city_slot
FROM ({ORDINAL_ENCODE_SQL})
"""
