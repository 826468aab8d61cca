"""Recover lifetimes from staged CSV files when the raw JSON is no longer available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import LongType

from jamflow.functions.json_text import parse_polyline
from jamflow.functions.times import token_time
from jamflow.functions.values import parse_number
from jamflow.operators.columns import with_column_evaluated_once
from jamflow.operators.lifetimes import reduce_lifetimes
from jamflow.operators.nesting import line_endpoints
from jamflow.plans import sql
from jamflow.schemas import ENDPOINTS, MISSING_MARKERS, TIME_BOUNDS
from jamflow.sources.csv_files import csv_records
from jamflow.sources.tables import load_table, repartition_if_needed


def recover_lifetimes(files: DataFrame) -> DataFrame:
    """Aggregate CSV files (``file_name``, ``file_text``) into one row per jam.

    Timestamps come from the ``time`` column. Polylines are parsed after aggregation, once per jam.
    """
    column_mapping = {name: name for name in ("time", "uuid", "city", "level", "line")}
    records = csv_records(files, column_mapping, MISSING_MARKERS)
    sightings = records.withColumn("tiempo", token_time("time")).drop("time")
    valid_sightings = sightings.filter(col("uuid").isNotNull())
    lifetimes = reduce_lifetimes(
        valid_sightings, ["file_name", "pos"], sightings=count("*")
    )
    with_points = with_column_evaluated_once(
        lifetimes, "points", parse_polyline(col("line"))
    )
    level = parse_number(col("level"), LongType()).alias("level")
    return line_endpoints(with_points, "points").select(
        "uuid", "city", level, "sightings", *TIME_BOUNDS, *ENDPOINTS
    )


def lifetimes_from_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lifetimes from the staged CSV files, parsing timestamps and polylines from text."""
    return recover_lifetimes(
        repartition_if_needed(load_table(spark, data_dir, "snapshot_csvs"), "file_name")
    )


_PAYLOAD_SQL = "city, level, count(*) OVER jam AS sightings"

LIFETIMES_FROM_CSVS_SQL = f"""
WITH sightings AS (
    SELECT file_name, pos, cells['uuid'] AS uuid, cells['city'] AS city,
           {sql.parse_integer("cells['level']")} AS level,
           {sql.parse_token_timestamp("cells['time']")} AS tiempo,
           try_cast(try_cast(replace(replace(cells['line'], '''', '"'), 'None', 'null') AS JSON)
                    AS {sql.POLYLINE_TYPE}) AS line
    FROM ({sql.csv_records(MISSING_MARKERS)}))
{sql.lifetimes("sightings", _PAYLOAD_SQL, "file_name, pos")}
"""
