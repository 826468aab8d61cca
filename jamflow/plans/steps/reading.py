"""What the readers make of the archive, and of its names and times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, inline, lit

from jamflow.functions.names import (
    extract_collector_tag,
    file_name,
    file_name_token,
    in_tree,
)
from jamflow.functions.times import parse_timestamp, token_time
from jamflow.operators.columns import lowercase_columns
from jamflow.operators.nesting import expand_struct
from jamflow.operators.ordering import number_rows, order_by_snapshot
from jamflow.plans import sql
from jamflow.schemas import LIFETIME_KEYS, TIME_KEY, build_jam_schema
from jamflow.sources.files import skip_small_files
from jamflow.sources.snapshots import (
    OK,
    explode_sightings,
    read_json_documents,
    read_json_lines,
    skip_corrupt_files,
    make_typed_parser,
)
from jamflow.sources.tables import load_archive, load_table, repartition_if_needed


def large_enough_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive files that are too large to be mere junk."""
    return skip_small_files(load_archive(spark, data_dir)).select(
        "file_path", "size_bytes"
    )


def sound_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive files in which every line is a snapshot."""
    files = repartition_if_needed(load_archive(spark, data_dir), "file_path")
    return skip_corrupt_files(files).select("file_path", "size_bytes")


def document_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capture time and number of jams of each month-folder file that is one snapshot."""
    files = repartition_if_needed(load_archive(spark, data_dir), "file_path").filter(
        in_tree("file_path")
    )
    parsed = read_json_documents(files, make_typed_parser(build_jam_schema(["uuid"])))
    return _summarize(parsed.filter(col("status") == OK), "file_path")


def line_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capture time and number of jams of each line of each sound file."""
    files = repartition_if_needed(load_archive(spark, data_dir), "file_path")
    parsed = read_json_lines(files, make_typed_parser(build_jam_schema(["uuid"])))
    return _summarize(
        parsed.select("file_path", inline("lines")), "file_path", "line_number"
    )


def raw_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The jams of the sound files, with the feed's mixed-case keys as lower-case columns."""
    files = repartition_if_needed(load_archive(spark, data_dir), "file_path")
    parsed = read_json_lines(files, make_typed_parser(build_jam_schema(LIFETIME_KEYS)))
    jams = explode_sightings(parsed, "file_path")
    return lowercase_columns(expand_struct(jams.filter(col("jam").isNotNull()), "jam"))


def file_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collector and time token in each archive file's name, and the time the token spells."""
    name = file_name("file_path")
    return load_archive(spark, data_dir).select(
        "file_path",
        extract_collector_tag(name).alias("collector"),
        file_name_token(name).alias("token"),
        token_time(file_name_token(name)).alias("name_time"),
    )


def files_in_joining_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archive file's place in the order in which cleaning joins them."""
    files = load_archive(spark, data_dir)
    names = files.select(file_name("file_path").alias("file_name"), "file_path")
    return number_rows(order_by_snapshot(names, "file_path"), "place")


def capture_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed snapshot's time as written and as read; null where it is no real time."""
    snapshots = load_table(spark, data_dir, "feed_snapshots")
    return snapshots.select(
        "snapshot_id", "tiempo", parse_timestamp("tiempo").alias("captured_at")
    )


def _summarize(snapshots: DataFrame, *place: str) -> DataFrame:
    tiempo = parse_timestamp(col("snapshot")[TIME_KEY]).alias("tiempo")
    jam_count = coalesce(array_size("snapshot.jams"), lit(0)).alias("jam_count")
    return snapshots.select(*place, tiempo, jam_count)


LARGE_ENOUGH_FILES_SQL = """
SELECT file_path, strlen(file_text) AS size_bytes FROM archive_files WHERE size_bytes >= 50
"""

SOUND_FILES_SQL = f"""
{LARGE_ENOUGH_FILES_SQL}
AND file_path NOT IN (SELECT file_path FROM {sql.FILE_LINES} WHERE NOT is_snapshot)
"""

DOCUMENT_SNAPSHOTS_SQL = f"""
SELECT file_path, {sql.readable_time("(file_text ->> '/tiempo ')")} AS tiempo,
       coalesce(json_array_length(file_text, '$.jams'), 0)::INT AS jam_count
FROM {sql.DOCUMENTS}
"""

LINE_SNAPSHOTS_SQL = f"""
SELECT file_path, line_number::INT AS line_number, tiempo,
       coalesce(json_array_length(text, '$.jams'), 0)::INT AS jam_count
FROM {sql.SNAPSHOT_LINES}
"""

RAW_SIGHTINGS_SQL = f"""
SELECT file_path, line_number::INT AS line_number, tiempo, pos, {sql.jam_fields(LIFETIME_KEYS)}
FROM {sql.LINE_JAMS}
"""

FILE_NAME_PARTS_SQL = f"""
SELECT file_path, left(name, 5) AS collector, {sql.token("name")} AS token,
       {sql.parse_token_timestamp("token")} AS name_time
FROM (SELECT file_path, string_split(file_path, '/')[-1] AS name FROM archive_files)
"""

FILES_IN_JOINING_ORDER_SQL = """
SELECT string_split(file_path, '/')[-1] AS file_name, file_path,
       row_number() OVER (ORDER BY file_name, file_path) - 1 AS place
FROM archive_files
"""

CAPTURE_TIMES_SQL = f"""
SELECT snapshot_id, tiempo, {sql.readable_time("tiempo")} AS captured_at FROM feed_snapshots
"""
