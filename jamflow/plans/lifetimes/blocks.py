"""Build lifetimes in two stages: append one block per load date, then merge the blocks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from jamflow.functions.times import truncate_to_day, parse_timestamp
from jamflow.operators import lifetimes
from jamflow.operators.nesting import (
    flatten_records,
    keep_nested_fields,
    line_endpoints,
)
from jamflow.plans import sql
from jamflow.plans.lifetimes.options import LifetimeOptions
from jamflow.schemas import LIFETIME_COLUMNS, LIFETIME_HEADER, SIGHTING_ID
from jamflow.scratch import new_scratch_path
from jamflow.sinks.folders import write_csv
from jamflow.sinks.versioned import VersionedTable
from jamflow.sources.tables import load_table, create_small_df


def snapshot_lifetimes(
    snapshots: DataFrame, *within: str, options: LifetimeOptions = LifetimeOptions()
) -> DataFrame:
    """Aggregate parsed snapshots into lifetimes, grouped by the ``within`` columns and ``uuid``."""
    fields = [key.lower() for key in options.fields().names]
    if missing_fields := set(fields) - set(
        snapshots.schema["jams"].dataType.elementType.names
    ):
        raise ValueError(f"No jam has a key named {', '.join(sorted(missing_fields))}")
    timestamp = parse_timestamp("tiempo", options.time_format, options.strict).alias(
        "tiempo"
    )
    pruned = keep_nested_fields(snapshots, [*fields, "line"])
    timestamped = pruned.select(*within, "snapshot_id", timestamp, "jams")
    valid_sightings = line_endpoints(flatten_records(timestamped)).filter(
        col("uuid").isNotNull()
    )
    aggregated = lifetimes.reduce_lifetimes(
        valid_sightings, SIGHTING_ID, keys=[*within, "uuid"]
    )
    columns = [name.lower() for name in options.header()]
    return aggregated.withColumn("tiempo", col("tiempo_min")).select(*within, *columns)


def write_lifetimes_csv(df: DataFrame, output: str) -> None:
    """Write the 18 lifetime columns as CSV, using the feed's original key names in the header."""
    write_csv(df.select(*LIFETIME_COLUMNS).toDF(*LIFETIME_HEADER), output)


def append_blocks(
    snapshots: DataFrame,
    table: VersionedTable,
    resume: bool = False,
    blocks_per_commit: int = 31,
    options: LifetimeOptions = LifetimeOptions(),
) -> None:
    """Append one block of lifetimes per ``loaded_at`` date, identified by ``block_day``.

    A fresh run truncates the table first; ``resume`` appends only the missing days. Blocks are
    committed atomically, ``blocks_per_commit`` at a time, and are immutable, so ``resume`` raises
    ValueError if a committed day was built from different snapshots or ``options``.
    """
    snapshots = snapshots.withColumn("block_day", truncate_to_day("loaded_at"))
    blocks = snapshot_lifetimes(snapshots, "block_day", options=options)
    checksum_table = VersionedTable(table.spark, f"{table.path}/_sources")
    incoming, committed = _checksums(snapshots, options), {}
    if resume and table.exists():
        stored_checksums = (
            dict(checksum_table.read().collect()) if checksum_table.exists() else {}
        )
        committed = {
            day: stored_checksums.get(day) for day in _collect_block_days(table.read())
        }
    else:
        table.replace(blocks.limit(0))
    if changed_days := sorted(
        day for day in incoming.keys() & committed if incoming[day] != committed[day]
    ):
        raise ValueError(
            f"The block of {changed_days[0]} was made from other snapshots or options"
        )
    checksum_rows = (committed | incoming).items()
    checksum_table.replace(
        create_small_df(table.spark, checksum_rows, "block_day date, checksum long")
    )
    pending_days = sorted(incoming.keys() - committed)
    for offset in range(0, len(pending_days), blocks_per_commit):
        batch_days = pending_days[offset : offset + blocks_per_commit]
        # Unlike isin, the range predicate is pushed down to the scan as a filter on loaded_at.
        in_range = col("block_day").between(batch_days[0], batch_days[-1])
        table.append(blocks.filter(in_range & col("block_day").isin(batch_days)))


def append_block_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate snapshots into lifetimes by load date and append them to a single table."""
    table = VersionedTable(spark, new_scratch_path(spark, "blocks"))
    append_blocks(load_table(spark, data_dir, "feed_snapshots"), table)
    return table.read()


def merge_in_place(
    table: VersionedTable, csv_output: str, block_column: str = "block_id"
) -> DataFrame:
    """Overwrite a table of blocks with one merged row per jam and export it as CSV.

    Each jam keeps the attributes from its lowest ``block_column`` value. The blocks stay readable
    until the merged table is committed. An already merged table is only exported.
    """
    current = table.read()
    if block_column in current.columns:
        table.replace(
            lifetimes.merge_lifetimes(current, [block_column]).select(*LIFETIME_COLUMNS)
        )
        current = table.read()
    elif tuple(current.columns) != LIFETIME_COLUMNS:
        raise ValueError(f"{table.path} has no column named {block_column}")
    write_lifetimes_csv(current, csv_output)
    return current


def merge_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a working copy of the appended blocks into the final table with one row per jam."""
    scratch_dir = new_scratch_path(spark, "merge")
    working_copy = VersionedTable(spark, f"{scratch_dir}/table")
    working_copy.replace(load_table(spark, data_dir, "block_lifetimes"))
    return merge_in_place(working_copy, f"{scratch_dir}/csv")


def _checksums(snapshots: DataFrame, options: LifetimeOptions) -> dict[date, int]:
    snapshot_ids = snapshots.select("block_day", "snapshot_id").distinct()
    checksum = bit_xor(xxhash64("snapshot_id", lit(repr(options.identity()))))
    return dict(snapshot_ids.groupBy("block_day").agg(checksum).collect())


def _collect_block_days(blocks: DataFrame) -> set[date]:
    return {row[0] for row in blocks.select("block_day").distinct().collect()}


APPEND_BLOCK_LIFETIMES_SQL = f"""
WITH sightings AS (SELECT *, loaded_at::DATE AS block_day FROM {sql.FEED_JAMS})
SELECT block_day, {", ".join(LIFETIME_COLUMNS)}
FROM ({sql.lifetimes("sightings", sql.ATTRIBUTE_LIST, "snapshot_id, pos", "block_day, uuid")})
"""

MERGE_LIFETIMES_SQL = f"""
SELECT {", ".join(LIFETIME_COLUMNS)} FROM (
    SELECT * REPLACE (min(tiempo_min) OVER jam AS tiempo_min,
                      max(tiempo_max) OVER jam AS tiempo_max)
    FROM block_lifetimes WHERE uuid IS NOT NULL
    WINDOW jam AS (PARTITION BY uuid)
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY block_id) = 1)
"""
