"""Backfill jam lifetimes from an archive in blocks, then update them from a stream of new files.

Both phases merge partial lifetimes into one table. Each lifetime stores the file position of its
first sighting, which makes the merge order-independent and idempotent. The job can therefore be
interrupted safely at any point.
"""

import logging
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count_if, expr, lit, struct

from jamflow.functions.times import ISO_OPTIONAL_Z_FORMAT, parse_timestamp
from jamflow.operators.columns import lowercase_columns
from jamflow.operators.joins import anti_join
from jamflow.operators.ordering import with_running_total
from jamflow.plans import sql
from jamflow.plans.lifetimes.options import LifetimeOptions
from jamflow.schemas import JAM_TYPES, TIME_KEY
from jamflow.scratch import cached, new_scratch_path
from jamflow.sinks.folders import reserve_output_folder
from jamflow.sinks.versioned import VersionedTable
from jamflow.sources.snapshots import FILE_ORDER, OK
from jamflow.sources.tables import (
    MAX_BATCH_BYTES,
    load_archive,
    repartition_if_needed,
    stream_table,
    with_file_size,
)
from jamflow.streaming.job import StreamJob

log = logging.getLogger(__name__)

BACKFILL_CUTOFF = datetime(2024, 3, 1)
BACKFILL_OPTIONS = LifetimeOptions(
    ("uuid", "tiempo", "street", "heading", "delay"), ISO_OPTIONAL_Z_FORMAT
)

_ARRIVAL_ORDER = ("modified_at", "file_path")


class BackfilledLifetimes(StreamJob):
    """Backfill the files that arrived before ``cutoff`` and stream the rest.

    The ``files`` table tracks every processed file with its ``status`` and ``unreadable_times``.
    An output folder written with different columns or a different time format is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cutoff: datetime,
        options: LifetimeOptions = LifetimeOptions(),
    ):
        super().__init__(spark, folder)
        reserve_output_folder(spark, folder, "backfill", options.identity())
        self.options = options
        self._in_backlog = col("modified_at") < _timestamp_literal(cutoff)
        self.blocks = VersionedTable(spark, f"{folder}/blocks")
        self.lifetimes = VersionedTable(spark, f"{folder}/lifetimes", keys=["uuid"])
        self.files = VersionedTable(spark, f"{folder}/files", keys=_ARRIVAL_ORDER)

    def backfill(self, files: DataFrame, block_bytes: int = MAX_BATCH_BYTES) -> None:
        """Stage partial lifetimes for each block with unprocessed files, then merge all blocks."""
        backlog = files.filter(self._in_backlog)
        for block_filter in self._pending_blocks(backlog, block_bytes):
            with cached(
                self._parse(
                    repartition_if_needed(backlog.filter(block_filter), "file_path")
                )
            ) as parsed:
                self.blocks.append(self._partial_lifetimes(parsed))
                self._record(parsed)
        if self.blocks.exists():
            staged_lifetimes = self.blocks.read()
        else:
            staged_lifetimes = self._partial_lifetimes(self._parse(backlog.limit(0)))
        self._merge_in(staged_lifetimes)
        self.blocks.replace(staged_lifetimes.limit(0))

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(~self._in_backlog)

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._parse(batch)) as parsed:
            self._merge_in(self._partial_lifetimes(parsed))
            self._record(parsed)

    def result(self) -> DataFrame:
        """Return the current lifetimes. JSON keys not yet seen in any jam become null columns."""
        return lowercase_columns(
            self.options.finish(self.lifetimes.read(), require_keys=False)
        )

    def _pending_blocks(self, backlog: DataFrame, block_bytes: int) -> Iterator[Column]:
        """Yield an arrival-order range filter per block, so its scan skips other blocks' files."""
        pending = backlog.select(*_ARRIVAL_ORDER, "size_bytes")
        if self.files.exists():
            pending = anti_join(pending, self.files.read(), _ARRIVAL_ORDER)
        cumulative_sizes = with_running_total(
            pending, _ARRIVAL_ORDER, "size_bytes", "through"
        )
        block_id = expr(f"(through - size_bytes) div {block_bytes}")
        arrival_key = struct(*_ARRIVAL_ORDER)
        for bounds in sorted(
            cumulative_sizes.groupBy(block_id)
            .agg(F.min(arrival_key), F.max(arrival_key))
            .collect()
        ):
            time_bounds = [
                _timestamp_literal(bound["modified_at"]).alias("modified_at")
                for bound in bounds[1:]
            ]
            path_bounds = [
                lit(bound["file_path"]).alias("file_path") for bound in bounds[1:]
            ]
            time_filter = col("modified_at").between(*time_bounds)
            yield time_filter & arrival_key.between(
                *map(struct, time_bounds, path_bounds)
            )

    def _parse(self, files: DataFrame) -> DataFrame:
        return self.options.parse(files).drop("file_text")

    def _partial_lifetimes(self, parsed: DataFrame) -> DataFrame:
        sightings = (
            self.options.sightings(parsed).filter("uuid IS NOT NULL").drop("skipped")
        )
        return self.options.reduce(sightings.withColumn("origin", struct(*FILE_ORDER)))

    def _merge_in(self, partials: DataFrame) -> None:
        if self.lifetimes.exists():
            partials = partials.unionByName(self.lifetimes.read(only=partials))
        with_sort_key = partials.withColumn("_origin", col("origin"))
        self.lifetimes.upsert(
            self.options.merge(with_sort_key, ["tiempo_min", "_origin"])
        )

    def _record(self, parsed: DataFrame) -> None:
        def has_invalid_timestamp(line: Column) -> Column:
            raw_time = line["snapshot"][TIME_KEY]
            return (
                raw_time.isNotNull()
                & parse_timestamp(raw_time, self.options.time_format).isNull()
            )

        invalid_count = coalesce(
            array_size(F.filter("lines", has_invalid_timestamp)), lit(0)
        )
        processed_files = parsed.withColumn("unreadable_times", invalid_count)
        processed_files = processed_files.select(
            *_ARRIVAL_ORDER, "size_bytes", "status", "unreadable_times"
        )
        self.files.upsert(processed_files)
        error_counts = processed_files.agg(
            count_if(col("status") != OK), F.sum("unreadable_times")
        ).first()
        if any(error_counts):
            log.warning("Skipped %d files and met %d unreadable times", *error_counts)


def backfill_then_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive up to ``BACKFILL_CUTOFF``, then stream the rest into the same table."""
    job = BackfilledLifetimes(
        spark, new_scratch_path(spark, "stream"), BACKFILL_CUTOFF, BACKFILL_OPTIONS
    )
    job.backfill(load_archive(spark, data_dir))
    lifetimes = job.catch_up(
        with_file_size(stream_table(spark, data_dir, "archive_files"))
    )
    return lifetimes.withColumn("heading", col("heading").try_cast("long"))


def _timestamp_literal(time: datetime) -> Column:
    return lit(time.isoformat()).cast("timestamp_ntz")


_TIME_WITHOUT_Z = sql.readable_time(r"regexp_replace(text ->> '/tiempo ', 'Z\z', '')")
_TIMESTAMPED_LINES_SQL = (
    f"(SELECT * REPLACE ({_TIME_WITHOUT_Z} AS tiempo) FROM {sql.SNAPSHOT_LINES})"
)

BACKFILLED_LIFETIMES_SQL = f"""
WITH sightings AS (
    SELECT *, {sql.jam_fields(JAM_TYPES)}, (jam -> 'heading')::BIGINT AS heading
    FROM ({sql.unnest_jams(_TIMESTAMPED_LINES_SQL, "text")}))
{sql.lifetimes("sightings", "tiempo, street, heading, delay", ", ".join(FILE_ORDER))}
"""
