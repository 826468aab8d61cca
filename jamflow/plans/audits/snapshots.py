"""Data quality validation for snapshots and jams."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from jamflow.functions.times import parse_timestamp
from jamflow.functions.values import all_of
from jamflow.operators.nesting import NO_POSITION
from jamflow.plans import sql
from jamflow.schemas import ENVELOPE_KEYS
from jamflow.scratch import new_scratch_path
from jamflow.sinks.folders import write_csv, write_parquet
from jamflow.sources.tables import load_table, create_small_df

log = logging.getLogger(__name__)


def find_violations(snapshots: DataFrame) -> DataFrame:
    """Return one row per violated ``rule`` and position; ``pos`` is -1 for snapshot-level rules.

    Rules are checked within each row, so only the violations are shuffled for deduplication.
    """
    uuids = col("jams.uuid")
    snapshot_rules = {
        "bad_time": parse_timestamp("tiempo").isNull(),
        "no_jams": uuids.isNull(),
        "empty_jams": array_size(uuids) == 0,
        "no_envelope": ~all_of(col(key.lower()).isNotNull() for key in ENVELOPE_KEYS),
    }

    def validate_jam(jam: Column, index: Column) -> Column:
        rules = {
            "no_uuid": jam["uuid"].isNull(),
            "repeated_uuid": jam["uuid"] == get("by_uuid", index - 1)["uuid"],
            "no_line": coalesce(array_size(get("lines", jam["pos"])), lit(0)) == 0,
        }
        return _rule_violations(rules, jam["pos"])

    indexed = transform(
        uuids, lambda uuid, pos: struct(uuid.alias("uuid"), pos.alias("pos"))
    )
    jam_violations = coalesce(flatten(transform("by_uuid", validate_jam)), array())
    violations = concat(
        _rule_violations(snapshot_rules, lit(NO_POSITION)), jam_violations
    )
    return (
        snapshots.withColumns(
            {"by_uuid": sort_array(indexed), "lines": col("jams.line")}
        )
        .select("snapshot_id", inline(violations), "file_name")
        .distinct()
    )


def run_validation(snapshots: DataFrame, output: str) -> DataFrame:
    """Write :func:`find_violations` to ``output/findings`` and counts to ``output/per_rule``."""
    violations = write_parquet(find_violations(snapshots), f"{output}/findings")
    counts = sorted(violations.groupBy("rule").count().collect())
    report = create_small_df(
        snapshots.sparkSession, counts, "rule string, findings long"
    )
    write_csv(report, f"{output}/per_rule")
    for rule, count in counts:
        log.info("%s: %d findings", rule, count)
    return violations


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed's snapshots and jams, and report which rules they violate."""
    snapshots = load_table(spark, data_dir, "feed_snapshots")
    return run_validation(snapshots, new_scratch_path(spark, "findings"))


def _rule_violations(rules: Mapping[str, Column], pos: Column) -> Column:
    violations = [
        when(is_violated, struct(pos.alias("pos"), lit(rule).alias("rule")))
        for rule, is_violated in rules.items()
    ]
    return array_compact(array(violations))


VALIDATE_SNAPSHOTS_SQL = f"""
SELECT snapshot_id, pos, rule, file_name FROM (
    SELECT snapshot_id, -1 AS pos, file_name, unnest([
        CASE WHEN {sql.readable_time("tiempo")} IS NULL THEN 'bad_time' END,
        CASE WHEN jams IS NULL THEN 'no_jams' WHEN len(jams) = 0 THEN 'empty_jams' END,
        CASE WHEN {sql.expand_template("@ IS NULL", ENVELOPE_KEYS, " OR ")} THEN 'no_envelope' END]) AS rule
    FROM {sql.DISTINCT_SNAPSHOTS}
    UNION ALL
    SELECT snapshot_id, pos, file_name, unnest([
        CASE WHEN uuid IS NULL THEN 'no_uuid' WHEN pos > first_pos THEN 'repeated_uuid' END,
        CASE WHEN coalesce(len(line), 0) = 0 THEN 'no_line' END])
    FROM (SELECT *, min(pos) OVER (PARTITION BY snapshot_id, uuid) AS first_pos
          FROM {sql.FEED_JAMS}))
WHERE rule IS NOT NULL
"""
