"""A flat staging table that repeated runs keep current as snapshot files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, posexplode, struct

from jamflow.functions.names import file_name, in_tree
from jamflow.functions.times import truncate_to_month
from jamflow.operators.columns import lowercase_columns
from jamflow.operators.joins import semi_join, anti_join
from jamflow.operators.nesting import add_snapshot_timestamp
from jamflow.plans import sql
from jamflow.schemas import ATTRIBUTES, LIFETIME_KEYS, build_jam_schema
from jamflow.scratch import materialize, new_scratch_path
from jamflow.sinks.versioned import VersionedTable
from jamflow.sources.snapshots import OK, read_json_documents, make_typed_parser
from jamflow.sources.tables import load_archive, repartition_if_needed

# What identifies a file. In this order it also decides which file of a name is the last.
_ARRIVAL_ORDER = ("modified_at", "file_path")


class StagingArea:
    """The staged ``sightings`` under ``folder``, and the ``ledger`` of the files seen so far."""

    def __init__(self, spark: SparkSession, folder: str):
        self.sightings = VersionedTable(
            spark, f"{folder}/sightings", keys=["file_name"]
        )
        self.ledger = VersionedTable(spark, f"{folder}/ledger")

    def load(self, files: DataFrame) -> None:
        """Stage those files of the month folders that no earlier load has seen.

        Of the snapshots with one name only the last to arrive stays, in whatever order they are
        loaded. The ledger is written last: after a stop, the same files are simply staged again.
        """
        files = files.filter(in_tree("file_path"))
        seen = self.ledger.read() if self.ledger.exists() else None
        if seen is not None:
            files = anti_join(files, seen, _ARRIVAL_ORDER)
            earliest = files.agg(F.min("modified_at").cast("string")).first()[0]
            if earliest is None:
                return
            # A join cannot keep the scan from opening old files, but a bound on their time can.
            files = files.filter(col("modified_at") >= earliest)
        documents = read_json_documents(
            files, make_typed_parser(build_jam_schema(LIFETIME_KEYS))
        )
        name = file_name("file_path").alias("file_name")
        parsed = materialize(
            documents.select(name, *_ARRIVAL_ORDER, "status", "snapshot.jams"), "load"
        )
        staying = _latest_per_file_name(parsed, seen)
        self.sightings.upsert(_flatten(staying), cleared=staying)
        self.ledger.append(parsed.drop("jams"))


def stage_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archive in one load per month of arrival; a file replaces an earlier namesake."""
    files = load_archive(spark, data_dir)
    months = sorted(
        row[0]
        for row in files.select(truncate_to_month("modified_at")).distinct().collect()
    )
    staging = StagingArea(spark, new_scratch_path(spark, "staging"))
    files = repartition_if_needed(files, "file_path")
    arrival = col("modified_at")
    loads = [
        files.filter((arrival >= m) & (arrival < add_months(lit(m), 1))) for m in months
    ]
    for load in loads or [files]:
        staging.load(load)
    return staging.sightings.read()


def _latest_per_file_name(parsed: DataFrame, seen: DataFrame | None) -> DataFrame:
    """The snapshots of a load that no namesake follows, in this load or in an earlier one."""
    rivals = parsed.drop("jams")
    if seen is not None:
        names = parsed.select("file_name").distinct()
        rivals = rivals.unionByName(semi_join(seen, names, ["file_name"]))
    last = F.max(struct(*_ARRIVAL_ORDER)).alias("last")
    winners = (
        rivals.filter(col("status") == OK)
        .groupBy("file_name")
        .agg(last)
        .select("last.*")
    )
    return semi_join(parsed, winners, _ARRIVAL_ORDER)


def _flatten(files: DataFrame) -> DataFrame:
    jams = add_snapshot_timestamp(files).select(
        "*", posexplode("jams").alias("pos", "jam")
    )
    place = ("file_name", "pos", "file_path", "time")
    flat = lowercase_columns(
        jams.filter(col("jam").isNotNull()).select(*place, "jam.*")
    )
    return flat.select(*place, "uuid", *ATTRIBUTES)


STAGE_NEW_FILES_SQL = f"""
WITH staying AS (
    SELECT * FROM {sql.DOCUMENTS}
    QUALIFY row_number() OVER (
        PARTITION BY file_name ORDER BY modified_at DESC, file_path DESC) = 1)
SELECT file_name, pos, file_path, {sql.token("file_name")} AS time, uuid, {sql.ATTRIBUTE_LIST}
FROM (SELECT *, {sql.jam_fields(LIFETIME_KEYS)} FROM ({sql.unnest_jams("staying", "file_text")}))
"""
