"""A versioned Parquet table with atomic commits, which stays readable if a job is interrupted.

Each change is a regular Spark write to a new folder, committed once its ``_SUCCESS`` marker exists.
The folder name encodes its version and parent version, so the table is a chain of commits leading
back from the latest one. Folders are nested by version, 100 per level, so traversing the chain
never lists the rest of the history.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank

from jamflow import filesystem
from jamflow.operators.joins import semi_join, anti_join
from jamflow.sinks.folders import SUCCESS_MARKER_OPTIONS

_VERSION, _CLEARED = "_version", "_cleared"

# Parent version of a commit that contains the full table.
_NO_VERSION = -1


class _Commit(NamedTuple):
    version: int
    builds_on: int
    folder: str


@dataclass
class VersionedTable:
    """A single-writer table stored at ``path``.

    Use :meth:`append` for tables without ``keys`` and :meth:`upsert` for keyed tables. Both take
    an optional ``version``, such as a streaming batch ID, and skip the write if the table has
    already reached that version, which makes batch replays idempotent.

    Once the chain is longer than ``compact_after``, the latest commits are compacted. A commit is
    only merged with later commits whose combined size is at least its own, so a row is rewritten
    about once each time the table doubles. Compaction deletes folders written by this instance
    that were superseded before the previous compaction, so readers must finish before the second
    compaction.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    compact_after: int = 20

    def __post_init__(self) -> None:
        self._own = filesystem.TempDirectoryManager(self.spark)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.version() != _NO_VERSION

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return next((commit.version for commit in self._newest_first()), _NO_VERSION)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``only``."""
        if not (chain := self._chain()):
            raise FileNotFoundError(f"No table has been committed at {self.path}")
        return self._combine(chain, only).filter(~col(_CLEARED)).drop(_CLEARED)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._write(
            rows.withColumn(_CLEARED, lit(False)), self.version() + 1, _NO_VERSION
        )

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows`` to a table without keys."""
        if self.keys:
            raise ValueError("A table with keys changes by upsert")
        self._add(rows.withColumn(_CLEARED, lit(False)), version)

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        cleared: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, dropping all existing rows whose key is in ``rows`` or ``cleared``."""
        if not self.keys:
            raise ValueError("A table without keys grows by append")
        changes = rows.withColumn(_CLEARED, lit(False))
        if cleared is not None:
            tombstones = cleared.select(*self.keys, lit(True).alias(_CLEARED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._add(changes, version)

    def obsolete_folders(self) -> list[str]:
        """List committed folders that are no longer referenced, for a retention job to delete."""
        active_commits = set(self._chain())
        return [
            commit.folder
            for commit in self._listed("[0-9]*/*")
            if commit not in active_commits
        ]

    def _add(self, changes: DataFrame, version: int | None) -> None:
        chain = self._chain()
        current_version = chain[-1].version if chain else _NO_VERSION
        if chain:
            expected_dtypes = (
                self.spark.read.parquet(chain[-1].folder).drop(_VERSION).dtypes
            )
            if changes.dtypes != expected_dtypes:
                raise ValueError(
                    f"{self.path} has the columns {expected_dtypes}, not {changes.dtypes}"
                )
        if version is not None and version <= current_version:
            # Streaming state is only saved when a batch executes, so replayed batches must run too.
            changes.write.format("noop").mode("append").save()
            return
        chain.append(
            self._write(
                changes,
                current_version + 1 if version is None else version,
                current_version,
            )
        )
        if len(chain) > self.compact_after:
            self._compact(chain)

    def _compact(self, chain: list[_Commit]) -> None:
        sizes = [
            filesystem.get_size_in_bytes(self.spark, commit.folder) for commit in chain
        ]
        candidate_indices = [
            i for i in range(len(chain) - 1) if sizes[i] <= sum(sizes[i + 1 :])
        ]
        if candidate_indices:
            commits_to_merge = chain[candidate_indices[0] :]
            rows = self._combine(commits_to_merge)
            parent_version = commits_to_merge[0].builds_on
            if parent_version == _NO_VERSION:
                rows = rows.filter(~col(_CLEARED))
            self._write(
                rows.hint("rebalance"), commits_to_merge[-1].version, parent_version
            )
            self._own.remove_all(
                keep=[commit.folder for commit in (*chain, *self._chain())]
            )

    def _combine(
        self, commits: list[_Commit], only: DataFrame | None = None
    ) -> DataFrame:
        """Merge consecutive commits, retaining tombstones for deleted keys."""
        if not self.keys or len(commits) == 1:
            return self._scan(commits, only).drop(_VERSION)
        latest = changes = self._scan(commits[1:], only)
        if len(commits) > 2:
            version_rank = rank().over(
                Window.partitionBy(*self.keys).orderBy(desc(_VERSION))
            )
            latest = (
                changes.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
            )
        unchanged = anti_join(self._scan(commits[:1], only), changes, self.keys)
        return unchanged.unionByName(latest).drop(_VERSION)

    def _scan(self, commits: list[_Commit], only: DataFrame | None) -> DataFrame:
        rows = self.spark.read.parquet(*(commit.folder for commit in commits))
        return rows if only is None else semi_join(rows, only, self.keys)

    def _write(self, rows: DataFrame, version: int, parent_version: int) -> _Commit:
        folder = self._own.new(
            f"{self.path}/{_version_prefix(version)}/v{version}-from{parent_version + 1}"
        )
        versioned_df = rows.withColumn(_VERSION, lit(version).cast("long"))
        versioned_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(folder)
        return _Commit(version, parent_version, folder)

    def _chain(self) -> list[_Commit]:
        return list(self._newest_first())[::-1]

    def _newest_first(self) -> Iterator[_Commit]:
        prefixes = (
            prefix
            for top_dir in sorted(
                filesystem.matching(self.spark, self.path, "[0-9]*"), reverse=True
            )
            for prefix in sorted(
                filesystem.matching(self.spark, self.path, f"{top_dir}/*")
            )[::-1]
        )
        commits = next(filter(None, map(self._listed, prefixes)), [])
        version = max((commit.version for commit in commits), default=_NO_VERSION)
        while version != _NO_VERSION:
            if _version_prefix(version) != _version_prefix(commits[0].version):
                commits = self._listed(_version_prefix(version))
            # Prefer a compacted commit: it has its last input's version but an earlier parent.
            commit = min(commit for commit in commits if commit.version == version)
            yield commit
            version = commit.builds_on

    def _listed(self, prefix: str) -> list[_Commit]:
        commits = []
        for marker in filesystem.matching(
            self.spark, self.path, f"{prefix}/v*/_SUCCESS"
        ):
            folder = marker.removesuffix("/_SUCCESS")
            version, start_version, _ = (
                folder.rpartition("/v")[2].replace("from", "").split("-")
            )
            commits.append(
                _Commit(int(version), int(start_version) - 1, f"{self.path}/{folder}")
            )
        return commits


def _version_prefix(version: int) -> str:
    return f"{version // 10_000:06d}/{version // 100 % 100:02d}"
