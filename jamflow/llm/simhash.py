"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Each fingerprint is split into segments and embedded as a point whose coordinates are the segments'
popcounts. Flipping a bit changes one coordinate by one, so the Manhattan distance between two
points is a lower bound on their Hamming distance. Matching fingerprints is therefore a range join
between points, followed by an exact comparison.

The join uses grid-based bucketing. Points within distance ``d`` differ in at most ``d``
coordinates. The coordinates are divided into bands, with one grid for each choice of ``d`` bands to
ignore. Grid cells (buckets) have unit width in all other coordinates, so points within range share
a bucket in at least one grid, and neighbouring buckets never need to be probed.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from jamflow.llm.corpus import (
    document_key,
    select_keyed_texts,
    load_documents,
    unique_column_name,
)
from jamflow.llm.tasks import compute_columns
from jamflow.operators.graphs import connected_components, local_component_labels
from jamflow.operators.joins import MAX_HOT_KEYS, key_counts, salted_lookup
from jamflow.scratch import materialize

# Skewed buckets are split into slices of about this size; each pair of slices is a unit of work.
POINTS_PER_SLICE = 1_000

_EXPECTED_RANDOM_NEIGHBOURS = 200


@dataclass(frozen=True)
class RangeJoin:
    """A join that matches fingerprints within a Hamming distance of ``max_distance``.

    ``segment_bits`` and ``bands`` never change the result. More bands give more grids with smaller
    buckets. The defaults suit a billion distinct fingerprints; bands are added for larger inputs.
    """

    max_distance: int = 3
    segment_bits: int = 2
    bands: int = 6

    def __post_init__(self) -> None:
        if (
            64 % self.segment_bits
            or not self.max_distance < self.bands <= 64 // self.segment_bits
        ):
            raise ValueError(
                "Segments must tile 64 bits, and max_distance < bands <= segments"
            )

    def sized_for(self, n_points: int) -> "RangeJoin":
        """Return a copy with enough bands to limit random bucket collisions among ``n_points``."""
        collision_prob = (
            comb(2 * self.segment_bits, self.segment_bits) / 4**self.segment_bits
        )
        n_bands = self.bands
        n_segments = len(self.segments())
        while n_bands < n_segments:
            n_key_segments = n_segments * (1 - self.max_distance / n_bands)
            if n_points * collision_prob**n_key_segments <= _EXPECTED_RANDOM_NEIGHBOURS:
                break
            n_bands += 1
        return replace(self, bands=n_bands)

    def segments(self) -> list[int]:
        """Return the bit mask of each segment."""
        return [
            (1 << self.segment_bits) - 1 << shift
            for shift in range(0, 64, self.segment_bits)
        ]

    def embed(self, fingerprint: Column) -> Column:
        """Return the point packed into a long, with each segment replaced by its popcount."""
        counts = (
            bit_count(fingerprint.bitwiseAND(_to_signed_int64(mask)))
            for mask in self.segments()
        )
        shifted = (
            shiftleft(n.cast("long"), i * self.segment_bits)
            for i, n in enumerate(counts)
        )
        return reduce(lambda acc, coordinate: acc.bitwiseOR(coordinate), shifted)

    def cells(self, point: Column) -> Column:
        """Return an array of the point's bucket keys, one per grid."""
        band_masks = [
            sum(self.segments()[band :: self.bands]) for band in range(self.bands)
        ]
        grid_masks = map(sum, combinations(band_masks, self.bands - self.max_distance))
        mask_cols = [
            lit(_to_signed_int64(grid_mask)).cast("long") for grid_mask in grid_masks
        ]
        return array(*(xxhash64(mask, point.bitwiseAND(mask)) for mask in mask_cols))

    def coordinates(self, points: np.ndarray) -> np.ndarray:
        """Unpack each point into a row of segment popcounts."""
        shifts = np.arange(0, 64, self.segment_bits, dtype=np.uint64)
        counts = points.view(np.uint64)[:, None] >> shifts & np.uint64(
            self.segments()[0]
        )
        return counts.astype(np.int8)


def compute_fingerprint(text: bytes, shingle_size: int = 3) -> int:
    """Return the SimHash of a text's word shingles, including repeats, as a signed 64-bit integer.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``shingle_size`` words forms one shingle. A bit is set if it is set in more than half of
    the shingles' XXH64 hashes, so a tie gives 0 and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(42)), dtype=">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def link_fingerprints(
    fingerprints: DataFrame, join: RangeJoin = RangeJoin()
) -> DataFrame:
    """Return edges ``(a, b)`` that connect each ``fingerprint`` to all those within range.

    Fingerprints are deduplicated first. Each task returns a spanning forest of its matching pairs,
    which preserves connectivity without the edge count growing quadratically with group size.
    """
    points = fingerprints.select("fingerprint").distinct()
    points = materialize(
        points.withColumn("point", join.embed(col("fingerprint"))), "points"
    )
    join = join.sized_for(points.count())
    bucketed_df = points.withColumn("cell", explode(join.cells(col("point"))))
    partitioned_df = _split_skewed_buckets(bucketed_df).repartition("cell")
    sorted_df = partitioned_df.sortWithinPartitions("cell", "fingerprint")
    return sorted_df.mapInArrow(
        partial(_link_within_buckets, join=join), "a long, b long"
    ).distinct()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 3,
    join: RangeJoin = RangeJoin(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, hex ``fingerprint`` and ``component_id`` (its group's minimum id).

    Grouping is transitive. Texts without words are grouped like any others.
    ``component_id`` is null only if every id in the group is null.
    """
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return _assign_group_representatives(
        select_keyed_texts(docs, id_col, text_col), shingle_size, join
    ).select(
        col("doc.id").alias(id_col),
        fingerprint_hex.alias("fingerprint"),
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    join: RangeJoin = RangeJoin(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id per near-duplicate group, dropping exact duplicates too."""
    key_col = unique_column_name(docs, "doc")
    grouped_df = _assign_group_representatives(
        select_keyed_texts(docs, id_col, text_col), shingle_size, join
    )
    duplicate_keys = (
        grouped_df.filter("doc <> leader").select(col("doc").alias(key_col)).distinct()
    )
    distinct_df = docs.withColumn(
        key_col, document_key(id_col, text_col)
    ).dropDuplicates([key_col])
    return distinct_df.join(duplicate_keys, key_col, "left_anti").drop(key_col)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(load_documents(spark, data_dir))


def _assign_group_representatives(
    texts: DataFrame, shingle_size: int, join: RangeJoin
) -> DataFrame:
    """Return each ``doc`` with its ``fingerprint`` and its group's minimum-id doc, ``leader``."""
    fingerprints = compute_columns(
        texts,
        [col("text").cast("binary")],
        lambda batch: [[compute_fingerprint(text, shingle_size) for text in batch]],
        "fingerprint long",
    )
    fingerprints = materialize(fingerprints.drop("text"), "fingerprints")
    edges = link_fingerprints(fingerprints, join).withColumn("near", col("a"))
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    first_doc = F.min(struct(col("doc.id").isNull(), "doc")).alias("first")
    hash_groups = fingerprints.groupBy("fingerprint").agg(
        first_doc, count("*").alias("n")
    )
    hash_groups = hash_groups.join(components, "fingerprint", "left")
    hash_groups = hash_groups.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    hash_groups = materialize(hash_groups, "classes")
    representatives = hash_groups.groupBy("component").agg(
        F.min("first")["doc"].alias("leader")
    )
    lookup_df = salted_lookup(hash_groups, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    return salted_lookup(fingerprints, lookup_df, ["fingerprint"], counts=hash_groups)


def _split_skewed_buckets(bucketed_df: DataFrame) -> DataFrame:
    """Salt skewed buckets into slices, with one bucket per slice pair so no comparison is lost.

    The table of skewed buckets is broadcast if it has at most ``MAX_HOT_KEYS`` rows.
    """
    skewed_counts = key_counts(bucketed_df, ["cell"]).filter(
        col("n") > 2 * POINTS_PER_SLICE
    )
    n_slices = ceil(col("n") / POINTS_PER_SLICE).alias("slices")
    skewed_buckets = materialize(
        skewed_counts.select("cell", n_slices), "crowded-cells"
    )
    if skewed_buckets.count() <= MAX_HOT_KEYS:
        skewed_buckets = broadcast(skewed_buckets)
    salted_df = bucketed_df.join(skewed_buckets, "cell", "left").fillna({"slices": 1})
    salted_df = salted_df.withColumn("own", pmod(xxhash64("fingerprint"), "slices"))
    paired_df = salted_df.withColumn(
        "other", explode(sequence(lit(0), col("slices") - 1))
    )
    pair_key = xxhash64("cell", least("own", "other"), greatest("own", "other"))
    paired_df = paired_df.filter("own <> other OR slices = 1")
    return paired_df.select(pair_key.alias("cell"), "fingerprint", "point")


def _link_within_buckets(
    batches: Iterator[pa.RecordBatch], join: RangeJoin
) -> Iterator[pa.RecordBatch]:
    """Yield edges from bucket-sorted batches, carrying over the last bucket as it may continue."""
    rows = np.empty((3, 0), dtype=np.int64)
    for batch in batches:
        rows = np.hstack([rows, [column.to_numpy() for column in batch.columns]])
        yield _build_spanning_forest(*rows, join)
        rows = rows[:, rows[0] == rows[0, -1]]


def _build_spanning_forest(
    buckets: np.ndarray, fingerprints: np.ndarray, points: np.ndarray, join: RangeJoin
) -> pa.RecordBatch:
    """Build a spanning forest of matches, comparing each bucket's points at increasing offsets."""
    coordinates = join.coordinates(points)
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    edges = [np.empty((2, 0), dtype=np.int64)]
    left = np.flatnonzero(buckets[:-1] == buckets[1:])
    offset = 1
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    while len(left):
        manhattan = np.abs(coordinates[left] - coordinates[left + offset]).sum(axis=1)
        candidates = left[manhattan <= join.max_distance]
        diff_bits = (fingerprints[candidates] ^ fingerprints[candidates + offset]).view(
            np.uint64
        )
        candidates = candidates[np.bitwise_count(diff_bits) <= join.max_distance]
        edges.append(
            np.stack([node_indices[candidates], node_indices[candidates + offset]])
        )
        offset += 1
        left = left[left + offset < bucket_ends[left]]
    roots = nodes[local_component_labels(*np.hstack(edges), len(nodes))]
    return pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> 63 << 64)
