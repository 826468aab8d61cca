"""Find connected components and tree roots in a few iterations, for paths of any length.

Edges carry ``near``, a sortable locality key (such as location and time) that tends to be similar
for adjacent edges. Range-partitioning on it lets each task resolve most edges locally, so only
edges that cross a partition boundary need further iterations. Without locality, the number of
iterations is logarithmic in the longest path. Each iteration is materialized to the shared scratch
directory, so query plans stay short and a lost executor costs at most part of one iteration.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, collect_set
from pyspark.sql.types import StructType

from jamflow.operators.joins import key_counts, salted_lookup, semi_join
from jamflow.scratch import materialize
from jamflow.shipping import register_module_by_value

register_module_by_value(__name__)

# Target number of edges per task. Later iterations have fewer edges and so need few tasks.
LINKS_PER_TASK = 250_000

# Arrow batches a task holds in memory at once: a million edges at Spark's default batch size.
_BATCHES_PER_BLOCK = 100

# Each iteration doubles the distance covered, so only a cycle can exceed this limit.
_MAX_PASSES = 48


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``, ``b`` with its ``component``, a representative node.

    Each block of edges is contracted to star graphs. A node that appears in several blocks connects
    their stars, and those connections become the edges of the next iteration.
    """
    edges = materialize(edges.select("a", "b", "near"), "edges")
    star_schema = edges.toDF("node", "centre", "near").schema
    min_near = F.min("near").alias("near")
    label_history = []
    while (edge_count := edges.count()) or not label_history:
        collapse = partial(_collapse_to_stars, seed=len(label_history))
        stars = _map_blocks(
            edges, collapse, star_schema, math.ceil(edge_count / LINKS_PER_TASK)
        )
        # A node has at most one centre per block, which bounds the size of the collected set.
        centres = array_sort(collect_set("centre")).alias("centres")
        nodes = materialize(stars.groupBy("node").agg(centres, min_near), "stars")
        label_history.append(nodes.selectExpr("node", "centres[0] AS component"))
        inter_star_edges = nodes.selectExpr(
            "centres[0] AS a", "explode(centres) AS b", "near"
        )
        edges = inter_star_edges.filter("a <> b")
        if not edges.isEmpty():
            edges = materialize(edges.groupBy("a", "b").agg(min_near), "edges")
    return reduce(_relabel_components, reversed(label_history))


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers to find the ``root`` and ``depth`` of each ``node``.

    ``edges`` has one row for each node that has a parent. Paths are first compressed within each
    block. Only the ancestors where those paths end are resolved further, once for all their
    descendants.
    """
    edges = edges.select("node", "parent", "near")
    schema = edges.selectExpr("node", "parent", "parent AS root", "1L AS depth").schema
    pointers = materialize(
        _map_blocks(edges, _compress_local_paths, schema), "pointers"
    )
    root_counts = key_counts(pointers, ["root"])
    boundary_pointers = semi_join(
        pointers, root_counts.selectExpr("root AS node"), ["node"]
    )
    boundary_pointers = materialize(boundary_pointers, "relays")
    if boundary_pointers.isEmpty():
        return pointers
    next_hops = _next_hop_lookup(_run_pointer_jumping(boundary_pointers))
    return _advance_pointers(
        salted_lookup(pointers, next_hops, ["root"], counts=root_counts)
    ).drop("moved")


def local_component_labels(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Label each node ID below ``size`` with the smallest ID in its task-local component."""
    labels = np.arange(size)
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
    return labels


def _run_pointer_jumping(pointers: DataFrame) -> DataFrame:
    """Repeatedly replace each node's pointer with its ancestor's pointer until none changes.

    Pointers converge on a few ancestors, so every iteration salts those that have become hot keys.
    """
    for _ in range(_MAX_PASSES):
        advanced = _advance_pointers(
            salted_lookup(pointers, _next_hop_lookup(pointers), ["root"])
        )
        pointers = materialize(advanced, "relays")
        if pointers.filter("moved").isEmpty():
            return pointers
    raise ValueError("The parent links form a cycle")


def _next_hop_lookup(pointers: DataFrame) -> DataFrame:
    return pointers.selectExpr("node AS root", "struct(root, depth) AS onward")


def _advance_pointers(joined: DataFrame) -> DataFrame:
    return joined.selectExpr(
        "node",
        "parent",
        "coalesce(onward.root, root) AS root",
        "depth + coalesce(onward.depth, 0) AS depth",
        "onward IS NOT NULL AS moved",
    )


def _relabel_components(later: DataFrame, earlier: DataFrame) -> DataFrame:
    label_mapping = later.selectExpr("node AS component", "component AS merged")
    joined = salted_lookup(earlier, label_mapping, ["component"])
    return joined.selectExpr("node", "coalesce(merged, component) AS component")


def _map_blocks(
    links: DataFrame,
    block_fn: Callable[[pa.Table], pa.Table],
    schema: StructType,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``block_fn`` to blocks of nearby edges. Blocks are deterministic across task retries."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in batched(batches, _BATCHES_PER_BLOCK):
            yield from block_fn(pa.Table.from_batches(block)).to_batches(65_536)

    sort_keys = ["near", *links.drop("near").columns]
    if num_partitions is None:
        links = links.repartitionByRange(*sort_keys)
    else:
        links = (
            links.repartitionByRange(num_partitions, *sort_keys)
            if num_partitions > 1
            else links.coalesce(1)
        )
    return links.sortWithinPartitions(*sort_keys).mapInArrow(process_partition, schema)


def _collapse_to_stars(edges: pa.Table, seed: int) -> pa.Table:
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    # Pick centres at random so that no edge layout can stall convergence.
    permutation = np.random.default_rng(seed).permutation(len(endpoints.dictionary))
    nodes = endpoints.dictionary.take(np.argsort(permutation))
    a, b = np.split(permutation[endpoints.indices.to_numpy()], 2)
    incident_edge = np.empty(len(nodes), dtype=np.int64)
    incident_edge[a] = incident_edge[b] = np.arange(len(edges))
    centres = nodes.take(local_component_labels(a, b, len(nodes)))
    return pa.table(
        {"node": nodes, "centre": centres, "near": edges["near"].take(incident_edge)}
    )


def _compress_local_paths(links: pa.Table) -> pa.Table:
    """Point each node at its first ancestor that has no row in this block."""
    parent_row = pc.index_in(links["parent"], links["node"]).fill_null(-1).to_numpy()
    ancestor_row = np.where(parent_row < 0, np.arange(len(links)), parent_row)
    hops = (parent_row >= 0).astype(np.int64)
    for _ in range(len(links).bit_length()):
        hops = hops + hops[ancestor_row]
        ancestor_row = ancestor_row[ancestor_row]
    pointers = links.select(["node", "parent"]).append_column(
        "root", links["parent"].take(ancestor_row)
    )
    return pointers.append_column("depth", pa.array(hops + 1))
