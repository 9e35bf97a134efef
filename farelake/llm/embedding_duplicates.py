"""Cluster near-duplicate embeddings using a random projection forest.

See Dasgupta and Sinha, "Randomized Partition Trees for Exact Nearest Neighbor Search" (COLT 2013). Each tree splits the
vectors recursively by random hyperplanes, and vectors near a hyperplane spill into both children. Vectors that share a
leaf are compared exactly, and the resulting edges are merged into connected components.

Matching pairs are counted within the task that compares them and are never shuffled. A pair that shares several leaves
is counted only in the first.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sum_segments,
    splitmix64_mix,
)
from farelake.llm.frames import bounded_sample
from farelake.llm.links import find_local_components, with_components
from farelake.llm.shipping import ship_library
from farelake.llm.tiles import (
    TILE_KEYS,
    assign_to_tiles,
    candidate_pair_mask,
    count_shared_items,
    get_tile_blocks,
)
from farelake.operators.joins import broadcast_if_small
from farelake.workspace import materialize_to_parquet

_NUM_DIRECTIONS = 512
_FITTED_LEVELS = 9
_MIN_FIT_POINTS = 8
_NUM_PROBES = 2_000
_HUB_SHARE = 0.01
_OVERSIZED_LEAF_BLOCKS = 2
_ROUTING_BATCH_SIZE = 2_000


@dataclass(frozen=True)
class ForestSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    Hyperplanes are fitted on a sample of up to ``most_sampled`` vectors, but every vector is indexed. Tree depth is
    chosen so that leaves hold about ``leaf_size`` vectors. Trees are added until a ``recall`` fraction of probe pairs,
    whose cosine similarity equals ``threshold``, share a leaf; recall is higher for more similar pairs. ``spill`` is
    the margin on each side of a hyperplane, in standard deviations of a probe pair's projected distance.
    """

    threshold: float = 0.95
    recall: float = 0.998
    least_trees: int = 4
    spill: float = 0.3
    leaf_size: int = 512
    block_rows: int = 1_500
    most_sampled: int = 4_096
    seed: int = 0

    @property
    def hub_cosine(self) -> float:
        """Cosine of half the threshold angle. Vectors this close to one hub all match, by the triangle inequality."""
        return math.cos(math.acos(self.threshold) / 2) + 1e-9


def find_embedding_duplicates(
    df: DataFrame,
    settings: ForestSettings = ForestSettings(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each row's integer ``key``, ``n_links``, ``component_id`` (its component's smallest key) and ``kept``.

    ``n_links`` counts the other rows found with a double-precision cosine similarity at or above the threshold,
    including exact duplicates. Vectors that are null, empty or zero, or contain a null or non-finite element, match
    nothing. Vectors of different dimensions never match. A row with a null key matches nothing, is kept and has a null
    ``component_id``. Rows with the same key share a component, and their match counts are summed.
    """
    vectors_df = df.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    valid_df = vectors_df.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    distinct_df = materialize_to_parquet(
        valid_df.groupBy("vector").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    duplicates_df = distinct_df.filter("copies > 1").selectExpr("vector", "id AS first")
    canonical_ids_df = materialize_to_parquet(
        valid_df.join(duplicates_df, "vector")
        .groupBy("id")
        .agg(F.min("first").alias("first"))
    )

    indexed_df = index_vectors(distinct_df, settings)
    members_df = indexed_df.select(
        "*", F.explode("leaves").alias("bucket"), F.lit(1).alias("load")
    )
    tiles = assign_to_tiles(members_df, settings.block_rows).groupBy(*TILE_KEYS)
    leaf_edges_df = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, settings.threshold),
        "id long, target long, n_links long",
    )
    edges_df = materialize_to_parquet(
        leaf_edges_df.union(_build_guaranteed_edges(indexed_df))
        .groupBy("id", "target")
        .agg(F.sum("n_links").alias("n_links"))
    )

    counts_df = materialize_to_parquet(
        edges_df.groupBy(F.col("id").alias("first")).agg(
            F.sum("n_links").alias("n_links")
        )
    )
    nodes_df = vectors_df.join(canonical_ids_df, "id", "left").select(
        "id", F.coalesce("first", "id").alias("first")
    )
    nodes_df = nodes_df.join(counts_df, "first", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    return with_components(
        nodes_df, edges_df.select("id", "target").union(canonical_ids_df)
    ).withColumnRenamed("id", key)


def index_vectors(distinct_df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Add ``leaves`` (across all trees) and ``clique`` to distinct, valid rows of ``id`` and ``vector``.

    A clique is the set of vectors near one hub, the centroid of a large cluster. Its members are guaranteed to match,
    so they need no pairwise comparison. ``clique`` is null for all other vectors.
    """
    ship_library(distinct_df.sparkSession)
    forest = _fit_forest(distinct_df, settings)
    indexed_df = distinct_df.mapInArrow(
        forest.index, f"{distinct_df.schema.toDDL()}, clique long, leaves array<long>"
    )
    return _with_leaf_hubs(materialize_to_parquet(indexed_df), settings)


def _with_leaf_hubs(indexed_df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Assign hubs to clusters that cause oversized leaves but are too small to detect in the forest's sample.

    Each vector is assigned to its largest leaf, which is the most likely to contain its entire cluster. These hubs have
    negative IDs.
    """
    unassigned_df = indexed_df.filter("clique IS NULL").select(
        "vector", F.explode("leaves").alias("leaf")
    )
    oversized_df = materialize_to_parquet(
        unassigned_df.groupBy("leaf")
        .count()
        .filter(F.col("count") > _OVERSIZED_LEAF_BLOCKS * settings.block_rows)
    )
    if oversized_df.isEmpty():
        return indexed_df
    largest_leaf = F.max(F.struct("count", "leaf")).alias("fullest")
    assignments_df = (
        unassigned_df.join(broadcast_if_small(oversized_df), "leaf")
        .groupBy("vector")
        .agg(largest_leaf)
    )
    assignments_df = materialize_to_parquet(
        assignments_df.select("vector", "fullest.*")
    )

    def find_leaf_hubs(leaf: pa.Table) -> pa.Table:
        vectors = leaf["vector"].combine_chunks()
        sample = _normalize_vectors(vectors, len(vectors[0]))
        centroids = pa.array(
            _find_hubs(sample, sample @ sample.T >= settings.threshold).tolist(),
            pa.list_(pa.float64()),
        )
        return pa.table({"leaf": leaf["leaf"][: len(centroids)], "centre": centroids})

    sample_df = assignments_df.filter(
        F.pmod(F.xxhash64("vector"), "count") < settings.block_rows
    )
    hubs_df = sample_df.groupBy("leaf").applyInArrow(
        find_leaf_hubs, "leaf long, centre array<double>"
    )
    hubs_df = materialize_to_parquet(
        hubs_df.withColumn("hub", -1 - F.monotonically_increasing_id())
    )
    is_near_hub = (
        F.arrow_udf(_cosine_similarities, "double")("vector", "centre")
        >= settings.hub_cosine
    )
    hub_members_df = (
        assignments_df.join(broadcast_if_small(hubs_df), "leaf")
        .filter(is_near_hub)
        .groupBy("vector")
        .agg(F.max("hub").alias("hub"))
    )
    return materialize_to_parquet(
        indexed_df.join(hub_members_df, "vector", "left")
        .withColumn("clique", F.coalesce("clique", "hub"))
        .drop("hub")
    )


def _cosine_similarities(ones: pa.Array, others: pa.Array) -> pa.Array:
    dim = ones.value_lengths().to_numpy().max()
    return pa.array(
        np.einsum(
            "ij,ij->i", _normalize_vectors(ones, dim), _normalize_vectors(others, dim)
        )
    )


def _build_guaranteed_edges(indexed_df: DataFrame) -> DataFrame:
    """Build the edges that need no comparison: between exact duplicates and within a clique."""
    cliques = indexed_df.filter("clique IS NOT NULL").groupBy("clique")
    cliques = materialize_to_parquet(
        cliques.agg(F.min("id").alias("first"), F.sum("copies").alias("rows"))
    )
    clique_edges_df = indexed_df.join(broadcast_if_small(cliques), "clique").select(
        "id", "first", "rows"
    )
    duplicate_edges_df = indexed_df.filter("clique IS NULL AND copies > 1").select(
        "id", "id", "copies"
    )
    return clique_edges_df.union(duplicate_edges_df).selectExpr(
        "id", "first AS target", "rows - 1 AS n_links"
    )


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Scale valid vectors to unit length, then truncate or zero-pad them to ``dim`` dimensions."""
    lengths = vectors.value_lengths().to_numpy()
    offsets = sizes_to_offsets(lengths)
    rows = offsets_to_segment_ids(offsets)
    values = vectors.flatten().to_numpy().astype(np.float64)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme values.
    values = np.ldexp(
        values, -np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1][rows]
    )
    values /= np.sqrt(sum_segments(values * values, offsets, np.float64))[rows]
    columns = concat_ranges(np.zeros(len(lengths), np.int64), lengths)
    unit_vectors = np.zeros((len(lengths), dim))
    unit_vectors[rows[columns < dim], columns[columns < dim]] = values[columns < dim]
    return unit_vectors


@dataclass
class _RandomProjectionForest:
    """Random projection trees in which each node selects its hyperplane normal from ``directions`` by hash.

    A tree stores only the centroids that its top-level hyperplanes pass through. Deeper nodes reuse an ancestor's
    centroid, so they need no extra memory.

    ``hubs`` are the centroids of clusters large enough to detect in the sample.
    """

    directions: np.ndarray
    depth: int
    margin: float
    hubs: np.ndarray
    hub_cosine: float
    centres: list[np.ndarray] = field(default_factory=list)

    def add_tree(self, sample: np.ndarray) -> None:
        self.centres.append(
            np.zeros(
                (2 ** min(self.depth, _FITTED_LEVELS), sample.shape[1]), np.float32
            )
        )
        self.descend(sample, len(self.centres) - 1, fit=True)

    def descend(
        self, unit_vectors: np.ndarray, tree: int, fit: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route vectors down one tree to get (row, leaf) pairs. The root is 1; node n has children 2n and 2n + 1."""
        centroids = self.centres[tree]
        unit_vectors = unit_vectors.astype(np.float32)
        rows = np.arange(len(unit_vectors))
        nodes = np.ones(len(unit_vectors), np.int64)
        for level in range(self.depth):
            if fit and level < _FITTED_LEVELS:
                for node in range(2**level, 2 ** (level + 1)):
                    members = unit_vectors[rows[nodes == node]]
                    centroids[node] = (
                        members.mean(0)
                        if len(members) >= _MIN_FIT_POINTS
                        else centroids[node // 2]
                    )
            directions = self.directions[
                splitmix64_mix(nodes + (tree << 48)) % np.uint64(_NUM_DIRECTIONS)
            ]
            offsets = (
                unit_vectors[rows]
                - centroids[nodes >> max(level + 1 - _FITTED_LEVELS, 0)]
            )
            projections = np.einsum("ij,ij->i", offsets, directions)
            below = projections <= self.margin
            above = projections >= -self.margin
            rows = np.concatenate([rows[below], rows[above]])
            nodes = np.concatenate([2 * nodes[below], 2 * nodes[above] + 1])
        return rows, nodes

    def index(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append each vector's hub, if any, and its leaves in all trees. Each dimensionality has separate leaves."""
        dim = self.directions.shape[1]
        for input_batch in batches:
            for batch in pa.Table.from_batches([input_batch]).to_batches(
                _ROUTING_BATCH_SIZE
            ):
                unit_vectors, lengths = (
                    _normalize_vectors(batch["vector"], dim),
                    batch["vector"].value_lengths().to_numpy(),
                )
                is_near_hub = (unit_vectors @ self.hubs.T >= self.hub_cosine) & (
                    lengths == dim
                )[:, None]
                hub_ids = pa.array(
                    (is_near_hub * np.arange(len(self.hubs))).max(1, initial=0),
                    mask=~is_near_hub.any(1),
                )
                assignments = [
                    self.descend(unit_vectors, tree)
                    for tree in range(len(self.centres))
                ]
                rows = np.concatenate([tree_rows for tree_rows, _ in assignments])
                nodes = np.concatenate(
                    [
                        tree_nodes + (tree << 48)
                        for tree, (_, tree_nodes) in enumerate(assignments)
                    ]
                )
                leaves = (splitmix64_mix(nodes) + lengths[rows].astype(np.uint64)).view(
                    np.int64
                )[np.argsort(rows)]
                leaf_lists = pa.ListArray.from_arrays(
                    sizes_to_offsets(np.bincount(rows)).astype(np.int32), leaves
                )
                yield batch.append_column("clique", hub_ids).append_column(
                    "leaves", leaf_lists
                )


def _fit_forest(
    distinct_df: DataFrame, settings: ForestSettings
) -> _RandomProjectionForest:
    raw_sample = (
        bounded_sample(distinct_df, settings.most_sampled, "id")
        .toArrow()["vector"]
        .combine_chunks()
    )
    lengths = raw_sample.value_lengths().to_numpy()
    dim = int(np.bincount(lengths).argmax()) if len(lengths) else 1
    sample = (
        _normalize_vectors(raw_sample.filter(lengths == dim), dim)
        if len(lengths)
        else np.ones((1, 1))
    )
    adjacency = (
        sample.astype(np.float32) @ sample.astype(np.float32).T >= settings.threshold
    )

    rng = np.random.default_rng(settings.seed)
    forest = _RandomProjectionForest(
        directions=rng.normal(size=(_NUM_DIRECTIONS, dim)).astype(np.float32),
        depth=max(
            1, math.ceil(math.log2(max(distinct_df.count(), 1) / settings.leaf_size))
        ),
        margin=settings.spill * math.sqrt(2 - 2 * settings.threshold) + 1e-5,
        hubs=_find_hubs(sample, adjacency),
        hub_cosine=settings.hub_cosine,
    )
    # Drop near duplicates. Otherwise a dense cluster would pull the hyperplanes towards it and spill at every level.
    deduplicated = sample[~np.tril(adjacency, -1).any(1)]
    probes, neighbours = _generate_probe_pairs(sample, settings.threshold, rng)
    shares_leaf = np.zeros(_NUM_PROBES, bool)
    while (
        tree := len(forest.centres)
    ) < settings.least_trees or shares_leaf.mean() < settings.recall:
        forest.add_tree(deduplicated)
        (rows, nodes), (neighbour_rows, neighbour_nodes) = forest.descend(
            probes, tree
        ), forest.descend(neighbours, tree)
        shares_leaf[
            np.intersect1d(
                nodes * _NUM_PROBES + rows,
                neighbour_nodes * _NUM_PROBES + neighbour_rows,
            )
            % _NUM_PROBES
        ] = True
    return forest


def _find_hubs(sample: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    hubs = np.zeros((0, sample.shape[1]))
    unassigned = np.ones(len(sample), bool)
    degrees = adjacency.sum(1)
    while degrees.max() >= max(_HUB_SHARE * len(sample), _MIN_FIT_POINTS):
        in_cluster = adjacency[degrees.argmax()] & unassigned
        vector_sum = sample[in_cluster].sum(0)
        hubs = np.vstack([hubs, vector_sum / np.linalg.norm(vector_sum)])
        unassigned = unassigned & ~in_cluster
        degrees = degrees - adjacency[:, in_cluster].sum(1)
    return hubs


def _generate_probe_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample probe vectors and pair each with a randomly rotated copy whose cosine similarity to it is ``cosine``."""
    probes = rng.choice(sample, _NUM_PROBES)
    orthogonal = rng.normal(size=probes.shape)
    orthogonal -= probes * (orthogonal * probes).sum(1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    neighbours = cosine * probes + math.sqrt(1 - cosine**2) * orthogonal
    return probes, neighbours / np.linalg.norm(neighbours, axis=1, keepdims=True)


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the match count and local component root (``target``) of each row with matches counted in this tile."""
    vectors = tile["vector"].combine_chunks()
    leaves = tile["leaves"].combine_chunks()
    unit_vectors = _normalize_vectors(vectors, len(vectors[0]))
    left, right = get_tile_blocks(tile)
    is_match = (
        unit_vectors[left] @ unit_vectors[right].T >= threshold
    ) & candidate_pair_mask(tile, left, right)
    left = left[is_match.any(1)]
    right = right[is_match.any(0)]
    is_match = is_match[np.ix_(is_match.any(1), is_match.any(0))]

    rows = offsets_to_segment_ids(sizes_to_offsets(leaves.value_lengths().to_numpy()))
    leaf_ids = leaves.flatten().to_numpy()
    is_earlier = leaf_ids < tile["bucket"][0].as_py()
    left_rows, right_rows = np.nonzero(
        is_match
        & (count_shared_items(rows[is_earlier], leaf_ids[is_earlier], left, right) == 0)
    )
    left_rows = left[left_rows]
    right_rows = right[right_rows]

    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    counts = np.bincount(left_rows, copies[right_rows], len(tile)) + np.bincount(
        right_rows, copies[left_rows], len(tile)
    )
    targets = ids[find_local_components(len(tile), left_rows, right_rows)]
    return pa.table(
        {"id": ids, "target": targets, "n_links": counts.astype(np.int64)}
    ).filter(counts > 0)
