"""Near-duplicate document detection with MinHash and an LSH forest.

See Bawa et al., "LSH Forest: Self-Tuning Indexes for Similarity Search" (WWW 2005). Each tree sorts the corpus by a
different slice of the MinHash signatures, so similar documents end up adjacent with a long common prefix.

1. Link exact duplicates directly and index one representative of each text in the forest.
2. Split each region (rows sharing a minimum-depth prefix) down to leaf size. Neighbours in a leaf are candidate pairs.
3. Verify candidate pairs against their full shingle sets.
4. Splitting a dense region separates some true pairs, so also compare its documents with its most central document.
   Those still in different components afterwards are compared exhaustively, in tiles.

The result is the connected components of all similar pairs that share a region in any tree, however dense it is.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm import arrays
from farelake.llm.frames import text_or_empty, with_arrow_columns
from farelake.llm.links import (
    EDGE_SCHEMA,
    find_components,
    find_local_components,
    with_components,
)
from farelake.llm.tiles import (
    TILE_KEYS,
    assign_to_tiles,
    candidate_pair_mask,
    count_shared_items,
    get_tile_blocks,
)
from farelake.operators.joins import broadcast_if_small
from farelake.workspace import materialize_to_parquet

_MIN_ROW_LOAD = 512


@dataclass(frozen=True)
class LshForestSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.
    A pair of similarity ``s`` is missed with probability ``(1 - s ** least_depth) ** trees``. With the defaults that is
    less than one in 12,000 at 0.8, and one in five million at 0.85.
    """

    shingle_words: int = 5
    percent: int = 80
    trees: int = 40
    least_depth: int = 7
    most_depth: int = 15
    leaf_size: int = 4
    block_bytes: int = 1 << 20
    seed: int = 0


def find_near_duplicates(
    documents: DataFrame,
    settings: LshForestSettings = LshForestSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer ``key``, ``n_shingles``, ``component_id`` (the smallest connected key) and ``kept``.

    Text is split on ASCII whitespace, with A to Z lower-cased. A text shorter than a shingle yields a single shingle.
    Null texts and texts without words match nothing. Rows with a null key also match nothing and are kept with a null
    component. Rows that share a key are treated as one document, which can match through any of their texts.
    """
    texts = documents.select(
        F.col(key).cast("long").alias("id"), text_or_empty(text).alias("text")
    )
    output_schema = "n_shingles long, digest binary, signature binary"
    sketches = materialize_to_parquet(
        with_arrow_columns(
            texts,
            lambda batch: _compute_minhash(batch, settings),
            [F.col("text")],
            output_schema,
        ).drop("text")
    )

    valid_sketches = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
    representatives = valid_sketches.groupBy("digest", "signature").agg(
        F.min("id").alias("first"), F.count("*").alias("rows")
    )
    representatives = materialize_to_parquet(representatives)
    exact_edges = valid_sketches.join(
        representatives.filter("rows > 1"), "digest"
    ).select("id", "first")
    similarity_edges = _find_similarity_edges(
        representatives.selectExpr("first AS id", "signature"), texts, settings
    )
    return with_components(
        sketches.select("id", "n_shingles"), exact_edges.union(similarity_edges)
    ).withColumnRenamed("id", key)


def drop_near_duplicates(
    documents: DataFrame,
    settings: LshForestSettings = LshForestSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the rows with the smallest key in each :func:`find_near_duplicates` component, unchanged."""
    duplicate_keys = materialize_to_parquet(
        find_near_duplicates(documents, settings, key=key, text=text)
        .filter("NOT kept")
        .select(key)
    )
    return documents.join(
        broadcast_if_small(duplicate_keys),
        documents[key] == duplicate_keys[key],
        "left_anti",
    )


def _find_similarity_edges(
    signatures: DataFrame, texts: DataFrame, settings: LshForestSettings
) -> DataFrame:
    """Return verified edges that yield the same components as all similar pairs within the forest's regions."""
    candidates = materialize_to_parquet(_scan_lsh_trees(signatures, settings))
    dense_rows = candidates.filter("region IS NOT NULL")
    buckets = materialize_to_parquet(_bucket_dense_regions(dense_rows))
    nearest = dense_rows.groupBy("id").agg(F.max(F.struct("shared", "other"))["other"])
    pairs = (
        candidates.filter("region IS NULL")
        .select("id", "other")
        .union(nearest)
        .union(buckets.select("id", "bucket"))
    )
    pairs = pairs.filter("id != other").selectExpr(
        "greatest(id, other) AS source", "least(id, other) AS target"
    )
    pairs = materialize_to_parquet(pairs.distinct())

    candidate_ids = materialize_to_parquet(
        pairs.select(F.explode(F.array("source", "target")).alias("id")).distinct()
    )
    texts = materialize_to_parquet(
        texts.join(broadcast_if_small(candidate_ids), "id", "left_semi").distinct()
    )
    text_pairs = pairs.join(texts.toDF("source", "one"), "source").join(
        texts.toDF("target", "another"), "target"
    )
    compared = with_arrow_columns(
        text_pairs,
        lambda *columns: [_verify_pairs(*columns, settings)],
        [F.col("one"), F.col("another")],
        "similar boolean",
    )
    components = find_components(compared.filter("similar").select("source", "target"))

    members = buckets.join(components, "id", "left").join(texts, "id")
    load = F.greatest(F.octet_length("text"), F.lit(_MIN_ROW_LOAD)).alias("load")
    members = members.select(
        "bucket", "id", "text", load, F.coalesce("component_id", "id").alias("clique")
    )
    tiles = assign_to_tiles(members, settings.block_bytes).groupBy(*TILE_KEYS)
    return components.union(
        tiles.applyInArrow(lambda tile: _find_tile_edges(tile, settings), EDGE_SCHEMA)
    )


def _scan_lsh_trees(signatures: DataFrame, settings: LshForestSettings) -> DataFrame:
    """Scan all trees as one sorted table for candidates. Range partitioning, unlike hashing, splits skewed regions."""
    trees = signatures.selectExpr(
        "*", f"explode(sequence(0, {settings.trees - 1})) AS tree"
    )
    slice_expr = f"substring(concat(signature, signature), tree * {settings.least_depth} + 1, {settings.most_depth})"
    paths = trees.selectExpr(
        "id", f"concat(unhex(hex(tree % 256)), {slice_expr}) AS path"
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _generate_candidates(
                batch["id"].to_numpy(),
                arrays.get_utf8_buffers(batch["path"])[0].reshape(len(batch), -1),
                settings,
            )

    sorted_paths = paths.repartitionByRange("path", "id").sortWithinPartitions(
        "path", "id"
    )
    return sorted_paths.mapInArrow(
        scan_partition, "id long, other long, shared long, region binary"
    )


def _generate_candidates(
    ids: np.ndarray, paths: np.ndarray, settings: LshForestSettings
) -> pa.RecordBatch:
    """Generate candidate pairs from a sorted batch of paths. The first byte of a path identifies its tree.

    Small regions emit all their pairs. In a dense region, each row emits its ``region`` and, if the next row is in the
    same leaf, that row and their ``shared`` prefix length. The first and last regions may continue in other batches,
    so they are treated as dense.
    """
    root_depth = 1 + settings.least_depth
    leaf_size = settings.leaf_size
    prefix_lengths = np.append(
        np.cumprod(paths[1:] == paths[:-1], axis=1, dtype=np.int8).sum(1), 0
    )
    # A row's leaf is one level below its longest prefix shared by more than leaf_size rows.
    overflow_depths = sliding_window_view(
        np.pad(prefix_lengths, (leaf_size, leaf_size - 1)), leaf_size
    ).min(1)
    leaf_depths = np.maximum(
        sliding_window_view(overflow_depths, leaf_size + 1).max(1) + 1, root_depth
    )
    region_ids = np.cumsum(np.roll(prefix_lengths, 1) < root_depth)
    is_dense = (
        (leaf_depths > root_depth)
        | (region_ids == region_ids[0])
        | (region_ids == region_ids[-1])
    )

    rows = [np.flatnonzero(is_dense)]
    other_ids = [
        np.where(
            prefix_lengths >= np.minimum(leaf_depths, paths.shape[1]),
            np.roll(ids, -1),
            ids,
        )[is_dense]
    ]
    for offset in range(1, leaf_size):
        rows.append(
            np.flatnonzero(
                (region_ids[offset:] == region_ids[:-offset]) & ~is_dense[offset:]
            )
        )
        other_ids.append(ids[rows[-1] + offset])
    rows = np.concatenate(rows)
    prefixes = arrays.to_binary_array(
        paths[rows, :root_depth].ravel(), np.arange(len(rows) + 1) * root_depth
    ).cast(pa.binary())
    regions = pc.if_else(is_dense[rows], prefixes, None)
    return pa.record_batch(
        {
            "id": ids[rows],
            "other": np.concatenate(other_ids),
            "shared": prefix_lengths[rows],
            "region": regions,
        }
    )


def _bucket_dense_regions(dense_rows: DataFrame) -> DataFrame:
    """Assign each dense region a ``bucket``: the id of its most central document, the one in the most dense regions.

    This merges the regions that a near-duplicate cluster occupies across all trees into one or a few buckets.
    """
    regions = dense_rows.groupBy("id").agg(F.collect_set("region").alias("regions"))
    members = regions.select(
        "id", F.size("regions").alias("reach"), F.explode("regions").alias("region")
    )
    central_id = F.min(F.struct((-F.col("reach")).alias("rank"), "id"))["id"]
    region_buckets = (
        members.groupBy("region")
        .agg(central_id.alias("bucket"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    return (
        dense_rows.join(materialize_to_parquet(region_buckets), "region")
        .select("bucket", "id")
        .distinct()
    )


class _Shingles:
    """Word shingles for a batch of texts, including duplicates. ``rows`` maps each shingle to its text's index."""

    def __init__(self, texts: pa.Array, width: int):
        words = arrays.TokenizedBatch(
            pc.ascii_lower(texts), arrays.NON_WHITESPACE_BYTES
        )
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        self.offsets = arrays.sizes_to_offsets(counts)
        self.rows = arrays.offsets_to_segment_ids(self.offsets)
        self._vocabulary = words.vocabulary
        # Pad each text with an out-of-vocabulary id so that a short text still fills one shingle.
        padded = np.insert(
            words.ids, np.repeat(words.offsets[1:], width - 1), len(words.vocabulary)
        )
        starts = arrays.concat_ranges(
            words.offsets[:-1] + np.arange(len(texts)) * (width - 1), counts
        )
        self._words = [padded[starts + shift] for shift in range(width)]

    def hashes(self) -> np.ndarray:
        """Return a 32-bit hash per shingle that is stable across batches."""
        data, offsets = arrays.get_utf8_buffers(self._vocabulary)
        indexed_bytes = (
            arrays.concat_ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))
            << 8
            | data
        )
        word_hashes = np.append(
            arrays.sum_segments(
                arrays.splitmix64_mix(indexed_bytes), offsets, np.uint64
            ),
            np.uint64(0),
        )
        hashes = np.zeros(len(self.rows), np.uint64)
        for word_ids in self._words:
            hashes = (hashes + word_hashes[word_ids]) * np.uint64(0x9E3779B97F4A7C15)
        return (arrays.splitmix64_mix(hashes) >> np.uint64(32)).astype(np.uint32)

    def sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, shingle id) pairs. Shingle ids are collision-free and below ``2**36``."""
        base = len(self._vocabulary) + 1
        shingle_ids = np.zeros(len(self.rows), np.int64)
        for word_ids in self._words:
            shingle_ids = _below(shingle_ids, 2**63 // base - 1) * base + word_ids
        pairs = arrays.sorted_distinct(self.rows << 36 | _below(shingle_ids, 2**36))
        return pairs >> 36, pairs & (2**36 - 1)


def _below(ids: np.ndarray, bound: int) -> np.ndarray:
    return ids if ids.max(initial=0) < bound else np.unique(ids, return_inverse=True)[1]


def _compute_minhash(texts: pa.Array, settings: LshForestSettings) -> list:
    """Return each text's distinct shingle count, digest and MinHash signature (one byte per minimum)."""
    shingles = _Shingles(texts, settings.shingle_words)
    hashes = shingles.hashes()
    has_shingles = np.diff(shingles.offsets) > 0
    starts = shingles.offsets[:-1][has_shingles]
    multipliers = np.random.default_rng(settings.seed).integers(
        2**32, size=settings.trees * settings.least_depth, dtype=np.uint32
    )
    permuted = np.empty_like(hashes)
    min_hashes = [
        np.minimum.reduceat(np.multiply(hashes, multiplier, out=permuted), starts)
        for multiplier in multipliers | 1
    ]
    signatures = np.zeros((len(texts), len(multipliers)), np.uint8)
    signatures[has_shingles] = arrays.splitmix64_mix(
        np.column_stack(min_hashes)
    ) >> np.uint64(56)
    return [
        np.bincount(shingles.sets()[0], minlength=len(texts)),
        [hashlib.blake2b(text.as_buffer(), digest_size=16).digest() for text in texts],
        arrays.to_binary_array(
            signatures.ravel(), np.arange(len(texts) + 1) * len(multipliers)
        ),
    ]


def _meets_jaccard_threshold(
    intersection_sizes: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    percent: int,
) -> np.ndarray:
    return (intersection_sizes > 0) & (
        (100 + percent) * intersection_sizes.astype(np.int64)
        >= percent * (left_sizes + right_sizes)
    )


def _verify_pairs(
    left_texts: pa.Array, right_texts: pa.Array, settings: LshForestSettings
) -> np.ndarray:
    num_pairs = len(left_texts)
    rows, shingle_ids = _Shingles(
        pa.concat_arrays([left_texts, right_texts]), settings.shingle_words
    ).sets()
    sorted_keys = np.sort(rows % num_pairs << 36 | shingle_ids)
    intersection_sizes = np.bincount(
        sorted_keys[~arrays.run_start_mask(sorted_keys)] >> 36, minlength=num_pairs
    )
    return _meets_jaccard_threshold(
        intersection_sizes,
        *np.bincount(rows, minlength=2 * num_pairs).reshape(2, num_pairs),
        settings.percent,
    )


def _find_tile_edges(tile: pa.Table, settings: LshForestSettings) -> pa.Table:
    """Return edges that connect all similar pairs in a tile, with at most one edge per row."""
    rows, shingle_ids = _Shingles(
        tile["text"].combine_chunks(), settings.shingle_words
    ).sets()
    sizes = np.bincount(rows, minlength=len(tile))
    _, inverse, doc_frequencies = np.unique(
        shingle_ids, return_inverse=True, return_counts=True
    )
    # Prune documents with too few shared shingles to reach the threshold, such as those sharing only a passage.
    is_candidate = (
        100 * np.bincount(rows[doc_frequencies[inverse] > 1], minlength=len(tile))
        >= settings.percent * sizes
    )
    left, right = (block[is_candidate[block]] for block in get_tile_blocks(tile))
    is_similar = _meets_jaccard_threshold(
        count_shared_items(rows, shingle_ids, left, right),
        sizes[left, None],
        sizes[right],
        settings.percent,
    )
    left_indices, right_indices = np.nonzero(
        is_similar & candidate_pair_mask(tile, left, right)
    )
    ids = tile["id"].to_numpy()
    targets = ids[
        find_local_components(len(tile), left[left_indices], right[right_indices])
    ]
    return pa.table({"source": ids[ids != targets], "target": targets[ids != targets]})
