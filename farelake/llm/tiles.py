"""Exact pairwise comparison within buckets of any size, partitioned into tiles that each fit in one task.

A tile pairs two blocks of a bucket's rows, or one block with itself. The comparison runs as a matrix multiplication
inside the task and returns one row per member rather than one per pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.workspace import materialize_to_parquet

TILE_KEYS = ("bucket", "left_block", "right_block")
_ITEMS_PER_PRODUCT = 1024


def assign_to_tiles(members_df: DataFrame, block_load: int) -> DataFrame:
    """Replicate rows across tiles so that each candidate pair within a ``bucket`` is compared exactly once.

    Rows with the same non-null ``clique`` need no comparison. A bucket's largest clique by load is not paired with
    itself, so cost stays linear in the size of a huge duplicate group, and a bucket containing only that clique
    produces no tiles. The ``load`` column sums to about ``block_load`` per block. Adds the :data:`TILE_KEYS` columns
    and the row's own ``block``.
    """
    clique_stats_df = members_df.groupBy("bucket", "clique").agg(
        F.sum("load").alias("load"), F.count("*").alias("rows")
    )
    largest_clique = F.max(F.when(F.isnotnull("clique"), F.struct("load", "clique")))
    bucket_stats_df = clique_stats_df.groupBy("bucket").agg(
        largest_clique["clique"].alias("core"),
        F.coalesce(largest_clique["load"], F.lit(0)).alias("core_load"),
        F.sum("load").alias("total"),
        F.expr("sum(if(clique IS NULL, rows, 1)) AS parties"),
    )
    block_plan_df = bucket_stats_df.filter("parties > 1").selectExpr(
        "bucket",
        f"if(core_load > {block_load // 4}, core, NULL) AS core",
        f"if(core_load > {block_load // 4}, ceil(core_load / {block_load}), 0) AS core_blocks",
        f"greatest(ceil((total - core_load) / {block_load}), 1) AS loose_blocks",
    )
    replicated_df = members_df.join(
        materialize_to_parquet(block_plan_df), "bucket"
    ).selectExpr(
        *members_df.columns,
        "if(clique = core, loose_blocks + pmod(xxhash64(id), core_blocks), pmod(xxhash64(id), loose_blocks)) AS block",
        "explode(sequence(0, loose_blocks + if(clique = core, 0, core_blocks) - 1)) AS partner",
    )
    tile_columns = {
        "left_block": F.least("block", "partner"),
        "right_block": F.greatest("block", "partner"),
    }
    return replicated_df.withColumns(tile_columns).drop("partner", "load")


def get_tile_blocks(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the tile's left and right blocks."""
    block, left_block, right_block = (
        tile[name].to_numpy() for name in ("block", "left_block", "right_block")
    )
    return np.flatnonzero(block == left_block), np.flatnonzero(block == right_block)


def candidate_pair_mask(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the row pairs to compare, selecting each pair once and excluding pairs within a clique."""
    has_no_clique = tile["clique"].is_null().to_numpy(zero_copy_only=False)
    clique_ids = tile["clique"].fill_null(0).to_numpy()
    is_candidate = (
        has_no_clique[left, None]
        | has_no_clique[right]
        | (clique_ids[left, None] != clique_ids[right])
    )
    return (
        is_candidate & (left[:, None] < right)
        if tile["left_block"][0] == tile["right_block"][0]
        else is_candidate
    )


def count_shared_items(
    rows: np.ndarray, items: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the items each ``left`` row shares with each ``right`` row other than itself.

    The input (row, item) pairs must be distinct.
    """
    selected_rows = np.union1d(left, right)
    is_selected = np.isin(rows, selected_rows)
    _, items, item_counts = np.unique(
        items[is_selected], return_inverse=True, return_counts=True
    )
    is_shared = item_counts[items] > 1
    columns = (np.cumsum(item_counts > 1) - 1)[items[is_shared]]
    order = np.argsort(columns)
    rows = selected_rows.searchsorted(rows[is_selected][is_shared])[order]
    columns = columns[order]
    shared_counts = np.zeros((len(left), len(right)), np.int32)
    for chunk_start in range(0, np.count_nonzero(item_counts > 1), _ITEMS_PER_PRODUCT):
        chunk = slice(
            *columns.searchsorted([chunk_start, chunk_start + _ITEMS_PER_PRODUCT])
        )
        incidence_matrix = np.zeros(
            (len(selected_rows), columns[chunk][-1] - chunk_start + 1), np.float32
        )
        incidence_matrix[rows[chunk], columns[chunk] - chunk_start] = 1
        shared_counts += (
            incidence_matrix[selected_rows.searchsorted(left)]
            @ incidence_matrix[selected_rows.searchsorted(right)].T
        ).astype(np.int32)
    return shared_counts
