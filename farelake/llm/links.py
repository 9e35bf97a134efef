"""Group duplicates by finding the connected components of their match graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.frames import get_num_tasks
from farelake.llm.shipping import ship_library
from farelake.operators.graphs.components import find_component_roots
from farelake.workspace import materialize_to_parquet

EDGE_SCHEMA = "source long, target long"
EDGES_PER_TASK = 1_000_000


def find_local_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node of a task-local graph with the smallest node in its connected component."""
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[sources] != labels[targets]).any():
        sources = labels[sources[is_unmerged]]
        targets = labels[targets[is_unmerged]]
        np.minimum.at(
            labels, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while ((next_labels := labels[labels]) != labels).any():
            labels = next_labels
    return labels


def find_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``id`` and ``component_id`` (the smallest ID in its connected component) for each non-root node.

    Each task first contracts its own edges, about ``links_per_task`` at a time, so that few join iterations are needed
    to merge the results.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _contract_to_stars(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.concat_batches(buffer))

    ship_library(edges_df.sparkSession)
    materialized_df = materialize_to_parquet(
        edges_df.toDF("source", "target").filter("source != target")
    )
    coalesced_df = materialized_df.coalesce(
        get_num_tasks(materialized_df.count(), links_per_task)
    )
    return find_component_roots(
        coalesced_df.mapInArrow(contract_partition, EDGE_SCHEMA)
    ).toDF("id", "component_id")


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Rewrite the edges so that each ID points directly to the smallest ID in its connected component."""
    ids, indices = np.unique(
        [edges["source"].to_numpy(), edges["target"].to_numpy()], return_inverse=True
    )
    return pa.record_batch(
        {
            "source": ids,
            "target": ids[find_local_components(len(ids), *indices.reshape(2, -1))],
        }
    )


def with_components(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept`` by joining on ``id``. Rows with a null ID have no component and are kept."""
    joined_df = df.join(find_components(edges_df), "id", "left")
    return joined_df.withColumns(
        {
            "kept": F.isnull("component_id"),
            "component_id": F.coalesce("component_id", "id"),
        }
    )
