"""Pack documents into fixed-capacity training sequences, using best-fit bin packing to reduce padding.

The plan is built from a length histogram, whose size depends on the capacity and not on the corpus (Krell et al.,
"Efficient Sequence Packing without Cross-contamination", 2021). Pieces are then assigned to the planned slots by
joining on their length and their rank within that length.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.frames import get_num_tasks
from farelake.llm.tokenization import ID_TYPE, tokenize
from farelake.operators.joins import broadcast_if_small
from farelake.operators.numbering import number_rows
from farelake.workspace import materialize_to_parquet

PIECES_PER_BLOCK = 200


class SlotAllocation(NamedTuple):
    """Slots allocated to the pieces of one length with a rank in ``[first_rank, end_rank)``.

    The pieces fill consecutive sequences from ``first_sequence``: ``per_sequence`` each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and apply :func:`split_into_pieces`. A null or empty text yields one piece: the EOS token."""
    tokenized = tokenize(documents.select(key, text), tokenizer_path, eos_id, text=text)
    return split_into_pieces(tokenized.select(key, "ids"), capacity)


def split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split each row's ``ids`` into pieces of ``capacity`` tokens. Only the first piece may be shorter.

    Adds ``piece`` (zero-based), ``start`` (token offset in the row) and ``length``. Rows without ids yield no pieces.
    """
    num_tokens = F.expr(f"octet_length(ids) div {ID_TYPE.itemsize}")
    first_length = (num_tokens - 1) % capacity + 1

    def build_piece(end, index):
        start = F.greatest(end - capacity, F.lit(0))
        ids = F.substring(
            "ids",
            (start * ID_TYPE.itemsize + 1).cast("int"),
            ((end - start) * ID_TYPE.itemsize).cast("int"),
        )
        return F.struct(
            index.alias("piece"),
            start.alias("start"),
            (end - start).alias("length"),
            ids.alias("ids"),
        )

    pieces = F.transform(
        F.sequence(first_length, num_tokens, F.lit(capacity).cast("long")), build_piece
    )
    passthrough_columns = tokenized.drop("piece", "start", "length", "ids").columns
    return tokenized.filter(num_tokens > 0).select(
        *(f"`{name}`" for name in passthrough_columns), F.inline(pieces)
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, key_columns: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence. Both are zero-based without gaps.

    Each ``length`` must be between 1 and ``capacity``. Pieces of equal length are assigned to slots in order of a hash
    of ``key_columns``, which shuffles the corpus deterministically. Duplicate rows each get their own slot.
    """
    spark = pieces.sparkSession
    content = pieces.drop("sequence_id", "offset")
    materialized = materialize_to_parquet(
        content.select(
            F.struct("*").alias("content"),
            "length",
            F.xxhash64(*key_columns).alias("draw"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Lengths can be heavily skewed, so rank each length in a number of blocks that scales with its count.
    block_counts = ", ".join(
        str(_get_num_blocks(histogram.get(length, 0))) for length in range(capacity + 1)
    )
    block = F.expr(f"pmod(draw, array({block_counts})[CAST(length AS int)])")
    ranked = number_rows(
        materialized.withColumn("block", block), "rank", ["length"], ["block"], "draw"
    )

    schema = pa.schema([(name, pa.int64()) for name in SlotAllocation._fields])
    plan = pa.Table.from_pylist(
        [allocation._asdict() for allocation in plan_best_fit(histogram, capacity)],
        schema,
    )
    joined = ranked.join(broadcast_if_small(spark.createDataFrame(plan)), "length")
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "content.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS `offset`",
    )


def _get_num_blocks(num_pieces: int) -> int:
    """Return a block count low enough for one task to sum the block sizes, yet high enough for one to sort a block."""
    return min(get_num_tasks(num_pieces, PIECES_PER_BLOCK), math.isqrt(num_pieces) + 1)


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Run best-fit decreasing on a length histogram, treating identically filled sequences as one group.

    Each length splits at most two groups, so run time and plan size are bounded by the capacity, regardless of counts.
    """
    # Groups are (free space, first sequence, sequence count). The last group is the pool of empty sequences.
    groups = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_sequence, num_available = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, count - rank)
            num_used = min(num_available, (count - rank) // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    rank + num_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_used * per_sequence
            if free_space > per_sequence * length:
                insort(
                    groups,
                    (free_space - per_sequence * length, first_sequence, num_used),
                )
            if num_available > num_used:
                insort(
                    groups,
                    (free_space, first_sequence + num_used, num_available - num_used),
                )
    return plan


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return the unpadded ``ids`` of each ``sequence_id`` and its pieces' start ``offsets``, for attention masks."""
    parts = packed_pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return parts.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )
