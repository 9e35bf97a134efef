import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelake.llm import packing
from farelake.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from farelake.llm.tokenization import ID_TYPE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_prose,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        if candidates := [size for size in bin_sizes if size + length <= capacity]:
            bin_sizes[bin_sizes.index(max(candidates))] += length
        else:
            bin_sizes.append(length)
    return sorted(bin_sizes)


def get_sequence_sizes(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return sorted sequence sizes from (sequence, offset, length) tuples, asserting there are no gaps or overlaps."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    assert list(sizes) == list(range(len(sizes)))
    return sorted(sizes.values())


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 25)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (first_sequence + n // per_sequence, offset + n % per_sequence * length, length)
        for length, first_rank, end_rank, first_sequence, per_sequence, offset in packing.plan_best_fit(
            histogram, 20
        )
        for n in range(end_rank - first_rank)
    ]
    assert get_sequence_sizes(placements) == reference_best_fit(
        list(Counter(histogram).elements()), 20
    )


def test_plan_size_is_bounded_for_large_piece_counts():
    rng = random.Random(11)
    assert (
        len(
            packing.plan_best_fit(
                {length: rng.randint(1, 10**9) for length in range(1, 2_049)}, 2_048
            )
        )
        < 50_000
    )


def test_packs_all_pieces_with_skewed_lengths(spark):
    rng = random.Random(12)
    rows = [
        (doc_id, 0, rng.choice([7, 7, rng.randint(1, 64)])) for doc_id in range(1_500)
    ] + [(None, 0, 5)] * 3
    pieces_df = with_conflicting_columns(
        make_df(spark, PIECES_SCHEMA, rows), "rank", "block", "offset", "draw"
    )
    packed_rows = (
        packing.pack_pieces(pieces_df, 64)
        .select("sequence_id", "offset", "length", "doc_id", "rank")
        .collect()
    )
    assert get_sequence_sizes([row[:3] for row in packed_rows]) == reference_best_fit(
        [length for *_, length in rows], 64
    )
    assert {row.rank for row in packed_rows} == {"clutter"}
    repacked_df = packing.pack_pieces(pieces_df.repartition(5), 64).select(
        "sequence_id", "offset", "length", "doc_id", "rank"
    )
    assert Counter(repacked_df.collect()) == Counter(packed_rows)


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(13)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 255,
        " a" * 256,
        " a" * 511,
        *(random_prose(rng, rng.randint(1, 300)) for _ in range(100)),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "ids", "length")
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(
            docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), 0, 256
        ),
        256,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 256
    reconstructed = [[] for _ in texts]
    for piece in packed_df.drop("ids").orderBy("doc_id", "piece").collect():
        assert piece.start == len(reconstructed[piece.doc_id])
        assert piece.length == 256 or piece.piece == 0
        reconstructed[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    assert reconstructed == [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 64"):
        packing.pack_pieces(make_df(spark, PIECES_SCHEMA, [(1, 0, length)]), 64)
