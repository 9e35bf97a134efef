"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are hashed and broadcast. Each task hashes the n-grams of its documents, probes the
index, and verifies every candidate match word by word. Documents are never shuffled.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import (
    TokenizedBatch,
    build_byte_mask,
    byte_to_char_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sorted_distinct,
)
from farelake.llm.frames import get_num_tasks, text_or_empty, with_arrow_columns
from farelake.llm.spans import SPANS_TYPE, Span, redact
from farelake.workspace import materialize_to_parquet

WINDOW_WORDS = 13
BENCHMARK_BYTES_PER_PASS = 16 << 20
WORD_BYTES = build_byte_mask(
    b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 24
_SLICE_BYTES = 4 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    window: int = WINDOW_WORDS,
    max_words_per_hit: int = 20,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Annotate documents with their n-gram overlap with the items in ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An n-gram is any
    ``window`` consecutive words of an item; a shorter item is a single n-gram. Adds these columns:

    * ``n_words``: the word count, and ``n_hit``: the number of words covered by a matching n-gram;
    * ``spans``: contiguous spans of matched words, and ``item_ids``: the distinct matching item IDs, as sorted strings;
    * ``contaminated``: whether the fraction of matched words is at least ``1 / max_words_per_hit``.

    Null text is treated as empty in both inputs. Items with a null ID still match but are omitted from ``item_ids``.
    The benchmark size is computed first. If it exceeds ``bytes_per_pass``, it is broadcast in chunks of about that
    size, with one pass over the documents per chunk. Chunking does not affect the result.
    """
    sc = documents.sparkSession.sparkContext
    result = documents.withColumns(
        {
            "spans": F.array().cast(SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    output_schema = (
        f"n_words long, n_hit long, spans {SPANS_TYPE}, item_ids array<string>"
    )
    input_cols = [text_or_empty(text), F.col("spans"), F.col("item_ids")]
    index = None
    for items in _iter_benchmark_chunks(benchmark, bytes_per_pass):
        if index is not None:
            result = materialize_to_parquet(result)
            index.unpersist()
        index = sc.broadcast(_build_index(items, window))
        result = with_arrow_columns(
            result,
            _ContaminationScanner(index),
            input_cols,
            output_schema,
            _SLICE_BYTES,
        )
    return result.withColumn(
        "contaminated",
        (F.col("n_hit") > 0) & (F.col("n_hit") * max_words_per_hit >= F.col("n_words")),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Drop documents that :func:`find_contamination` flags as contaminated, leaving the rest unchanged."""
    nested = documents.select(
        F.struct("*").alias("document"), F.col(text).alias("text")
    )
    return (
        find_contamination(nested, benchmark, **options)
        .filter("NOT contaminated")
        .select("document.*")
    )


def remove_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Remove every span found by :func:`find_contamination`. All rows are kept; null text becomes empty."""

    def remove_spans(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
        return [redact(texts, _spans_to_tuples(spans), "")]

    nested = documents.select(
        F.struct("*").alias("document"), text_or_empty(text).alias("text")
    )
    annotated = find_contamination(nested, benchmark, **options)
    cleaned = with_arrow_columns(
        annotated, remove_spans, [F.col("text"), F.col("spans")], "text string"
    )
    return cleaned.select(
        F.col("document").withField(text, F.col("text")).alias("document")
    ).select("document.*")


def _spans_to_tuples(spans: pa.Array) -> list[list[Span]]:
    return [
        [tuple(span.values()) for span in row_spans] for row_spans in spans.to_pylist()
    ]


def _iter_benchmark_chunks(
    benchmark: DataFrame, bytes_per_pass: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty("text").alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    num_chunks = get_num_tasks(total_bytes, bytes_per_pass)
    for chunk_id in range(num_chunks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_chunks)) == chunk_id
        ).toArrow()


def _words(texts: pa.Array) -> TokenizedBatch:
    return TokenizedBatch(pc.ascii_lower(texts), WORD_BYTES)


def _window_hashes(
    codes: np.ndarray, widths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width in ``widths`` with the hashes of the n-grams starting at each word."""
    hashes = np.zeros(len(codes) + 1, np.uint64)
    for width in range(1, min(max(widths, default=0), len(codes)) + 1):
        hashes = (hashes[:-1] + codes[width - 1 :]) * _HASH_MULTIPLIER
        if width in widths:
            yield width, hashes


def _build_index(items: pa.Table, window: int) -> dict:
    """Build the benchmark index: 1-based word codes, plus sorted hashes and start positions per n-gram width."""
    words = _words(items["text"].combine_chunks())
    codes = words.ids.astype(np.uint32) + 1
    item_indices = offsets_to_segment_ids(words.offsets)
    ngram_widths = np.minimum(words.counts, window)[item_indices]
    ngram_widths[
        np.arange(len(codes)) + ngram_widths > words.offsets[item_indices + 1]
    ] = 0
    windows = {}
    for width, hashes in _window_hashes(
        codes, set(sorted_distinct(ngram_widths).tolist())
    ):
        starts = np.flatnonzero(ngram_widths == width)
        starts = starts[np.argsort(hashes[starts], kind="stable")]
        windows[width] = (hashes[starts], starts)
    return {
        "vocabulary": words.vocabulary,
        "codes": codes,
        "windows": windows,
        "item_offsets": words.offsets,
        "item_ids": items["item_id"].to_pylist(),
    }


class _ContaminationScanner:
    """Matches documents against one benchmark chunk and merges the results with those of previous chunks."""

    def __init__(self, index: Broadcast):
        self._index = index

    @cached_property
    def _occupied(self) -> np.ndarray:
        """Mask of the hash prefixes in the index. Filters out most n-grams before the binary search."""
        prefix_mask = np.zeros(1 << _FILTER_BITS, bool)
        for hashes, _ in self._index.value["windows"].values():
            prefix_mask[_leading_bits(hashes)] = True
        return prefix_mask

    def __call__(
        self, texts: pa.Array, prev_spans: pa.Array, prev_item_ids: pa.Array
    ) -> list:
        words = _words(texts)
        spans = _spans_to_tuples(prev_spans)
        item_ids = [set(ids) for ids in prev_item_ids.to_pylist()]
        index = self._index.value
        is_hit = np.zeros(len(words.ids), bool)
        for width, starts, rows, benchmark_starts in self._occurrences(words):
            is_hit[starts[:, None] + np.arange(width)] = True
            item_indices = (
                np.searchsorted(index["item_offsets"], benchmark_starts, "right") - 1
            )
            for pair in sorted_distinct(rows << 32 | item_indices).tolist():
                item_ids[pair >> 32].add(index["item_ids"][pair & 0xFFFFFFFF])
        n_hit = np.zeros(len(texts), np.int64)
        for row in range(len(texts)):
            if item_ids[row] or spans[row]:
                n_hit[row], spans[row] = _merge_hit_spans(
                    words, row, is_hit, spans[row]
                )
        return [words.counts, n_hit, spans, [sorted(ids - {None}) for ids in item_ids]]

    def _occurrences(
        self, words: TokenizedBatch
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield verified matches as (n-gram width, start word indices, row indices, benchmark start word indices)."""
        index = self._index.value
        vocab_indices = (
            pc.index_in(words.vocabulary, index["vocabulary"]).fill_null(-1).to_numpy()
        )
        codes = (vocab_indices + 1).astype(np.uint64)[words.ids]
        for width, hashes in _window_hashes(codes, set(index["windows"])):
            index_hashes, index_starts = index["windows"][width]
            starts = np.flatnonzero(self._occupied[_leading_bits(hashes)])
            lower_bounds = np.searchsorted(index_hashes, hashes[starts])
            counts = (
                np.searchsorted(index_hashes, hashes[starts], "right") - lower_bounds
            )
            # An n-gram shared by many items fans out into many candidates, so verify them in bounded batches.
            for batch in np.array_split(
                np.flatnonzero(counts), get_num_tasks(counts.sum(), 1 << 18)
            ):
                doc_starts = np.repeat(starts[batch], counts[batch])
                benchmark_starts = index_starts[
                    concat_ranges(lower_bounds[batch], counts[batch])
                ]
                rows = np.searchsorted(words.offsets, doc_starts, "right") - 1
                is_match = doc_starts + width <= words.offsets[rows + 1]
                for offset in range(width):
                    is_match &= (
                        codes[doc_starts + offset]
                        == index["codes"][benchmark_starts + offset]
                    )
                yield width, doc_starts[is_match], rows[is_match], benchmark_starts[
                    is_match
                ]


def _leading_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _merge_hit_spans(
    words: TokenizedBatch, row: int, is_hit: np.ndarray, prev_spans: list[Span]
) -> tuple[int, list[Span]]:
    """Merge one row's new matches with ``prev_spans`` and return the matched word count and merged spans."""
    word_slice = slice(words.offsets[row], words.offsets[row + 1])
    text_start, text_end = words.text_offsets[row : row + 2]
    starts, ends = byte_to_char_offsets(
        words.data[text_start:text_end],
        np.stack([words.starts[word_slice], words.ends[word_slice]]) - text_start,
    )
    is_hit = is_hit[word_slice].copy()
    for _, start, end in prev_spans:
        is_hit[starts.searchsorted(start) : starts.searchsorted(end)] = True
    runs = np.flatnonzero(np.diff(is_hit, prepend=False, append=False)).reshape(-1, 2)
    return is_hit.sum(), [
        ("benchmark", int(starts[begin]), int(ends[end - 1])) for begin, end in runs
    ]
