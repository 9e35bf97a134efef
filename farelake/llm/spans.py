"""Find text spans with regex patterns and redact them."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

Span = tuple[str, int, int]
"""A ``(kind, start, end)`` tuple. Offsets are in code points and ``end`` is exclusive."""

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class Pattern:
    """A detection rule that finds the leftmost non-overlapping matches of ``expression`` that pass ``check``.

    ``hint`` is an RE2 prefilter that must match every text containing such a match. It rules out most texts at a
    fraction of the cost of the full expression.
    """

    kind: str
    expression: str
    hint: str
    check: Callable[[regex.Match], bool] = bool

    def find(self, text: str) -> Iterator[Span]:
        return (
            (self.kind, *match.span())
            for match in regex.finditer(self.expression, text)
            if self.check(match)
        )


def prefilter_texts(texts: pa.Array, hint: str) -> Iterator[tuple[int, str]]:
    """Return the row index and value of each text that contains a match for the RE2 expression ``hint``."""
    has_match = pc.match_substring_regex(texts, hint)
    return zip(
        np.flatnonzero(has_match.to_numpy(zero_copy_only=False)).tolist(),
        texts.filter(has_match).to_pylist(),
    )


def match_patterns(texts: pa.Array, patterns: Sequence[Pattern]) -> list[list[Span]]:
    """Return each text's spans, sorted by start offset and then pattern order. Spans of different kinds may overlap."""
    spans = [[] for _ in range(len(texts))]
    for row, text in prefilter_texts(
        texts, "|".join(pattern.hint for pattern in patterns)
    ):
        spans[row] = _sort_by_start(
            span for pattern in patterns for span in pattern.find(text)
        )
    return spans


def add_uncovered_spans(
    existing_spans: list[Span], new_spans: Iterable[Span]
) -> list[Span]:
    """Return ``existing_spans`` plus any ``new_spans`` not fully contained in one of them.

    ``existing_spans`` must be sorted by start offset.
    """
    starts = np.array([start for _, start, _ in existing_spans], np.int64)
    running_max_end = np.maximum.accumulate([0, *(end for _, _, end in existing_spans)])
    return _sort_by_start(
        [
            *existing_spans,
            *(
                span
                for span in new_spans
                if running_max_end[starts.searchsorted(span[1], "right")] < span[2]
            ),
        ]
    )


def _sort_by_start(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: span[1])


def replace_spans(text: str, spans: Iterable[Span], placeholder: str) -> str:
    """Replace each span with ``placeholder``, filling in ``{kind}``. Overlapping spans share a single placeholder."""
    parts, cursor = [], 0
    for kind, start, end in _sort_by_start(spans):
        if start >= cursor:
            parts += [text[cursor:start], placeholder.replace("{kind}", kind)]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact(texts: pa.Array, spans: Sequence[list[Span]], placeholder: str) -> pa.Array:
    """Apply :func:`replace_spans` to a batch. Texts without spans are left unchanged."""
    has_spans = pa.array([bool(row_spans) for row_spans in spans], pa.bool_())
    pairs = zip(texts.filter(has_spans).to_pylist(), filter(None, spans))
    return pc.replace_with_mask(
        texts,
        has_spans,
        pa.array([replace_spans(*pair, placeholder) for pair in pairs], texts.type),
    )
