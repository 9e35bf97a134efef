"""Detection and redaction of personally identifiable information (PII) in text.

Regex patterns match the standard formats of e-mail addresses, IP addresses, card numbers and phone numbers. A
semi-Markov CRF covers what they miss: other formats, account numbers, names and street addresses. It scores every
candidate segment on span-level features, such as shape, digits and checksum, and predicts boundaries and types jointly.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.llm.descent import run_adagrad
from farelake.llm.frames import bounded_sample, text_or_empty, with_arrow_columns
from farelake.llm.segments import (
    NUM_FEATURES,
    has_valid_octets,
    find_candidate_segments,
    extract_digits,
    luhn_sum,
)
from farelake.llm.semi_crf import SemiCrf
from farelake.llm.spans import (
    SPANS_TYPE,
    Pattern,
    Span,
    add_uncovered_spans,
    match_patterns,
    redact,
)

PII_TYPES = ("email", "ip", "card", "phone", "ssn", "iban", "name", "address")


def _is_valid_card_number(text: str) -> bool:
    return (
        14 <= len(digits := extract_digits(text)) <= 19 and luhn_sum(digits) % 10 == 0
    )


# A match that starts inside a character run would also match from its beginning, or from the end of the last match.
# Anchoring there does not change the results, and keeps the search linear on very long runs.
PII_PATTERNS = (
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Pattern(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
        hint=r"[0-9]\.[0-9]+\.[0-9]",
        check=lambda match: has_valid_octets(match[0]),
    ),
    Pattern(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        hint="(?:[0-9][ -]?){14}",
        check=lambda match: _is_valid_card_number(match[0]),
    ),
    Pattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        check=lambda match: 10 <= len(extract_digits(match[0])) <= 15,
    ),
)

_EXAMPLES_PER_BATCH = 250
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class PiiTagger:
    """PII detector that combines the regex patterns with a trained semi-Markov CRF."""

    model: SemiCrf

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans the model predicts for each text, without applying the patterns."""
        spans = [[] for _ in range(len(texts))]
        lattice, positions = find_candidate_segments(texts)
        labels = self.model.decode(lattice)
        for label, (row, start, end) in zip(
            labels[labels > 0].tolist(), positions[labels > 0].tolist()
        ):
            spans[row].append((PII_TYPES[label - 1], start, end))
        return spans

    def find(self, texts: pa.Array) -> tuple[list[list[Span]], list[list[Span]]]:
        """Return the combined spans and the pattern-only spans for each text."""
        pattern_spans = match_patterns(texts, PII_PATTERNS)
        return [
            add_uncovered_spans(matched, predicted) if predicted else matched
            for matched, predicted in zip(pattern_spans, self.tag(texts))
        ], pattern_spans

    def scan(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add ``spans``: all :data:`PII_PATTERNS` matches, plus the predicted spans not contained in any match.

        ``pattern_spans`` holds only the matches. Both are sorted by start offset, with ties broken by pattern order
        and model predictions last. Null and empty texts have no spans.
        """
        output_schema = f"spans {SPANS_TYPE}, pattern_spans {SPANS_TYPE}"
        return with_arrow_columns(
            documents, self.find, [text_or_empty(text)], output_schema, _SLICE_BYTES
        )

    def redact(
        self, documents: DataFrame, text: str = "text", placeholder: str = "<{kind}>"
    ) -> DataFrame:
        """Replace all detected PII with ``placeholder``. A null text becomes an empty string."""

        def redact_batch(texts: pa.Array) -> list[pa.Array]:
            return [redact(texts, self.find(texts)[0], placeholder)]

        return with_arrow_columns(
            documents,
            redact_batch,
            [text_or_empty(text)],
            f"`{text}` string",
            _SLICE_BYTES,
        )


def fit_pii_tagger(
    examples: DataFrame, max_examples: int = 5_000, epochs: int = 3
) -> PiiTagger:
    """Train by maximum likelihood on up to ``max_examples`` short passages, given as ``text`` and ``spans``.

    Spans must not overlap. Spans that are not candidate segments or whose type is not in :data:`PII_TYPES` are ignored,
    as are rows with nulls. With no examples, the tagger returns only pattern matches.
    """
    sample = (
        bounded_sample(examples.select("text", "spans").dropna(), max_examples, "text")
        .toArrow()
        .combine_chunks()
    )
    batches = []
    for batch in sample.to_batches(_EXAMPLES_PER_BATCH):
        label_by_position = {
            (row, span["start"], span["end"]): PII_TYPES.index(span["kind"]) + 1
            for row, spans in enumerate(batch["spans"].to_pylist())
            for span in spans
            if span["kind"] in PII_TYPES
        }
        lattice, positions = find_candidate_segments(batch["text"])
        labels = np.array(
            [
                label_by_position.get(tuple(position), 0)
                for position in positions.tolist()
            ],
            np.int64,
        )
        batches.append((lattice, labels))
    model = SemiCrf.untrained(NUM_FEATURES, len(PII_TYPES))
    run_adagrad(
        [model.weights, model.transitions],
        lambda batch: model.gradients(*batch),
        batches,
        epochs,
        rate=0.6,
    )
    return PiiTagger(model)
