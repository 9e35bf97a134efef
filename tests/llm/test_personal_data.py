"""All names, addresses and numbers in this file are synthetic test data."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from farelake.llm.personal_data import PII_PATTERNS, fit_pii_tagger
from farelake.llm.personal_data_examples import bootstrap_examples
from farelake.llm.semi_crf import Lattice, SemiCrf
from farelake.llm.spans import match_patterns
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_prose,
    with_conflicting_columns,
)


def plain_matches(text: str) -> list[tuple[str, int, int]]:
    def is_valid_card_number(value: str) -> bool:
        digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
        return (
            14 <= len(digits) <= 19
            and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= sum(map(str.isdigit, value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _make_random_corpus(spark, seed: int):
    rng = random.Random(seed)
    return documents(spark, [None, "", *(random_prose(rng, 200) for _ in range(60))])


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_pii_tagger(
        bootstrap_examples(
            with_conflicting_columns(_make_random_corpus(spark, 5), "made")
        )
    )


_TEXT_FRAGMENTS = [
    "a",
    "@",
    ".",
    "_",
    "b.c",
    "+1",
    " ",
    "-",
    "(",
    "25",
    "256",
    "007",
    "1.2.3",
    "4111111111111111",
    "5550100",
    "é",
]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=16).map("".join), max_size=4
    )
)
@example(["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.1.1.1", "0000255.0.0.1"])
def test_patterns_match_reference_regexes(texts):
    assert match_patterns(pa.array(texts, pa.string()), PII_PATTERNS) == [
        plain_matches(text) for text in texts
    ]


def _enumerate_segmentations(
    candidates: list[tuple[int, int]], position: int, n_tokens: int
):
    """Yield every segmentation of the tokens from ``position`` onward as (candidate index or None, label) pairs."""
    if position == n_tokens:
        yield []
        return
    next_segments = [
        (n, label, size)
        for n, (start, size) in enumerate(candidates)
        if start == position
        for label in (1, 2)
    ]
    for index, label, size in [(None, 0, 1), *next_segments]:
        yield from (
            [(index, label), *rest]
            for rest in _enumerate_segmentations(candidates, position + size, n_tokens)
        )


@pytest.mark.parametrize("seed", range(5))
def test_decode_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    candidates = [(0, 1), (0, 3), (1, 1), (1, 2), (2, 2), (3, 1), (6, 1), (6, 2)]
    lattice = Lattice(*np.array(candidates).T, np.arange(len(candidates))[:, None])
    model = SemiCrf(
        rng.normal(3, 2, (len(candidates), 2)).astype(np.float32),
        rng.normal(size=(3, 3)),
    )
    scores = model.segment_scores(lattice)
    path_scores = []
    labelings = []
    for path in _enumerate_segmentations(candidates, 0, 9):
        labels = [0, *(label for _, label in path), 0]
        path_scores.append(
            model.transitions[labels[:-1], labels[1:]].sum()
            + sum(scores[n, k - 1] for n, k in path if k)
        )
        labelings.append([dict(path).get(index, 0) for index in range(len(candidates))])
    assert model.decode(lattice).tolist() == labelings[np.argmax(path_scores)]
    expected = np.stack(
        [
            np.average(np.array(labelings) == label, 0, np.exp(path_scores))
            for label in (1, 2)
        ],
        1,
    )
    np.testing.assert_allclose(model.marginals(lattice)[0], expected, atol=1e-5)


def test_exact_match_accuracy_on_held_out_examples(spark, tagger):
    held_out = (
        bootstrap_examples(_make_random_corpus(spark, 6), examples=1_500)
        .toArrow()
        .combine_chunks()
    )
    expected_spans = [
        [tuple(span.values()) for span in spans]
        for spans in held_out["spans"].to_pylist()
    ]
    predicted_spans = tagger.tag(held_out["text"].chunk(0))
    assert (
        np.mean(
            [
                predicted == expected
                for predicted, expected in zip(predicted_spans, expected_spans)
            ]
        )
        > 0.96
    )


def test_model_redacts_pii_missed_by_patterns(spark, tagger):
    text = (
        "é😀 write to jo [at] example [dot] org or call (202) 555-0143, ask for Maria Quillfeather at 12 Nowhere Street"
        " and quote 900-12-3456 or 4111 1111 1111 1111 from 192.0.2.7."
    )
    assert collect_sorted_by_id(tagger.redact(documents(spark, [text])), "text") == [
        "é😀 write to <email> or call <phone>, ask for <name> at <address> and quote <ssn> or <card> from <ip>."
    ]


def test_no_false_positives_on_pii_like_text(tagger):
    text = "Licensed under the General Public License, version 3."
    text += " On 2021-03-04 release 2.0 cost $1,200.50. The The The end"
    assert tagger.tag(pa.array([text, random_prose(random.Random(7), 5_000)])) == [
        [],
        [],
    ]


def test_scan_handles_edge_cases(spark, tagger):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 100_000 + " b@example.org",
        "Word " * 3_000,
        "1." + "0" * 9_000 + ".3.4",
    ]
    actual = collect_sorted_by_id(
        tagger.scan(with_conflicting_columns(documents(spark, texts), "spans")), "spans"
    )
    assert [[tuple(span.values()) for span in spans] for spans in actual] == [
        *([] for _ in EDGE_CASE_TEXTS),
        [("email", 100_001, 100_014)],
        [],
        [("ip", 0, 9_006)],
    ]
    assert tagger.scan(documents(spark, [])).count() == 0


def test_untrained_tagger_returns_only_pattern_matches(spark):
    untrained = fit_pii_tagger(bootstrap_examples(documents(spark, [])))
    assert untrained.find(pa.array(["(202) 555-0143", "192.0.2.7"]))[0] == [
        [],
        [("ip", 0, 9)],
    ]
