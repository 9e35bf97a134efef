"""All keys, tokens and passwords in this file are synthetic test data."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.secret_scan import (
    KEY_ALPHABETS,
    SECRET_PATTERNS,
    bootstrap_samples,
    fit_secret_scanner,
)
from farelake.llm.spans import match_patterns
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_df,
    random_prose,
    with_conflicting_columns,
)

RANDOM_KEY = "q7Zp2LxV9mKd4RtB8wYcN3hF"


def plain_matches(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner(spark):
    rng = random.Random(2)
    texts = [random_prose(rng, 400) for _ in range(80)]
    return fit_secret_scanner(
        bootstrap_samples(
            with_conflicting_columns(documents(spark, [*texts, None, ""]), "word")
        )
    )


_TEXT_FRAGMENTS = [
    "Token",
    "api_KEY",
    "to\u212aen",
    "passwd",
    "=",
    " : ",
    '"',
    "'",
    " ",
    "é😀",
]
_TEXT_FRAGMENTS += ["AKIA", "A1B2C3", "0a1b2c3d4e5f6a7b", "x"]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=14).map("".join), max_size=4
    )
)
def test_patterns_match_reference_regexes(texts):
    assert match_patterns(pa.array(texts, pa.string()), SECRET_PATTERNS) == [
        plain_matches(text) for text in texts
    ]


def test_detects_unseen_random_keys(scanner):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in KEY_ALPHABETS
        for _ in range(100)
    ]
    assert (scanner.evidence(pa.array(keys)) >= scanner.threshold).mean() > 0.97


def test_no_false_positives_on_unseen_identifiers_and_prose(scanner):
    identifiers = """getCustomerInvoiceTotal MAX_RETRY_BACKOFF_SECONDS /usr/share/doc/libraries/readme
        quarterly-earnings-forecast-2024 AbstractSingletonProxyFactoryBean Donaudampfschifffahrtsgesellschaft
        -------------------------------- 20240131235959000 internationalization"""
    assert scanner.find(
        pa.array([identifiers, random_prose(random.Random(4), 20_000)])
    ) == [[], []]


def test_spans_use_code_point_offsets_and_include_pattern_matches(spark, scanner):
    texts = [f"é😀 {RANDOM_KEY}", f"{RANDOM_KEY[::-1]} token={RANDOM_KEY}"]
    actual = collect_sorted_by_id(scanner.scan(documents(spark, texts)), "spans")
    assert [[tuple(span.values()) for span in spans] for spans in actual] == [
        [("random", 3, 27)],
        [("random", 0, 24), ("assign", 25, 55)],
    ]


def test_redact_merges_overlapping_spans(spark, scanner):
    texts = [f'ñ secret = "{"ab12" * 10}" and {RANDOM_KEY}.', "nothing here", None]
    assert collect_sorted_by_id(scanner.redact(documents(spark, texts)), "text") == [
        'ñ <secret>" and <secret>.',
        "nothing here",
        "",
    ]


def test_scan_handles_edge_cases(spark, scanner):
    actual = collect_sorted_by_id(
        scanner.scan(
            with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "spans")
        ),
        "spans",
    )
    expected = [plain_matches(text or "") for text in EDGE_CASE_TEXTS]
    assert [[tuple(span.values()) for span in spans] for spans in actual] == expected
    assert scanner.scan(documents(spark, [])).count() == 0


def test_untrained_scanner_returns_only_pattern_matches(spark):
    untrained = fit_secret_scanner(
        make_df(
            spark, "sample string, is_secret boolean", [(None, True), ("abc", None)]
        )
    )
    assert untrained.find(pa.array([RANDOM_KEY, "passwd=12345678"])) == [
        [],
        [("assign", 0, 15)],
    ]
