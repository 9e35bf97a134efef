"""Find candidate PII segments in a batch of texts and extract their span-level features."""

import re
import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from farelake.llm.arrays import sizes_to_offsets, concat_ranges, splitmix64_mix
from farelake.llm.semi_crf import Lattice
from farelake.llm.spans import prefilter_texts

MAX_ENTITY_TOKENS = 10
NUM_FEATURES = 1 << 17

# Honorifics and common given names in English, German, French and Spanish. Used as model features, not as rules.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra")
GIVEN_NAMES = """
    Alice Ana Andrea Andreas Anna Antonio Barbara Camille Carlos Carmen Catherine Charles Claire Daniel David Elena
    Elizabeth Emily Emma François Hans Isabel James Jane Javier Jean Jennifer John José Juan Julia Jürgen Karen Klaus
    Laura Linda Louis Lucía Lukas Manuel Maria Marie Mark Martin Mary Michael Michel Monika Nathalie Nicolas Olivia
    Patricia Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William
""".split()

_TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\."
_TOKEN_PATTERN = re.compile(rf"({_TITLE_PATTERN}|\w+(?:[.%+@'/:-]\w+)*|\S)")
_CAPITALISED_PATTERN = regex.compile(r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)*\.?")
_ANCHOR_PREFILTER_PATTERN = rf"[0-9@]|[\[(]\s*(?i:at)\s*[\])]|(?:\p{{Lu}}\p{{Ll}}+|{_TITLE_PATTERN}) \p{{Lu}}\p{{Ll}}"
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
_CONTEXT_TOKENS = 2


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def luhn_sum(digits: Sequence[int]) -> int:
    """Return the Luhn sum, which is a multiple of 10 for a valid card number."""
    return sum(digits[::-2]) + sum(
        _LUHN_DOUBLED_DIGITS[digit] for digit in digits[-2::-2]
    )


def has_valid_octets(address: str) -> bool:
    """Return whether every dot-separated octet is at most 255."""
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in address.split(".")
    )


def find_candidate_segments(texts: pa.Array) -> tuple[Lattice, np.ndarray]:
    """Return a lattice of candidate segments, plus each segment's row index, start offset and end offset.

    A candidate is any segment of up to :data:`MAX_ENTITY_TOKENS` tokens that contains an anchor: a digit, ``@``,
    ``[at]``, or the second of two consecutive capitalised words. Every entity contains an anchor.
    """
    tokens = _TokenBatch(texts)
    anchor_cumsum = sizes_to_offsets(tokens.anchors())
    padding_cumsum = sizes_to_offsets(tokens.rows < 0)
    sizes = range(1, MAX_ENTITY_TOKENS + 1)
    starts_by_size = [
        np.flatnonzero(
            (anchor_cumsum[size:] > anchor_cumsum[:-size])
            & (padding_cumsum[size:] == padding_cumsum[:-size])
        )
        for size in sizes
    ]
    first_idx = np.concatenate(starts_by_size)
    lengths = np.repeat(sizes, list(map(len, starts_by_size)))
    locations = np.column_stack(
        [
            tokens.rows[first_idx],
            tokens.starts[first_idx],
            tokens.ends[first_idx + lengths - 1],
        ]
    )
    return (
        Lattice(
            first_idx,
            lengths,
            _extract_span_features(tokens.traits, first_idx, lengths),
        ),
        locations,
    )


class _TokenFeatures(NamedTuple):
    """Features of a single token, or feature arrays for a batch of tokens. Words and shapes are hashed."""

    word: int
    shape: int
    rough_shape: int
    capitalised: bool
    has_at_sign: bool
    digits: int
    luhn_as_last: int
    luhn_as_second_last: int


def _hash_string(name: str) -> int:
    return zlib.crc32(name.encode())


def _get_token_shape(token: str) -> str:
    if _CAPITALISED_PATTERN.fullmatch(token):
        return (
            "title"
            if token.rstrip(".") in TITLES
            else "given" if token in GIVEN_NAMES else "Aa"
        )
    if token.isalpha():
        return token if token in ("at", "dot") else "A" if token.isupper() else "a"
    if re.fullmatch(r"[0-9]+(?:\.[0-9]+){3}", token):
        return "ip" if has_valid_octets(token) else "dotted"
    if re.fullmatch("[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){7}", token):
        return "ip"
    if "@" in token[1:]:
        return "mailbox" if re.search(r"\.[^\W\d]{2,24}$", token) else "handle"
    return re.sub(
        "[0-9]",
        "9",
        re.sub(r"[^\W\d]+", lambda match: "A" if match[0].isupper() else "a", token),
    )


def _extract_token_features(token: str) -> _TokenFeatures:
    shape = _get_token_shape(token)
    digits = extract_digits(token)
    return _TokenFeatures(
        word=_hash_string(re.sub("[0-9]", "9", token.lower())),
        shape=_hash_string(shape),
        rough_shape=_hash_string(
            re.sub("9+", "9", shape) + "0" * token.startswith("0")
        ),
        capitalised=shape in ("title", "given", "Aa"),
        has_at_sign="@" in token,
        digits=len(digits),
        luhn_as_last=luhn_sum(digits) if digits else 0,
        luhn_as_second_last=luhn_sum([*digits, 0]) if digits else 0,
    )


class _TokenBatch:
    """Tokens of the texts that may contain an anchor. Texts are separated by empty padding tokens with row index -1."""

    def __init__(self, texts: pa.Array):
        tokens = [""] * _CONTEXT_TOKENS
        locations = [np.full((_CONTEXT_TOKENS, 4), -1)]
        for row, text in prefilter_texts(texts, _ANCHOR_PREFILTER_PATTERN):
            parts = _TOKEN_PATTERN.split(text)
            starts, ends = (
                np.cumsum(np.fromiter(map(len, parts), np.int64))[:-1].reshape(-1, 2).T
            )
            after_space = np.array(parts[:-1:2], object) == " "
            tokens += parts[1::2] + [""] * _CONTEXT_TOKENS
            locations += [
                np.column_stack([np.full(len(starts), row), starts, ends, after_space]),
                locations[0],
            ]
        self.rows, self.starts, self.ends, self._after_space = np.concatenate(
            locations
        ).T
        encoded = pa.array(tokens).dictionary_encode()
        vocab_features = np.array(
            [
                _extract_token_features(token)
                for token in encoded.dictionary.to_pylist()
            ],
            np.int64,
        )
        self.traits = _TokenFeatures(*vocab_features[encoded.indices.to_numpy()].T)

    def anchors(self) -> np.ndarray:
        def matches_any(*words: str) -> np.ndarray:
            return np.isin(self.traits.word, list(map(_hash_string, words)))

        is_capitalised = self.traits.capitalised > 0
        is_second_capitalised = (
            is_capitalised & np.roll(is_capitalised, 1) & (self._after_space > 0)
        )
        is_obfuscated_at = (
            matches_any("at")
            & np.roll(matches_any("[", "("), 1)
            & np.roll(matches_any("]", ")"), -1)
        )
        return (
            (self.traits.digits > 0)
            | (self.traits.has_at_sign > 0)
            | is_second_capitalised
            | is_obfuscated_at
        )


def _extract_span_features(
    features: _TokenFeatures, first_idx: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    next_idx = first_idx + lengths
    last_idx = next_idx - 1
    token_idx = concat_ranges(first_idx, lengths)

    def sum_per_span(values: np.ndarray) -> np.ndarray:
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[next_idx] - prefix_sums[first_idx]

    def hash_per_span(values: np.ndarray) -> np.ndarray:
        positional_hashes = splitmix64_mix(
            values[token_idx] << 8 | token_idx - np.repeat(first_idx, lengths)
        )
        return np.add.reduceat(positional_hashes, sizes_to_offsets(lengths)[:-1])

    parity = np.cumsum(features.digits) % 2
    luhn_sums = (
        sum_per_span(
            np.where(
                parity == end_parity,
                features.luhn_as_last,
                features.luhn_as_second_last,
            )
        )
        for end_parity in (1, 0)
    )
    digit_counts = np.minimum(sum_per_span(features.digits), 40)
    passes_luhn = (np.where(parity[last_idx], *luhn_sums) % 10 == 0) & (
        digit_counts >= 13
    )
    word = features.word
    shape = features.shape
    rough_shape = features.rough_shape
    span_rough_shape = hash_per_span(features.rough_shape)
    templates = [
        (lengths,),
        (hash_per_span(shape),),
        (span_rough_shape,),
        (span_rough_shape, digit_counts),
        (digit_counts, passes_luhn, sum_per_span(features.digits == 0) > 0),
        (rough_shape[first_idx], shape[last_idx]),
        (word[last_idx], lengths > 1, digit_counts > 0),
        (word[first_idx] == word[last_idx], lengths),
        (word[first_idx - 1], rough_shape[first_idx]),
        (word[first_idx - 2], word[first_idx - 1], rough_shape[first_idx]),
        (shape[first_idx - 1], rough_shape[first_idx]),
        (shape[last_idx], shape[next_idx]),
    ]
    return np.column_stack(
        [
            _hash_feature(template_id, components)
            for template_id, components in enumerate(templates)
        ]
    )


def _hash_feature(template_id: int, components: Sequence[np.ndarray]) -> np.ndarray:
    hashes = splitmix64_mix(np.array([template_id]))
    for component in components:
        hashes = splitmix64_mix(hashes + component.astype(np.uint64))
    return (hashes % np.uint64(NUM_FEATURES)).astype(np.int32)
