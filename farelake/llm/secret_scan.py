"""Detect passwords, keys and tokens in text.

Regex patterns match the well-known formats. For the rest, two character-level Markov chains are trained on labelled
samples: one on random strings and one on ordinary identifiers. A token is flagged as a secret if it is far more likely
under the random-string model.
"""

import random
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import (
    build_byte_mask,
    byte_to_char_offsets,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sorted_distinct,
    get_utf8_buffers,
)
from farelake.llm.frames import bounded_sample, text_or_empty, with_arrow_columns
from farelake.llm.shipping import ship_library
from farelake.llm.spans import (
    SPANS_TYPE,
    Pattern,
    Span,
    add_uncovered_spans,
    match_patterns,
    redact,
)

SECRET_PATTERNS = (
    Pattern(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        hint=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]""",
        check=lambda match: len(match[2]) >= 8,
    ),
    Pattern(
        "access", r"AKIA[A-Z0-9]+", hint="AKIA", check=lambda match: len(match[0]) >= 16
    ),
    Pattern("hex", r"[0-9a-f]{32,}", hint="[0-9a-f]{32}"),
)

TOKEN_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
MIN_TOKEN_LENGTH = 16

# Alphabets used by key generators: hexadecimal, base32, base36, base62, and standard and URL-safe base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
# Common words in source code and URLs, so the model learns such identifiers even from a prose-only corpus.
CODE_WORDS = """
    abstract account action adapter address application array attribute authentication background batch block buffer
    build cache callback channel check class client collection column command component config connection content
    context controller count create current data database default delete directory display document download element
    engine entry environment error event exception execute export factory field file filter find folder format function
    get global group handler header height helper http image implementation import index information input instance
    interface international item java json key layout length library limit list listener load local manager maximum
    memory message method minimum model module name network notification number object offset option output package page
    parameter path policy process product project property provider public query queue read registry remove report
    repository request resource response result row schema search security service session set settings size source
    standard start state static storage stream string struct support system table target template test thread timeout
    transaction type update user utility validate value version view width window with worker write
""".split()

_NUM_SYMBOLS = len(TOKEN_CHARACTERS) + 1
# Minimum number of trigrams needed to flag a secret, however rare they are in identifiers.
_MIN_INFORMATIVE_TRIGRAMS = 4
_SMOOTHING_COUNT = 8.0
_INTERPOLATION_WEIGHTS = (0.05, 0.25, 0.7)


def _encode_trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the ID of the trigram ending at each byte. Symbol 0 is an out-of-alphabet byte or leading padding."""
    byte_to_symbol = np.zeros(256, np.int64)
    byte_to_symbol[list(TOKEN_CHARACTERS.encode())] = np.arange(1, _NUM_SYMBOLS)
    symbols = byte_to_symbol[data]
    positions = np.arange(len(data)) - offsets[offsets_to_segment_ids(offsets)]
    return (
        np.roll(symbols, 2) * (positions >= 2) * _NUM_SYMBOLS
        + np.roll(symbols, 1) * (positions >= 1)
    ) * _NUM_SYMBOLS + symbols


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate second-order log probabilities from trigram counts, interpolating lower orders for rare contexts."""
    trigram_counts = counts.reshape(_NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS)
    estimate = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    mixture = 0
    for ngram_counts, weight in zip(
        (trigram_counts.sum((0, 1)), trigram_counts.sum(0), trigram_counts),
        _INTERPOLATION_WEIGHTS,
    ):
        estimate = (ngram_counts + _SMOOTHING_COUNT * estimate) / (
            ngram_counts.sum(-1, keepdims=True) + _SMOOTHING_COUNT
        )
        mixture = mixture + weight * estimate
    return np.log(mixture).ravel()


@dataclass(frozen=True)
class SecretScanner:
    """Detector that flags a token as a secret when the sum of its trigram log-likelihood ratios reaches ``threshold``."""

    log_ratios: np.ndarray
    threshold: float

    def evidence(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's log-likelihood ratio of random string to identifier, in nats.

        Trigrams are deduplicated per token, so separator lines or padding that repeat one rare character do not
        accumulate a high score.
        """
        return self._evidence(*get_utf8_buffers(tokens))

    def _evidence(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        num_trigrams = len(self.log_ratios)
        token_indices, trigram_ids = np.divmod(
            sorted_distinct(
                offsets_to_segment_ids(offsets) * num_trigrams
                + _encode_trigrams(data, offsets)
            ),
            num_trigrams,
        )
        return np.bincount(
            token_indices, self.log_ratios[trigram_ids], len(offsets) - 1
        )

    def find(self, texts: pa.Array) -> list[list[Span]]:
        spans = match_patterns(texts, SECRET_PATTERNS)
        data, offsets = get_utf8_buffers(texts)
        starts, sizes = _find_candidate_tokens(data, offsets)
        is_secret = (
            self._evidence(data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))
            >= self.threshold
        )
        byte_ranges = np.column_stack([starts, starts + sizes])[is_secret]
        row_bounds = np.searchsorted(byte_ranges[:, 0], offsets)
        for row in np.flatnonzero(np.diff(row_bounds)):
            row_byte_ranges = (
                byte_ranges[row_bounds[row] : row_bounds[row + 1]] - offsets[row]
            )
            char_ranges = byte_to_char_offsets(
                data[offsets[row] : offsets[row + 1]], row_byte_ranges
            ).tolist()
            spans[row] = add_uncovered_spans(
                spans[row], (("random", start, end) for start, end in char_ranges)
            )
        return spans

    def scan(self, documents_df: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``spans`` column with all :data:`SECRET_PATTERNS` matches and model-only detections (kind ``random``).

        Spans are sorted by start offset, with ties broken by pattern order. Null and empty texts have no spans.
        """
        return with_arrow_columns(
            documents_df,
            lambda texts: [self.find(texts)],
            [text_or_empty(text)],
            f"spans {SPANS_TYPE}",
        )

    def redact(
        self, documents_df: DataFrame, text: str = "text", placeholder: str = "<secret>"
    ) -> DataFrame:
        """Replace every secret in the text column with ``placeholder``. Nulls become empty strings."""

        def redact_batch(texts: pa.Array) -> list[pa.Array]:
            return [redact(texts, self.find(texts), placeholder)]

        return with_arrow_columns(
            documents_df, redact_batch, [text_or_empty(text)], f"`{text}` string"
        )


def _find_candidate_tokens(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and size of each run of token characters that is long enough to be a key."""
    is_token_char = build_byte_mask(TOKEN_CHARACTERS.encode())[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_token_char[1:] != is_token_char[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    sizes = np.diff(boundaries)
    is_candidate = (sizes >= MIN_TOKEN_LENGTH) & is_token_char[starts]
    return starts[is_candidate], sizes[is_candidate]


def fit_secret_scanner(samples_df: DataFrame, threshold: float = 12.0) -> SecretScanner:
    """Train both Markov chains on the ``sample`` and ``is_secret`` columns, ignoring rows where either is null.

    Only the counts are collected to the driver, at most two for each of the 67³ trigrams. With no samples, the
    chains are identical and only the patterns detect secrets.
    """
    ship_library(samples_df.sparkSession)
    num_trigrams = _NUM_SYMBOLS**3

    def count_partition_trigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * num_trigrams, np.int64)
        for batch in batches:
            data, offsets = get_utf8_buffers(batch["sample"])
            byte_labels = batch["is_secret"].to_numpy(zero_copy_only=False)[
                offsets_to_segment_ids(offsets)
            ]
            np.add.at(
                counts, byte_labels * num_trigrams + _encode_trigrams(data, offsets), 1
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partition_counts_df = (
        samples_df.select("sample", "is_secret")
        .dropna()
        .mapInArrow(count_partition_trigrams, "cell long, count long")
    )
    totals = (
        partition_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(2 * num_trigrams)
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    identifier_log_probs, secret_log_probs = map(
        _log_probabilities, counts.reshape(2, num_trigrams)
    )
    log_ratios = np.minimum(
        secret_log_probs - identifier_log_probs, threshold / _MIN_INFORMATIVE_TRIGRAMS
    )
    return SecretScanner(log_ratios.astype(np.float32), threshold)


def bootstrap_samples(
    documents_df: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    max_documents: int = 1_000,
) -> DataFrame:
    """Generate labelled samples for an unlabelled corpus from the words in up to ``max_documents`` documents.

    Each distinct word yields two negative samples (the word itself and a synthetic identifier containing it) and one
    positive sample (a random string that mimics a generated key).
    """

    def generate_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            samples = []
            for word in batch["word"].to_pylist():
                rng = random.Random(word)
                synthetic_secret = "".join(
                    rng.choices(
                        rng.choice(KEY_ALPHABETS), k=rng.randint(MIN_TOKEN_LENGTH, 64)
                    )
                )
                samples += [word, _generate_identifier(word, rng), synthetic_secret]
            labels = pa.array([False, False, True] * len(batch), pa.bool_())
            yield pa.record_batch(
                {"sample": pa.array(samples, pa.string()), "is_secret": labels}
            )

    ship_library(documents_df.sparkSession)
    sampled_df = bounded_sample(documents_df.select(key, text), max_documents, key)
    words_df = sampled_df.select(
        F.explode(
            F.regexp_extract_all(text, F.lit(r"\b[A-Za-z][a-z]{2,29}\b"), 0)
        ).alias("word")
    )
    return words_df.distinct().mapInArrow(
        generate_samples, "sample string, is_secret boolean"
    )


def _generate_identifier(word: str, rng: random.Random) -> str:
    parts = rng.choices(CODE_WORDS, k=rng.randint(1, 3))
    parts.insert(rng.randint(0, len(parts)), word.lower())
    if rng.random() < 0.3:
        parts.append(
            rng.choice(["", "v", "x"])
            + str(rng.randrange(10 ** rng.choice([1, 2, 4, 8, 16])))
        )
    convert_case, separator = rng.choice(
        [
            (str.title, ""),
            (str.upper, "_"),
            (str.title, "_"),
            *((str.lower, char) for char in "_-/"),
        ]
    )
    return separator.join(map(convert_case, parts))
