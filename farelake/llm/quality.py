"""A quality classifier: kernel ridge regression over document statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, "Random Features for Large-Scale Kernel Machines", 2007) approximate a
Gaussian kernel. This reduces training to a small linear system whose terms are summed per partition. Isotonic
regression then calibrates the ridge scores into probabilities.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import (
    NON_WHITESPACE_BYTES,
    TokenizedBatch,
    offsets_to_segment_ids,
    run_start_mask,
    sum_segments,
    splitmix64_mix,
    sorted_distinct,
)
from farelake.llm.frames import get_num_tasks, text_or_empty, with_arrow_columns
from farelake.operators.joins import prefilter_by_broadcast
from farelake.workspace import materialize_to_parquet

# Byte classes whose relative frequencies are measured per text. Other bytes are mostly lower-case or non-ASCII letters.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "full_stops": ".",
    "pauses": ",;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
}
WORD_STATISTICS = (
    "log_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "echoed_words",
    "repeated_pairs",
    "repeated_phrases",
)
STATISTICS = (*BYTE_CLASSES, *WORD_STATISTICS)

NUM_FOLDS = 4
CALIBRATION_BINS = 200
EXAMPLES_PER_TASK = 20_000
MAX_AGGREGATION_TASKS = 1_000
_MAX_Z_SCORE = 4.0
_HASH_BITS = 40


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`STATISTICS` per text. Needs no dictionary, only whitespace-delimited words."""
    words = TokenizedBatch(texts, NON_WHITESPACE_BYTES)
    class_by_byte = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(BYTE_CLASSES.values(), 1):
        class_by_byte[list(chars.encode())] = class_id
    class_ids = class_by_byte[words.data]
    positions = np.flatnonzero(class_ids > 0)
    flat_indices = (
        offsets_to_segment_ids(np.searchsorted(positions, words.text_offsets))
        * len(BYTE_CLASSES)
        + class_ids[positions]
        - 1
    )
    class_counts = np.bincount(
        flat_indices, minlength=len(texts) * len(BYTE_CLASSES)
    ).reshape(len(texts), -1)
    class_ratios = class_counts / np.maximum(np.diff(words.text_offsets), 1)[:, None]
    return np.column_stack([np.sqrt(class_ratios), *_compute_word_statistics(words)])


def _compute_word_statistics(words: TokenizedBatch) -> list[np.ndarray]:
    inverse_counts = 1 / np.maximum(words.counts, 1)
    lengths = words.ends - words.starts
    text_ids = offsets_to_segment_ids(words.offsets)
    keys = text_ids << _HASH_BITS | words.ids
    sorted_keys = np.sort(keys)
    run_starts = np.flatnonzero(run_start_mask(sorted_keys))
    max_repeats = np.zeros(len(inverse_counts), np.int64)
    np.maximum.at(
        max_repeats,
        text_ids[run_starts],
        np.diff(run_starts, append=len(sorted_keys)) - 1,
    )
    return [
        np.log1p(words.counts),
        np.log1p(sum_segments(lengths, words.offsets) * inverse_counts),
        sum_segments(lengths <= 3, words.offsets) * inverse_counts,
        np.bincount(text_ids[run_starts], minlength=len(inverse_counts))
        * inverse_counts,
        max_repeats * inverse_counts,
        sum_segments(~run_start_mask(keys), words.offsets) * inverse_counts,
        _count_repeated_ngrams(words, text_ids, 2) * inverse_counts,
        _count_repeated_ngrams(words, text_ids, 4) * inverse_counts,
    ]


def _count_repeated_ngrams(
    words: TokenizedBatch, text_ids: np.ndarray, width: int
) -> np.ndarray:
    """Count the n-grams of ``width`` words in each text that duplicate an earlier one."""
    num_ngrams = max(len(text_ids) - width + 1, 0)
    hashes = np.zeros(num_ngrams, np.int64)
    for shift in range(width):
        hashes = hashes * 0x100000001B3 + words.ids[shift : shift + num_ngrams]
    keys = text_ids[:num_ngrams] << _HASH_BITS | (
        splitmix64_mix(hashes) >> np.uint64(64 - _HASH_BITS)
    ).astype(np.int64)
    distinct_keys = sorted_distinct(
        keys[text_ids[:num_ngrams] == text_ids[width - 1 :]]
    )
    return np.maximum(words.counts - width + 1, 0) - np.bincount(
        distinct_keys >> _HASH_BITS, minlength=len(words.counts)
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose dot products approximate a Gaussian kernel, followed by a bias term of 1."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        # Clip outliers, because a Gaussian kernel cannot extrapolate far from the training data.
        z_scores = np.clip(
            (statistics - self.centre) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            self.frequencies.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the isotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    curve_scores: np.ndarray
    curve_probabilities: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        ridge_scores = self.features(compute_text_statistics(texts)) @ self.weights
        return np.interp(
            ridge_scores, self.curve_scores, self.curve_probabilities
        ).round(9)

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if the score is at least 0.5.

        Scores depend only on the text. Null and empty texts are scored normally, with all their statistics at 0.
        """
        scored = with_arrow_columns(
            documents,
            lambda texts: [self.probabilities(texts)],
            [text_or_empty(text)],
            "score double",
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    num_frequencies: int = 192,
    bandwidth: float = 5.0,
    l2_penalty: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Train on every document labelled 0 or 1 in ``labels``; other labels and null keys are ignored.

    ``bandwidth`` is the kernel width in standard deviations of the statistics. Calibration uses out-of-fold scores.
    Duplicate label rows each count as an example. Without labels, all scores are 0.5.
    """
    valid_labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    texts = prefilter_by_broadcast(
        documents.select(F.col(key).alias("key"), text_or_empty(text).alias("text")),
        valid_labels.select("key"),
    )
    output_schema = ", ".join(f"{name} double" for name in STATISTICS)
    statistics = with_arrow_columns(
        texts,
        lambda batch: compute_text_statistics(batch).T,
        [F.col("text")],
        output_schema,
    )
    fold = F.pmod(F.xxhash64("key"), F.lit(NUM_FOLDS)).alias("fold")
    examples = materialize_to_parquet(
        statistics.join(valid_labels, "key").select(fold, "label", *STATISTICS)
    )

    num_examples, means, stddevs = examples.agg(
        F.count("*"),
        F.array(*(F.coalesce(F.avg(name), F.lit(0.0)) for name in STATISTICS)),
        F.array(*(F.greatest(F.stddev_pop(name), F.lit(0.05)) for name in STATISTICS)),
    ).first()
    directions = np.random.default_rng(seed).normal(
        size=(len(STATISTICS), num_frequencies)
    )
    features = FourierFeatures(
        np.array(means), np.array(stddevs), directions / bandwidth
    )
    if not num_examples:
        return QualityModel(
            features, np.zeros(features.size), np.zeros(1), np.full(1, 0.5)
        )

    examples = examples.repartition(
        min(get_num_tasks(num_examples, EXAMPLES_PER_TASK), MAX_AGGREGATION_TASKS)
    )
    fold_equations = _compute_normal_equations(examples, features)
    total = fold_equations.sum(0)
    out_of_fold_weights = np.stack(
        [_solve_ridge(total - held_out, l2_penalty) for held_out in fold_equations]
    )
    return QualityModel(
        features,
        _solve_ridge(total, l2_penalty),
        *_calibrate(examples, features, out_of_fold_weights),
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Return the documents that the model classifies as high quality, unchanged."""
    nested = documents.select(
        F.struct("*").alias("document"), F.col(text).alias("text")
    )
    return model.score(nested).filter("predicted = 1").select("document.*")


def _unpack_batch(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    statistics = np.column_stack([batch[name].to_numpy() for name in STATISTICS])
    return batch["fold"].to_numpy(), features(statistics), batch["label"].to_numpy()


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute ``[X'X | X'y]`` per fold. Each partition emits partial sums, which one task per equation merges."""
    shape = (features.size, NUM_FOLDS, features.size + 1)
    schema = "equation long, terms array<double>"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            folds, inputs, targets = _unpack_batch(batch, features)
            for fold in range(NUM_FOLDS):
                in_fold = folds == fold
                sums[:, fold] += inputs[in_fold].T @ np.column_stack(
                    [inputs[in_fold], targets[in_fold]]
                )
        yield pa.record_batch(
            {"equation": np.arange(shape[0]), "terms": list(sums.reshape(shape[0], -1))}
        )

    def sum_equation(partial_sums: pa.Table) -> pa.Table:
        terms = (
            partial_sums["terms"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(partial_sums), -1)
        )
        return pa.table(
            {"equation": partial_sums["equation"][:1], "terms": [terms.sum(0)]}
        )

    summed = (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("equation")
        .applyInArrow(sum_equation, schema)
    )
    terms = (
        summed.toArrow()
        .sort_by("equation")["terms"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
    return terms.reshape(shape).swapaxes(0, 1)


def _solve_ridge(equations: np.ndarray, l2_penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + l2_penalty * np.eye(len(equations)), equations[:, -1]
    )


def _calibrate(
    examples: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate all out-of-fold scores into a fixed number of bins and fit the isotonic calibration curve to them."""

    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds, inputs, targets = _unpack_batch(batch, features)
            yield pa.record_batch(
                {
                    "score": np.clip(
                        (inputs * out_of_fold_weights[folds]).sum(1), -0.5, 1.5
                    ),
                    "label": targets,
                }
            )

    scores = examples.mapInArrow(score_out_of_fold, "score double, label double")
    bins = scores.groupBy(F.floor(F.col("score") * CALIBRATION_BINS / 2))
    totals = bins.agg(F.sum("score"), F.sum("label"), F.count("*"))
    _, score_sums, label_sums, counts = np.array(sorted(totals.collect()), float).T
    return fit_isotonic_regression(score_sums, label_sums, counts)


def fit_isotonic_regression(
    score_sums: np.ndarray, label_sums: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm (PAVA) on the bins and return each pool's mean score and mean label."""
    pools = []
    for pool in np.column_stack([score_sums, label_sums, counts]):
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, label_sums, counts = np.array(pools).T
    return score_sums / counts, label_sums / counts
