"""A semi-Markov conditional random field, which labels whole segments instead of single tokens.

See Sarawagi and Cohen, "Semi-Markov Conditional Random Fields for Information Extraction" (NIPS 2004). The Viterbi and
forward-backward passes are vectorised over all sequences in a batch.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from farelake.llm.arrays import log_sum_exp, sizes_to_offsets, offsets_to_segment_ids
from farelake.llm.descent import feature_gradient

OUTSIDE_LABEL = 0
_LOG_ZERO = -1e9
_PRIOR_SCORE = -3.0


class Lattice:
    """Candidate segments, each defined by its first token, its length in tokens and a row of feature indices.

    A token not covered by any candidate must have the outside label, so runs of covered tokens are independent
    sequences. Token boundaries are numbered consecutively across sequences: ``starts`` and ``ends`` hold the candidate
    boundaries, and ``firsts`` and ``lasts`` hold the sequence boundaries.
    """

    def __init__(
        self, first_tokens: np.ndarray, lengths: np.ndarray, features: np.ndarray
    ):
        self.lengths, self.features = lengths, features
        num_positions = (first_tokens + lengths).max(initial=0) + 1
        coverage = np.cumsum(
            np.bincount(first_tokens, minlength=num_positions)
            - np.bincount(first_tokens + lengths, minlength=num_positions)
        )
        run_starts, run_ends = (
            np.flatnonzero(np.diff(coverage > 0, prepend=False)).reshape(-1, 2).T
        )
        offsets = sizes_to_offsets(run_ends - run_starts + 1)
        self.firsts = offsets[:-1]
        self.lasts = offsets[1:] - 1
        self.sequence_of = offsets_to_segment_ids(offsets)
        self.starts = (
            first_tokens
            + (self.firsts - run_starts)[
                np.searchsorted(run_starts, first_tokens, "right") - 1
            ]
        )
        self.ends = self.starts + lengths
        self.steps = np.arange(1, lengths.max(initial=1) + 1)


@dataclass(frozen=True)
class SemiCrf:
    """A semi-Markov CRF with feature weights and label transition scores.

    Label 0 is :data:`OUTSIDE_LABEL`, which covers one token and scores 0. ``weights`` has a column for each other label.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, num_entity_types: int) -> "SemiCrf":
        """Create a zero-initialised model that predicts no entities."""
        return cls(
            np.zeros((num_features, num_entity_types), np.float32),
            np.zeros((num_entity_types + 1, num_entity_types + 1)),
        )

    def segment_scores(self, lattice: Lattice) -> np.ndarray:
        return sum(
            (self.weights[feature_ids] for feature_ids in lattice.features.T),
            _PRIOR_SCORE,
        )

    def decode(self, lattice: Lattice) -> np.ndarray:
        """Return each candidate's label on the Viterbi path, or :data:`OUTSIDE_LABEL` if it is not on that path."""
        scores_by_end = _build_score_table(
            lattice, lattice.ends, self.segment_scores(lattice)
        )
        exit_scores, entry_scores = _run_lattice_pass(
            lattice, scores_by_end, self.transitions, lattice.firsts, 1, np.max
        )
        best_labels = np.zeros(scores_by_end.shape[:2], np.int64)
        positions = lattice.lasts
        next_labels = np.full(len(lattice.lasts), OUTSIDE_LABEL)
        while len(positions):
            labels = (exit_scores[positions] + self.transitions.T[next_labels]).argmax(
                1
            )
            length_idx = (
                entry_scores[positions[:, None] - lattice.steps, labels[:, None]]
                + scores_by_end[positions, :, labels]
            ).argmax(1)
            best_labels[positions, length_idx] = labels
            positions = positions - lattice.steps[length_idx]
            is_active = positions > lattice.firsts[lattice.sequence_of[positions]]
            positions = positions[is_active]
            next_labels = labels[is_active]
        return best_labels[lattice.ends, lattice.lengths - 1]

    def marginals(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's marginal probability per entity type, and the expected transition counts."""
        scores = self.segment_scores(lattice)
        scores_by_end = _build_score_table(lattice, lattice.ends, scores)
        scores_by_start = _build_score_table(lattice, lattice.starts, scores)
        alpha, alpha_entry = _run_lattice_pass(
            lattice, scores_by_end, self.transitions, lattice.firsts, 1, log_sum_exp
        )
        beta, beta_exit = _run_lattice_pass(
            lattice, scores_by_start, self.transitions.T, lattice.lasts, -1, log_sum_exp
        )
        log_z = alpha_entry[lattice.lasts, OUTSIDE_LABEL][lattice.sequence_of]
        segment_probs = np.exp(
            alpha_entry[lattice.starts, 1:]
            + scores
            + beta_exit[lattice.ends, 1:]
            - log_z[lattice.starts, None]
        )
        return segment_probs, np.exp(
            alpha[:, :, None] + self.transitions + beta[:, None] - log_z[:, None, None]
        ).sum(0)

    def gradients(
        self, lattice: Lattice, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and transition gradients of the negative log-likelihood of ``labels``.

        ``labels`` must be in the format returned by :meth:`decode`.
        """
        segment_errors, transition_errors = self.marginals(lattice)
        gold_idx = np.flatnonzero(labels)
        segment_errors[gold_idx, labels[gold_idx] - 1] -= 1
        prev_labels, next_labels, coverage_deltas = np.zeros(
            (3, len(lattice.sequence_of)), np.int64
        )
        prev_labels[lattice.ends[gold_idx]] = next_labels[lattice.starts[gold_idx]] = (
            labels[gold_idx]
        )
        np.add.at(coverage_deltas, lattice.starts[gold_idx] + 1, 1)
        np.add.at(coverage_deltas, lattice.ends[gold_idx], -1)
        is_transition = np.cumsum(coverage_deltas) == 0
        np.add.at(
            transition_errors,
            (prev_labels[is_transition], next_labels[is_transition]),
            -1,
        )
        return (
            feature_gradient(lattice.features, segment_errors, self.weights),
            transition_errors,
        )


def _build_score_table(
    lattice: Lattice, boundaries: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Build a table of segment scores indexed by boundary (start or end), length and label."""
    score_table = np.full(
        (len(lattice.sequence_of), len(lattice.steps), scores.shape[1] + 1),
        _LOG_ZERO,
        np.float32,
    )
    score_table[:, 0, OUTSIDE_LABEL] = 0
    score_table[boundaries, lattice.lengths - 1, 1:] = scores
    return score_table


def _run_lattice_pass(
    lattice: Lattice,
    score_table: np.ndarray,
    transitions: np.ndarray,
    origins: np.ndarray,
    direction: int,
    reduce_fn: Callable,
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate the scores of all segmentations from ``origins`` to each boundary using ``reduce_fn``.

    The first result is indexed by the label of the segment completed at the boundary, and the second by the label of
    the next segment in the direction of the pass.
    """
    exit_scores, entry_scores = np.full(
        (2, len(score_table), len(transitions)), _LOG_ZERO
    )
    exit_scores[origins, OUTSIDE_LABEL], entry_scores[origins] = (
        0,
        transitions[OUTSIDE_LABEL],
    )
    positions = origins
    remaining = lattice.lasts - lattice.firsts
    while len(positions):
        positions = positions + direction
        exit_scores[positions] = reduce_fn(
            entry_scores.take(
                positions[:, None] - direction * lattice.steps, 0, mode="clip"
            )
            + score_table[positions],
            1,
        )
        entry_scores[positions] = reduce_fn(
            exit_scores[positions, :, None] + transitions, 1
        )
        positions = positions[remaining > 1]
        remaining = remaining[remaining > 1] - 1
    return exit_scores, entry_scores
