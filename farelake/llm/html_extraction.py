"""Extract the main text of web pages using a conditional random field (CRF) over each page's DOM tree.

Each node is labelled as boilerplate, content, or a wrapper around the article. Unary potentials score a node's states
from its features, and learned parent-child potentials couple it to its neighbours, so a long reader comment is dropped
with the comment section and a one-word paragraph is kept with the article. An upward and a downward pass of sum-product
message passing give exact marginals.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm import dom
from farelake.llm.arrays import log_sum_exp, sizes_to_offsets, offsets_to_segment_ids
from farelake.llm.descent import run_adagrad, feature_gradient
from farelake.llm.frames import bounded_sample, text_or_empty, with_arrow_columns

STATES = BOILERPLATE, CONTENT, WRAPPER = range(3)

# Tags with the same role share weights.
TAG_ROLES = {
    "other": (),
    "root": (dom.ROOT_TAG,),
    "text": (dom.TEXT_TAG,),
    "article": ("article",),
    "main": ("main",),
    "header": ("header",),
    "furniture": (
        "nav",
        "aside",
        "footer",
        "menu",
        "dialog",
        "form",
        "fieldset",
        "button",
        "label",
        "select",
        "svg",
    ),
    "title": ("h1",),
    "heading": ("h2", "h3", "h4", "h5", "h6"),
    "paragraph": ("p", "pre", "blockquote", "figcaption", "caption"),
    "list": ("ul", "ol", "dl", "table", "thead", "tbody", "tfoot", "tr"),
    "item": ("li", "dt", "dd", "td", "th"),
}
_ROLE_IDS = {name: role_id for role_id, name in enumerate(TAG_ROLES)}
_ROLE_ID_BY_TAG = {
    tag: _ROLE_IDS[name] for name, tags in TAG_ROLES.items() for tag in tags
}
_VALUES_PER_TEMPLATE = 16
_NUM_FEATURE_TEMPLATES = 17
_MIN_BODY_CHARS = 50
_TYPICAL_CHILD_COUNT = 8
_PAGES_PER_BATCH = 50


class DomTreeBatch:
    """The DOM trees of a batch of pages, concatenated so that processing each level is vectorised across pages."""

    def __init__(self, pages: Sequence[str]):
        trees = [dom.parse(page) for page in pages]

        def concat_field(name: str) -> list:
            return list(chain.from_iterable(getattr(tree, name) for tree in trees))

        self.offsets = sizes_to_offsets([len(tree.parents) for tree in trees])
        self.roots = self.offsets[offsets_to_segment_ids(self.offsets)]
        self.parents = np.array(concat_field("parents"), np.int64) + self.roots
        self.texts = concat_field("texts")
        depths = np.array(concat_field("depths"), np.int64)
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )[1:]
        # Scale a node's own features with its child count, or many weak messages from children would outweigh them.
        self.emphasis = np.maximum(
            np.bincount(self.parents, minlength=len(depths)) / _TYPICAL_CHILD_COUNT, 1
        )[:, None]
        roles = np.array(
            [_ROLE_ID_BY_TAG.get(tag, 0) for tag in concat_field("tags")], np.int64
        )
        self.features = self._features(
            roles,
            np.array(concat_field("hints"), np.int64),
            np.array(concat_field("link_chars"), np.int64),
        )

    def beneath(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        totals = values.astype(np.int64)
        for nodes in reversed(self.levels):
            np.add.at(totals, self.parents[nodes], totals[nodes])
        return totals

    def _relation(self, is_marked: np.ndarray) -> np.ndarray:
        """Encode each node's relation to the marked nodes.

        The codes are 0 (none on the page), 1 (marked itself), 2 (descendant), 3 (ancestor) and 4 (any other node).
        """
        contains_marked = self.beneath(is_marked) > 0
        is_descendant = np.zeros(len(is_marked), bool)
        for nodes in self.levels:
            is_descendant[nodes] = (
                is_descendant[self.parents[nodes]] | is_marked[self.parents[nodes]]
            )
        return np.select(
            [~contains_marked[self.roots], is_descendant, is_marked, contains_marked],
            [0, 2, 1, 3],
            4,
        )

    def _innermost(self, is_marked: np.ndarray) -> np.ndarray:
        """Return a mask of the marked nodes that have no marked descendants."""
        return is_marked & (self.beneath(is_marked) == 1)

    def _features(
        self, role: np.ndarray, hint: np.ndarray, link_chars: np.ndarray
    ) -> np.ndarray:
        node_chars = np.fromiter(map(len, self.texts), np.int64)
        subtree_chars = self.beneath(node_chars)
        subtree_link_chars = self.beneath(link_chars)
        non_link_chars = subtree_chars - subtree_link_chars
        length_bin = np.digitize(subtree_chars, [1, 8, 20, 50, 120, 300, 1000])
        link_density_bin = np.digitize(
            subtree_link_chars / np.maximum(subtree_chars, 1), [0.01, 0.25, 0.5, 0.9]
        )
        text_fraction_bin = np.digitize(
            non_link_chars / np.maximum(non_link_chars[self.roots], 1),
            [0.03, 0.1, 0.3, 0.5, 0.7, 0.9, 0.999],
        )
        block_count_bin = np.digitize(self.beneath(node_chars > 0), [1, 2, 3, 5, 10])
        is_title = role == _ROLE_IDS["title"]
        is_leaf = role == _ROLE_IDS["text"]
        article_relation = self._relation(role == _ROLE_IDS["article"])
        main_relation = self._relation(role == _ROLE_IDS["main"])
        article_hint_relation = self._relation(hint == dom.ARTICLE_HINT)
        # Class names such as "with-sidebar" also appear on wrappers, which contain a title and most non-link text.
        maybe_boilerplate = (role == _ROLE_IDS["furniture"]) | (
            hint == dom.FURNITURE_HINT
        )
        maybe_boilerplate |= (role == _ROLE_IDS["header"]) & (article_relation != 2)
        boilerplate_relation = self._relation(
            maybe_boilerplate
            & (
                (self.beneath(is_title) == 0)
                | (2 * non_link_chars < non_link_chars[self.roots])
            )
        )
        titles_before = np.cumsum(is_title) - np.cumsum(is_title)[self.roots]
        title_relation = self._relation(is_title) + 5 * (titles_before > 0)
        # The innermost node with both a title and body text is usually the article, regardless of tags and class names.
        title_chars = self.beneath(non_link_chars * is_title)
        container_relation = self._relation(
            self._innermost(
                (title_chars > 0) & (non_link_chars - title_chars >= _MIN_BODY_CHARS)
            )
        )
        feature_pairs = [
            (role, hint),
            (role, role[self.parents]),
            (role, article_relation),
            (role, title_relation),
            (role, boilerplate_relation),
            (article_relation, boilerplate_relation),
            (article_relation, main_relation),
            (article_relation, article_hint_relation),
            (article_relation, container_relation),
            (role, container_relation),
            (container_relation, container_relation[self.parents]),
            (hint, title_relation),
            (hint, text_fraction_bin),
            (is_leaf, length_bin),
            (block_count_bin, link_density_bin),
            (role, link_density_bin),
            (text_fraction_bin, text_fraction_bin[self.parents]),
        ]
        return np.column_stack(
            [
                (template_id * _VALUES_PER_TEMPLATE + first) * _VALUES_PER_TEMPLATE
                + second
                for template_id, (first, second) in enumerate(feature_pairs)
            ]
        )

    def states(self, is_content: np.ndarray) -> np.ndarray:
        """Derive node states from leaf labels. Nodes above the lowest element containing all content are wrappers."""
        content_counts = self.beneath(is_content)
        states = np.where(content_counts > 0, CONTENT, BOILERPLATE)
        has_all_content = (
            (content_counts > 0)
            & (content_counts == content_counts[self.roots])
            & ~is_content
        )
        states[
            self.parents[
                has_all_content & (self.roots != np.arange(len(content_counts)))
            ]
        ] = WRAPPER
        return states


@dataclass(frozen=True)
class ContentModel:
    """CRF log-potentials: unary ``weights`` by (feature, state) and pairwise ``ties`` by (parent, child) state."""

    weights: np.ndarray
    ties: np.ndarray

    def marginals(self, forest: DomTreeBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state probabilities and the expected count of each (parent, child) state pair."""
        subtree_scores = self.weights[forest.features].sum(1) * forest.emphasis
        messages = np.zeros_like(subtree_scores)
        for nodes in reversed(forest.levels):
            messages[nodes] = log_sum_exp(self.ties + subtree_scores[nodes, None], 2)
            np.add.at(subtree_scores, forest.parents[nodes], messages[nodes])
        # The root marginals are exact after the upward pass. Propagate them down one level at a time.
        probabilities = np.exp(subtree_scores - log_sum_exp(subtree_scores, 1)[:, None])
        pair_counts = np.zeros_like(self.ties)
        for nodes in forest.levels:
            conditional = np.exp(
                self.ties + subtree_scores[nodes, None] - messages[nodes, :, None]
            )
            joint = probabilities[forest.parents[nodes], :, None] * conditional
            probabilities[nodes], pair_counts = joint.sum(1), pair_counts + joint.sum(0)
        return probabilities, pair_counts

    def gradients(
        self, forest: DomTreeBatch, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the negative log-likelihood of the true ``states``."""
        errors, pair_errors = self.marginals(forest)
        errors[np.arange(len(states)), states] -= 1
        for nodes in forest.levels:
            np.add.at(pair_errors, (states[forest.parents[nodes]], states[nodes]), -1)
        return (
            feature_gradient(forest.features, errors * forest.emphasis, self.weights),
            pair_errors,
        )

    def main_texts(self, pages: Sequence[str]) -> list[str]:
        forest = DomTreeBatch(pages)
        is_content = (self.marginals(forest)[0][:, CONTENT] >= 0.5).tolist()
        bounds = zip(forest.offsets[:-1].tolist(), forest.offsets[1:].tolist())
        return [
            " ".join(
                filter(None, compress(forest.texts[start:end], is_content[start:end]))
            )
            for start, end in bounds
        ]

    def extract(self, pages_df: DataFrame, html: str = "html") -> DataFrame:
        """Add a ``text`` column of the blocks classified as content, in document order, joined by single spaces.

        Character references are decoded and whitespace is normalised. A null or empty page yields an empty string.
        """

        def extract_batch(batch: pa.Array) -> list:
            return [self.main_texts(batch.to_pylist())]

        return with_arrow_columns(
            pages_df, extract_batch, [text_or_empty(html)], "text string"
        )


def fit_content_model(
    labelled_df: DataFrame,
    max_pages: int = 1_500,
    max_page_bytes: int = 256 << 10,
    epochs: int = 12,
) -> ContentModel:
    """Train on up to ``max_pages`` rows of ``html`` and ``content`` (the text of each main content block).

    Rows with nulls are skipped, as are pages larger than ``max_page_bytes``, which bounds the sample size. The model
    can still extract from pages of any length. With no training pages, it extracts nothing.
    """
    valid_df = (
        labelled_df.select("html", "content")
        .dropna()
        .filter(F.octet_length("html") <= max_page_bytes)
    )
    sample = bounded_sample(valid_df, max_pages, "html").toArrow().combine_chunks()
    batches = []
    for batch in filter(len, sample.to_batches(_PAGES_PER_BATCH)):
        forest = DomTreeBatch(batch["html"].to_pylist())
        content_by_page = [
            set(blocks) - {""} for blocks in batch["content"].to_pylist()
        ]
        is_content = [
            text in content_by_page[page]
            for text, page in zip(
                forest.texts, offsets_to_segment_ids(forest.offsets).tolist()
            )
        ]
        batches.append((forest, forest.states(np.array(is_content))))
    model = ContentModel(
        np.zeros((_NUM_FEATURE_TEMPLATES * _VALUES_PER_TEMPLATE**2, len(STATES))),
        np.zeros((len(STATES), len(STATES))),
    )
    run_adagrad(
        [model.weights, model.ties],
        lambda batch: model.gradients(*batch),
        batches,
        epochs,
        rate=0.5,
    )
    return model
