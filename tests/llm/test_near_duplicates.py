import random
import re
from itertools import combinations

import pytest

from farelake.llm.links import find_components
from farelake.llm.near_duplicates import (
    LshForestSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from farelake.llm.tiles import TILE_KEYS, assign_to_tiles
from tests.comparing import multiset, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_df,
    reference_components,
    with_conflicting_columns,
    random_words,
)


def reference_groups(texts: list, shingle_width: int) -> list[tuple[int, int, bool]]:
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_width])
                for start in range(max(len(words) - shingle_width + 1, bool(words)))
            }
        )
    edges = [
        (source, target)
        for (source, a), (target, b) in combinations(enumerate(shingle_sets), 2)
        if a
        and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    return [
        (len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in enumerate(
            reference_components(len(shingle_sets), edges)
        )
    ]


def _apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited = list(words)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.randrange(10**9)}"
    return edited


def _make_edge_case_corpus(shingle_width: int) -> list:
    """Build a corpus whose similarity graph has a clique, a star with unlinked leaves, a chain and near-threshold pairs."""
    rng = random.Random(15)
    num_words = 50 * shingle_width
    clique_doc, star_center, template, chain_doc, shared_prefix = (
        random_words(rng, num_words) for _ in range(5)
    )
    docs = [clique_doc] * 40 + [
        _apply_random_edits(rng, clique_doc, 1) for _ in range(120)
    ]
    docs += [
        star_center,
        *(_apply_random_edits(rng, star_center, 5) for _ in range(60)),
    ]
    docs += [
        _apply_random_edits(rng, template, rng.choice([3, 4, 5])) for _ in range(60)
    ]
    docs += [chain_doc := _apply_random_edits(rng, chain_doc, 4) for _ in range(40)]
    docs += [shared_prefix + random_words(rng, num_words // 3) for _ in range(40)]
    for _ in range(60):
        docs += [
            original := random_words(rng, num_words),
            _apply_random_edits(rng, original, rng.randint(4, 7)),
        ]
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
        None,
        "WORD",
        "word word",
        "a " * 9,
        "A\ta " * 20,
        *map(" ".join, docs),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "block_bytes", "batch_rows"), [(2, 20_000, 333), (5, 1 << 20, 10_000)]
)
def test_components_match_all_pairs_comparison(
    spark, set_conf, width, block_bytes, batch_rows
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    texts = _make_edge_case_corpus(width)
    result_df = find_near_duplicates(
        documents(spark, texts),
        LshForestSettings(shingle_words=width, block_bytes=block_bytes),
    )
    assert collect_sorted_by_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == reference_groups(texts, width)


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f", "a b c d e", "u v w x y", "u v w x"]
    result_df = find_near_duplicates(
        documents(spark, texts), LshForestSettings(shingle_words=2)
    )
    assert collect_sorted_by_id(result_df, "component_id") == [0, 0, 2, 3]


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_deduplication_keeps_lowest_id_per_component_with_null_and_duplicate_keys(
    spark,
):
    rows = [
        (5, "same text"),
        (-2, "Same  text"),
        (-2, "Same  text"),
        (None, "same text"),
        (7, None),
        (8, None),
        (9, ""),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows), "kept", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id") == multiset(-2, -2, None, 7, 8, 9)


def test_merges_connected_components_across_tasks(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 15)
    rng = random.Random(16)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(150, 400), rng.randrange(150, 400)) for _ in range(150)),
    ]
    result_df = find_components(
        make_df(spark, "source long, target long", edges), links_per_task=40
    )
    assert dict(result_df.collect()) == {
        node: component_id
        for node, component_id in enumerate(reference_components(400, edges))
        if node != component_id
    }


def test_tile_assignments_scale_linearly_with_clique_size(spark):
    members_df = spark.range(30_000).selectExpr(
        "id", "id % 2 AS bucket", "if(id IN (1, 3), NULL, 0L) AS clique", "1 AS load"
    )
    tiles = assign_to_tiles(members_df, 100).groupBy(*TILE_KEYS).count().collect()
    assert {tile.bucket for tile in tiles} == {1}
    assert max(tile["count"] for tile in tiles) < 150
    assert sum(tile["count"] for tile in tiles) < 15_500
