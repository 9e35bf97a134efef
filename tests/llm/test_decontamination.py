import random
import re

import numpy as np
import pytest

from farelake.llm import decontamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_df,
    random_prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def _words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_overlap(texts: list, items: list[tuple]) -> list[tuple]:
    ngram_index = {}
    for item_id, item_text in items:
        item_words = _words(item_text)
        for start in range(max(len(item_words) - 12, bool(item_words))):
            ngram_index.setdefault(tuple(item_words[start : start + 13]), set()).add(
                item_id
            )
    results = []
    for words in map(_words, texts):
        hit_mask = np.zeros(len(words), bool)
        item_ids = set()
        for ngram_size in set(map(len, ngram_index)):
            for start in range(len(words) - ngram_size + 1):
                if matched_ids := ngram_index.get(
                    tuple(words[start : start + ngram_size])
                ):
                    hit_mask[start : start + ngram_size], item_ids = (
                        True,
                        item_ids | matched_ids,
                    )
        results.append(
            (
                len(words),
                hit_mask.sum(),
                sorted(map(str, item_ids - {None})),
                0 < hit_mask.sum() >= len(words) / 20,
            )
        )
    return results


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 1_500])
def test_contamination_matches_brute_force_search(spark, bytes_per_pass):
    rng = random.Random(14)
    items = [(item_id, random_prose(rng, rng.randint(5, 40))) for item_id in range(25)]
    items += [
        (3, "Word"),
        (100, items[7][1]),
        items[8],
        (101, None),
        (102, "?!"),
        (None, "nul and"),
        (103, "la " * 30),
    ]
    texts = [*EDGE_CASE_TEXTS, "la " * 12, "la " * 100]
    for _ in range(150):
        excerpt_words = rng.choice(items[:25])[1].split()[rng.randint(0, 3) :][
            : rng.randint(10, 30)
        ]
        passage = rng.choice([" ", ", ", "\n"]).join(excerpt_words).replace("t", "T")
        texts.append(
            f"{random_prose(rng, rng.choice([0, 20, 400]))} {passage} {random_prose(rng, rng.choice([0, 20]))}"
        )
    docs_df = with_conflicting_columns(documents(spark, texts), "spans", "n_hit")
    result_df = decontamination.find_contamination(
        docs_df, make_df(spark, ITEMS_SCHEMA, items), bytes_per_pass=bytes_per_pass
    )
    expected = reference_overlap(texts, items)
    assert (
        collect_sorted_by_id(result_df, "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )
    assert {(n_hit > 0, contaminated) for _, n_hit, _, contaminated in expected} == {
        (False, False),
        (True, False),
        (True, True),
    }


def test_removes_contaminated_documents_or_only_matching_passages(spark):
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, "the final answer")])
    texts = [
        "é😀 The final, answer!",
        *("other " * n + "the final answer" for n in (57, 58)),
        "the final",
        None,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "contaminated")
    filtered_df = decontamination.drop_contaminated(docs_df, items_df)
    redacted_df = decontamination.remove_benchmark_passages(docs_df, items_df)
    assert filtered_df.columns == redacted_df.columns == docs_df.columns
    assert collect_sorted_by_id(filtered_df, "text") == texts[2:]
    assert collect_sorted_by_id(redacted_df, "text") == [
        "é😀 !",
        "other " * 57,
        "other " * 58,
        "the final",
        "",
    ]


def test_handles_empty_inputs(spark):
    result_df = decontamination.find_contamination(
        documents(spark, ["two words"]), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert collect_sorted_by_id(result_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]
    assert (
        decontamination.find_contamination(
            documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
