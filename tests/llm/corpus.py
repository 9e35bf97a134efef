"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = (
    "th",
    "er",
    "on",
    "an",
    "re",
    "he",
    "in",
    "ed",
    "nd",
    "ha",
    "at",
    "en",
    "ou",
    "ing",
    "tion",
    "é",
    "ß",
    "ñ",
)
FUNCTION_WORDS = ("the", "of", "and", "to", "in", "a", "is", "that")


def random_words(rng: random.Random, num_words: int) -> list[str]:
    def generate_word() -> str:
        content_word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        return rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else content_word

    return [generate_word() for _ in range(num_words)]


def random_prose(rng: random.Random, num_words: int) -> str:
    """Generate random sentences with a total of ``num_words`` words."""
    words = random_words(rng, num_words)
    sentences = (
        " ".join(words[start : start + 11]) for start in range(0, num_words, 11)
    )
    return "".join(
        f"{text[0].upper()}{text[1:]}.{rng.choice('   \n')}" for text in sentences
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "word",
    "word",
    "\x00 nul\x1f and\u00a0no-break\u2028space İ ǅ 日本語 😀",
    "x" * 200_000,
    "7" * 50_000,
    random_prose(random.Random(0), 60_000),
]


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(num_partitions)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents with sequential ``doc_id`` values starting at 0."""
    texts = list(texts)
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )
    return spark.createDataFrame(table).coalesce(3)


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as tuples, or as scalars for a single column, sorted by the first column of ``df``."""
    rows = sorted(df.toArrow().to_pylist(), key=lambda row: row[df.columns[0]])
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in rows
    ]


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with the operators' internal column names, plus one whose name needs quoting."""
    default_names = (
        "id",
        "key",
        "label",
        "count",
        "document",
        "content",
        "source",
        "odd.name",
    )
    return df.selectExpr(
        "*", *(f"'clutter' AS `{name}`" for name in (*default_names, *extra_names))
    )


def reference_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for source, target in edges:
        low, high = sorted((find_root(source), find_root(target)))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]
