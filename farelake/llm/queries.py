"""Queries that run each corpus operator on a full table in a data directory and return a compact report."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import url_filter
from farelake.llm.decontamination import find_contamination
from farelake.llm.embedding_duplicates import find_embedding_duplicates
from farelake.llm.html_examples import bootstrap_pages
from farelake.llm.html_extraction import fit_content_model
from farelake.llm.near_duplicates import LshForestSettings, find_near_duplicates
from farelake.llm.packing import tokenize_into_pieces, pack_pieces
from farelake.llm.personal_data import PII_PATTERNS, fit_pii_tagger
from farelake.llm.personal_data_examples import bootstrap_examples
from farelake.llm.quality import fit_quality_model
from farelake.llm.secret_scan import (
    SECRET_PATTERNS,
    bootstrap_samples,
    fit_secret_scanner,
)
from farelake.llm.spans import Pattern
from farelake.llm.token_store import read_token_store, write_token_store
from farelake.sources.tables import table_path
from farelake.workspace import new_folder, materialize_to_parquet

STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
SEQUENCE_TOKENS = 2048

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer's path in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename))


def held_out() -> Column:
    """Return a predicate for the holdout set: the third of documents whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on the labels outside the holdout set."""
    documents_df = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        documents_df, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return model.score(documents_df).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of the secrets detected in each document."""
    documents_df = read_table(spark, data_dir, "documents")
    findings_df = fit_secret_scanner(bootstrap_samples(documents_df)).scan(documents_df)
    return _build_span_report(
        findings_df,
        F.expr("filter(spans, span -> span.kind != 'random')"),
        SECRET_PATTERNS,
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans detected in each document."""
    documents_df = read_table(spark, data_dir, "documents")
    findings_df = fit_pii_tagger(bootstrap_examples(documents_df)).scan(documents_df)
    return _build_span_report(findings_df, F.col("pattern_spans"), PII_PATTERNS)


def _build_span_report(
    findings_df: DataFrame, matches: Column, patterns: tuple[Pattern, ...]
) -> DataFrame:
    """Return each document's match count per pattern, a digest of its pattern matches, and a list of all its spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(matches, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(matches), 256).alias("base_sha256")
    return findings_df.select(
        "doc_id",
        *(count_matches(pattern.kind) for pattern in patterns),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = read_table(spark, data_dir, "pages")
    extracted_df = fit_content_model(bootstrap_pages(pages_df)).extract(pages_df)
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a new token store, read it back, and report each document's position and checksum."""
    store_path = new_folder(spark, "tokens")
    documents_df = read_table(spark, data_dir, "documents")
    write_token_store(
        documents_df,
        store_path,
        resolve_tokenizer_path(STORE_TOKENIZER, tokenizer_dir),
        STORE_END_ID,
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate group, using a cosine similarity threshold of 0.95."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matching benchmark item IDs."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_count = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", item_count, digest, "contaminated"
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token IDs."""
    documents_df = read_table(spark, data_dir, "documents")
    pieces_df = tokenize_into_pieces(
        documents_df,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        PACKING_END_ID,
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using :data:`URL_RULES`, falling back to rules mined from the crawl."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules_df = spark.createDataFrame(URL_RULES, url_filter.LISTED_RULE_SCHEMA)
    rule_results_df = materialize_to_parquet(
        url_filter.apply_listed_rules(url_filter.parse_urls(pages_df), rules_df)
    )
    mined_rules = url_filter.mine_block_rules(
        url_filter.bootstrap_labels(rule_results_df)
    )
    return url_filter.classify_urls(pages_df, rule_results_df, mined_rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using two-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), LshForestSettings(shingle_words=2)
    )
