"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing ``labels`` and
``benchmark``, and processes the full output of the previous stage. All but the last return the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import queries
from farelake.llm.decontamination import drop_contaminated
from farelake.llm.near_duplicates import drop_near_duplicates
from farelake.llm.packing import tokenize_into_pieces, pack_pieces
from farelake.llm.quality import fit_quality_model, filter_by_quality
from farelake.llm.secret_scan import bootstrap_samples, fit_secret_scanner
from farelake.workspace import materialize_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. Null text is treated as empty; with no labels, all are kept."""
    labels = queries.read_table(spark, sf_dir, "labels").filter(~queries.held_out())
    return filter_by_quality(docs, fit_quality_model(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 five-word shingle similarity, keeping the first per cluster and all texts with no words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. All rows are kept; null text becomes empty."""
    redacted = fit_secret_scanner(bootstrap_samples(docs)).redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token IDs, their checksum, and its position in a training sequence."""
    tokenizer = queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    pieces = tokenize_into_pieces(
        docs, tokenizer, queries.PACKING_END_ID, queries.SEQUENCE_TOKENS
    )
    return pack_pieces(pieces, queries.SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


PIPELINE_STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
