"""End-to-end tests for the built-in corpus queries and the pipeline, run on complete data directories."""

import hashlib
import random
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from farelake.llm import queries
from farelake.llm.tokenization import ID_TYPE
from farelake.workspace import materialize_to_parquet
from tests.llm import test_personal_data, test_secret_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_df,
    random_prose,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import reference_overlap
from tests.llm.test_near_duplicates import reference_groups

SCHEMAS = {
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.secret_findings: (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    ),
    queries.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.stored_tokens: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.duplicate_embeddings: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.personal_data_findings: (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    ),
    queries.benchmark_overlap: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    ),
    queries.packing_plan: (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    ),
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.duplicate_documents: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
}
TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")


def _read_sorted_table(data_dir: str, name: str) -> pa.Table:
    table = pq.read_table(Path(data_dir, f"{name}.parquet"))
    return table.sort_by(table.column_names[0])


def _sha256(parts) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(tiny_data) -> list[str]:
    return _read_sorted_table(tiny_data, "documents")["text"].to_pylist()


@pytest.mark.parametrize("rows", [0, 2], ids=["no rows", "rows of nulls"])
def test_query_schemas_are_stable_on_empty_or_null_input(
    spark, tiny_data, tmp_path, rows
):
    for name in TABLES:
        schema = pq.read_schema(Path(tiny_data, f"{name}.parquet"))
        pq.write_table(
            pa.Table.from_pylist([{}] * rows, schema), tmp_path / f"{name}.parquet"
        )

    def get_schema_and_row_count(query) -> tuple[str, int]:
        result_df = query(spark, str(tmp_path))
        return ", ".join(map(" ".join, result_df.dtypes)), len(result_df.collect())

    with ThreadPoolExecutor(4) as pool:
        (_, pipeline_row_count), *results = pool.map(
            get_schema_and_row_count, [corpus_pipeline.run, *SCHEMAS]
        )
    assert results == [(schema, rows) for schema in SCHEMAS.values()]
    assert pipeline_row_count == rows


def test_quality_scores_are_accurate_on_held_out_data_without_label_leakage(
    spark, small_data, tmp_path
):
    scores_df = queries.quality_scores(spark, small_data)
    labels_df = queries.read_table(spark, small_data, "labels")
    assert (
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        > 0.95
    )

    (tmp_path / "documents.parquet").symlink_to(Path(small_data, "documents.parquet"))
    flipped_labels_df = labels_df.withColumn("held_out", queries.held_out()).selectExpr(
        "doc_id", "quality ^ int(held_out) AS quality"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_sorted_by_id(
        queries.quality_scores(spark, str(tmp_path)), "score"
    ) == pytest.approx(collect_sorted_by_id(scores_df, "score"))


@pytest.mark.parametrize(
    ("query", "plain"),
    [
        (queries.secret_findings, test_secret_scan.plain_matches),
        (queries.personal_data_findings, test_personal_data.plain_matches),
    ],
)
def test_span_reports(spark, tiny_data, texts, query, plain):
    report_df = query(spark, tiny_data)
    kinds = [name.removeprefix("n_") for name in report_df.columns[1:-2]]
    for (*counts, digest, spans), matches in zip(
        collect_sorted_by_id(report_df, *report_df.columns[1:]),
        map(plain, texts),
        strict=True,
    ):
        expected_spans = [":".join(map(str, match)) for match in matches]
        assert counts == [sum(match[0] == kind for match in matches) for kind in kinds]
        assert digest == _sha256(expected_spans)
        assert set(expected_spans) <= set(spans.split(","))


def test_benchmark_report(spark, tiny_data, texts):
    items = list(zip(*_read_sorted_table(tiny_data, "benchmark").to_pydict().values()))
    expected = [
        (n_words, n_hit, len(ids), _sha256(ids), contaminated)
        for n_words, n_hit, ids, contaminated in reference_overlap(texts, items)
    ]
    report_df = queries.benchmark_overlap(spark, tiny_data)
    assert collect_sorted_by_id(report_df, *report_df.columns[1:]) == expected


def test_duplicate_report(spark, tiny_data, texts):
    assert collect_sorted_by_id(
        queries.duplicate_documents(spark, tiny_data),
        "n_shingles",
        "component_id",
        "kept",
    ) == reference_groups(texts, 2)


def test_token_report(spark, tiny_data, texts):
    reference_tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.STORE_TOKENIZER)
    )
    expected = [
        np.array(
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 1],
            ID_TYPE,
        )
        for text in texts
    ]
    actual = collect_sorted_by_id(
        queries.stored_tokens(spark, tiny_data), "n_tokens", "ids_crc32"
    )
    assert actual == [(len(ids), zlib.crc32(ids)) for ids in expected]


def test_each_pipeline_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(21)
    clean_texts = [random_prose(rng, rng.randint(150, 1_200)) for _ in range(150)]
    benchmark_text = random_prose(rng, 40)
    # The low-quality texts and the password are synthetic test data.
    low_quality_texts = [text.upper().replace(" ", "!! ") for text in clean_texts[:50]]
    injected_texts = [
        clean_texts[0],
        f"{clean_texts[1]} Again.",
        f"{random_prose(rng, 100)} {benchmark_text}",
        f"{random_prose(rng, 900)} password=made-up-value",
    ]
    labels = [
        (doc_id, int(doc_id < len(clean_texts)))
        for doc_id in range(len(clean_texts + low_quality_texts))
    ]
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    make_df(spark, "item_id long, text string", [(0, benchmark_text)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs_df = with_conflicting_columns(
        documents(
            spark, [*clean_texts, *low_quality_texts, *injected_texts, *EDGE_CASE_TEXTS]
        ),
        "score",
        "kept",
        "spans",
        "n_chars",
    )

    columns = docs_df.columns
    retained_ids_by_stage = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = materialize_to_parquet(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.columns == columns
        retained_ids_by_stage.append(
            collect_sorted_by_id(docs_df.filter("doc_id < 204"), "doc_id")
        )
    assert retained_ids_by_stage == [
        [*range(150), *injected_ids]
        for injected_ids in ([200, 201, 202, 203], [202, 203], [203], [203])
    ]
    final_texts = dict(collect_sorted_by_id(docs_df, "doc_id", "text"))
    assert [final_texts[doc_id] for doc_id in retained_ids_by_stage[-1]] == [
        *clean_texts,
        injected_texts[-1].replace("password=made-up-value", "<secret>"),
    ]

    reference_tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    token_ids_by_doc = {doc_id: [] for doc_id in final_texts}
    for piece in (
        corpus_pipeline.pack(spark, docs_df, str(tmp_path))
        .orderBy("doc_id", "piece")
        .collect()
    ):
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, ID_TYPE).tolist()
    assert {
        doc_id: reference_tokenizer.decode(ids[:-1])
        for doc_id, ids in token_ids_by_doc.items()
    } == final_texts
