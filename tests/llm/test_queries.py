"""Tests for the queries and pipeline on the sample tables. All injected secrets are synthetic."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from costloom.llm import queries, sql
from costloom.llm.jaccard import JaccardJoin
from costloom.llm.secret_rules import rule_spans
from costloom.llm.tokenizing import tokenizer_path
from tests.llm import test_jaccard, test_passages, test_pii
from tests.llm.support import documents, make_edge_case_rows
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def texts(small_dir):
    return texts_in(f"{small_dir}/documents.parquet")


def texts_in(path):
    return dict(
        sorted(collect_sorted_rows(pq.read_table(path, columns=["doc_id", "text"])))
    )


def encode_texts(texts, tokenizer_file, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    return {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, end_id], "<u4"
        )
        for doc_id, text in texts.items()
    }


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.jaccard_classes, sql.SHINGLE_COMPONENTS),
        (queries.nearest_embeddings, sql.HIGHEST_INNER_PRODUCTS),
    ],
    ids=["classes", "neighbours"],
)
def test_query_matches_reference_sql(spark, small_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{small_dir}/{name}.parquet'"
            )
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, small_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_token_file_digests(spark, small_dir, texts):
    token_ids = encode_texts(texts, "byte_bpe_50k.json", 0).values()
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = zip(
        texts, offsets, map(len, token_ids), map(zlib.crc32, token_ids), strict=False
    )
    assert collect_sorted_rows(
        queries.token_file_digests(spark, small_dir)
    ) == collect_sorted_rows(expected)


def test_secret_spans_are_sorted_by_start_offset(spark, tmp_path):
    text = f"AKIA{'Z' * 12} Bearer q8Zr3LxV0aTn6YpK2mWc9HsD token={'f0' * 16}"
    documents(spark, {1: text, 2: None}).write.parquet(f"{tmp_path}/documents.parquet")
    rule_spans_digest = sha256(b"access:0:16,assign:49:87,hex:55:87")
    assert collect_sorted_rows(queries.secret_spans(spark, str(tmp_path))) == [
        (
            1,
            1,
            1,
            1,
            rule_spans_digest,
            "access:0:16,secret:24:48,assign:49:87,hex:55:87",
        ),
        (2, 0, 0, 0, sha256(b""), ""),
    ]


def test_personal_data_spans_include_all_rule_matches(spark, small_dir, texts):
    rows = queries.personal_data_spans(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        rule_matches = test_pii.reference_rule_matches(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in rule_matches]
        counts = Counter(kind for kind, _, _ in rule_matches)
        assert list(row[1:5]) == [
            counts[kind] for kind in ("email", "ip", "card", "phone")
        ]
        assert row.base_sha256 == sha256(",".join(serialized_spans).encode())
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert rule_matches or not row.spans


def test_toxicity_precision_and_recall_on_held_out_split(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    rows = queries.toxicity_scores(spark, large_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_repeated_passage_digests(spark, small_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_spans),
            sha256(retained_bytes),
        )
        for doc_id, size, removed_spans, retained_bytes in test_passages.brute_force_deduplicate(
            texts, 50
        )
    ]
    assert collect_sorted_rows(
        queries.repeated_passage_digests(spark, small_dir)
    ) == collect_sorted_rows(expected)


def test_packed_pieces(spark, small_dir, texts):
    tokens_by_doc = encode_texts(texts, "word_bpe_49k.json", 1)
    sequence_lengths = Counter()
    for piece in queries.packed_pieces(spark, small_dir).orderBy("offset").collect():
        token_ids = tokens_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(token_ids),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sequence_lengths.total()
        == sum(map(len, tokens_by_doc.values()))
        > 2048 * (len(sequence_lengths) - 1)
    )
    assert max(sequence_lengths.values()) == 2048


def test_each_pipeline_stage_produces_expected_output(
    spark, small_dir, texts, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "scratch_folder", lambda _: str(tmp_path))
    pieces_df = corpus_pipeline.run(spark, small_dir)
    stage_paths = [f"{tmp_path}/{name}" for name, _ in corpus_pipeline.STAGES[:-1]]
    input_dtypes = spark.read.parquet(f"{small_dir}/documents.parquet").dtypes
    assert all(spark.read.parquet(path).dtypes == input_dtypes for path in stage_paths)
    non_toxic, deduplicated, decontaminated, redacted = map(texts_in, stage_paths)

    labels = pq.read_table(f"{small_dir}/labels.parquet").to_pylist()
    retention_counts = Counter(
        (row["toxic"], row["doc_id"] in non_toxic) for row in labels
    )
    # The bounds are loose because the training data has only 50 toxic labels, a few of them incorrect.
    assert (
        retention_counts[1, False] > 4 * retention_counts[1, True]
        and retention_counts[0, True] > 49 * retention_counts[0, False]
    )

    clusters = test_jaccard.brute_force_classes(non_toxic, JaccardJoin())
    assert (
        deduplicated
        == {canonical_id: texts[canonical_id] for _, _, canonical_id in clusters}
        != non_toxic
    )

    benchmark_items = pq.read_table(f"{small_dir}/benchmark.parquet")[
        "text"
    ].to_pylist()
    benchmark_ngrams = set().union(
        *(test_jaccard.shingles(item, 13) for item in benchmark_items)
    )
    contaminated_ids = {
        doc_id
        for doc_id in deduplicated
        if benchmark_ngrams & test_jaccard.shingles(texts[doc_id], 13)
    }
    assert (
        contaminated_ids
        and decontaminated.keys() == deduplicated.keys() - contaminated_ids
    )

    changed_ids = {
        doc_id
        for doc_id in decontaminated
        if redacted[doc_id] != decontaminated[doc_id]
    }
    assert (
        changed_ids
        == {doc_id for doc_id in decontaminated if rule_spans(texts[doc_id])}
        != set()
    )
    assert not any(map(rule_spans, redacted.values()))

    token_counts = {
        doc_id: len(token_ids)
        for doc_id, token_ids in encode_texts(redacted, "word_bpe_49k.json", 1).items()
    }
    assert dict(pieces_df.groupBy("doc_id").sum("length").collect()) == token_counts


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_each_pipeline_stage_handles_edge_case_rows_and_empty_tables(
    spark, tmp_path, rows
):
    schemas = {
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        nulls_df = spark.createDataFrame([(None, None)] * bool(rows), schema)
        nulls_df.write.parquet(f"{tmp_path}/{name}.parquet")
    input_ids = {doc_id for doc_id, _ in rows} - {None}
    for name, stage in corpus_pipeline.STAGES:
        output_rows = (
            stage(spark, documents(spark, rows), str(tmp_path))
            .select("doc_id")
            .collect()
        )
        duplicate_ids = {2**63 - 1, 9005} if name == "near_duplicates" else set()
        assert {row.doc_id for row in output_rows} == input_ids - duplicate_ids
