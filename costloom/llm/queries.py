"""Queries that run the operators on a folder of Parquet tables.

Texts and token ids are returned as digests so that results are easy to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from costloom.functions.values import is_finite
from costloom.llm.decontamination import find_contamination
from costloom.llm.jaccard import JaccardJoin, cluster_near_duplicates
from costloom.llm.neighbours import top_k
from costloom.llm.packing import pack_sequences, explode_pieces
from costloom.llm.passages import remove_duplicate_passages
from costloom.llm.pii import find_pii, train_tagger
from costloom.llm.pii_examples import bootstrap_examples
from costloom.llm.pii_rules import RULE_KINDS as PII_RULE_KINDS
from costloom.llm.secret_examples import bootstrap_findings
from costloom.llm.secret_rules import RULE_KINDS as SECRET_RULE_KINDS
from costloom.llm.secret_scan import KINDS as SECRET_KINDS
from costloom.llm.secret_scan import find_secrets, train_scanner
from costloom.llm.spans import format_spans
from costloom.llm.token_files import read_tokens, write_tokens
from costloom.llm.tokenizing import tokenizer_path
from costloom.llm.toxicity import score_toxicity, train_toxicity
from costloom.operators.sizing import ensure_parallelism
from costloom.session import scratch_folder
from costloom.sources.tables import ParquetFolder


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return ParquetFolder(spark, sf_dir).read(name)


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_parallelism(_table(spark, sf_dir, "documents"), "doc_id")


def jaccard_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.85 over four-word shingles."""
    return cluster_near_duplicates(
        _documents(spark, sf_dir), JaccardJoin(n=4, threshold=0.85)
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, verbatim or with substituted values."""
    return find_contamination(
        _documents(spark, sf_dir), _table(spark, sf_dir, "benchmark")
    )


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and read back token files, returning each document's offset, length and checksum."""
    folder = scratch_folder(spark)
    docs = _table(spark, sf_dir, "documents")
    write_tokens(docs, folder, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    stored_tokens = read_tokens(spark, folder)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the rule-based ones."""
    docs = _documents(spark, sf_dir)
    findings = find_secrets(docs, train_scanner(bootstrap_findings(docs)))
    return _span_digests(findings, SECRET_RULE_KINDS, SECRET_KINDS, by_kind=False)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based ones."""
    docs = _documents(spark, sf_dir)
    tagger = train_tagger(bootstrap_examples(docs))
    return _span_digests(
        find_pii(docs, tagger), PII_RULE_KINDS, tagger.kinds, by_kind=True
    )


def _span_digests(
    findings: DataFrame, rule_kinds: Sequence[str], kinds: Sequence[str], by_kind: bool
) -> DataFrame:
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_rule_spans(kind: str) -> Column:
        return size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return findings.select(
        "doc_id",
        *[count_rule_spans(kind).alias(f"n_{kind}") for kind in rule_kinds],
        sha2(format_spans(rule_spans, kinds, by_kind), 256).alias("base_sha256"),
        format_spans(col("spans"), kinds, by_kind).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 inner-product neighbours of every 50th embedding, quantised to 1/256."""

    def quantise(component: Column) -> Column:
        scaled = 256 * component.cast("double")
        return when(is_finite(scaled), floor(scaled))

    vectors = _table(spark, sf_dir, "embeddings").select(
        "vec_id", transform("embedding", quantise).alias("embedding")
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = _documents(spark, sf_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity(docs, _table(spark, sf_dir, "labels").filter(~is_held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
    )


def repeated_passage_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings also found in a lower-id document; return counts and a digest."""
    return remove_duplicate_passages(_documents(spark, sf_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into cost-balanced 2,048-token sequences and return each piece's position."""
    docs = _table(spark, sf_dir, "documents")
    sequences = pack_sequences(
        docs, tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=2048
    )
    return explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
