"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Its result is written to shared storage and
read back, so losing an executor never requires recomputing more than part of one stage.

Every stage drops rows with a null ``doc_id`` and deduplicates by id, keeping the row with the
maximum text value. Long texts are not truncated, and empty input produces empty output. All stages
but the last preserve every input column, regardless of its name.
"""

from pyspark.sql import DataFrame, SparkSession

from costloom.llm.decontamination import decontaminate
from costloom.llm.jaccard import drop_near_duplicates
from costloom.llm.packing import pack_sequences, explode_pieces
from costloom.llm.secret_examples import bootstrap_findings
from costloom.llm.secret_scan import redact_secrets, train_scanner
from costloom.llm.tokenizing import tokenizer_path
from costloom.llm.toxicity import drop_toxic, train_toxicity
from costloom.session import scratch_folder
from costloom.sources.tables import ParquetFolder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Null and empty texts are treated as neutral. Nothing is dropped unless both classes have labels.
    """
    return drop_toxic(
        docs, train_toxicity(docs, ParquetFolder(spark, sf_dir).read("labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates.

    Documents match at 80% Jaccard similarity of their five-word shingles. Texts without words
    never match, so they are all kept.
    """
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table; empty documents are kept."""
    return decontaminate(docs, ParquetFolder(spark, sf_dir).read("benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker, keeping all documents. Null texts stay null."""
    return redact_secrets(docs, train_scanner(bootstrap_findings(docs)))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2,048-token sequences, with one row per piece.

    A null or empty text produces one piece containing only the end-of-document token.
    """
    return explode_pieces(
        pack_sequences(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    checkpoint_dir = scratch_folder(spark)
    df = ParquetFolder(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        stage(spark, df, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        df = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return df
