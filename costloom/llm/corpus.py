"""Document cleaning and deduplication, following the package's edge-case rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
)

from costloom.functions.values import coalesce_zero
from costloom.llm.joins import materialize_join_side
from costloom.operators.skew import size_aware_join
from costloom.session import materialize

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each non-null key.

    Ties go to the row with the greatest JSON representation. If there are no duplicates, only
    the keys are shuffled.
    """
    valid_rows = df.filter(col(key).isNotNull())
    counts = valid_rows.groupBy(key).count()
    duplicate_keys = counts.filter(counts["count"] > 1).select(key)
    if duplicate_keys.count() == 0:
        return valid_rows
    duplicate_keys = materialize_join_side(duplicate_keys)
    packed = valid_rows.select(key, struct("*").alias("row"))
    max_row = max_by("row", struct(col("row")[order_col], to_json("row")))
    deduplicated = (
        packed.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(max_row.alias("row"))
    )
    return (
        packed.join(duplicate_keys, key, "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns."""
    return deduplicate_by_key(docs, "doc_id", "text")


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document with ``doc_id`` and non-null, valid UTF-8 ``text``.

    Also lowers the session's Arrow batch size unless it is already configured. Spark's default
    allows ten thousand texts per batch, filling off-heap buffers that are never released.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_SETTING, "4m")
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    deduplicated = deduplicate_documents(docs.select("doc_id", "text"))
    return deduplicated.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text")
    )


def count_text_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, plus one byte per text."""
    [(total_bytes,)] = texts.agg(
        coalesce_zero(F.sum(octet_length("text") + 1))
    ).collect()
    return total_bytes


def find_exact_duplicates(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the exact duplicates and the ``count_text_bytes`` total of the remaining documents.

    Each duplicate has a ``doc_id`` and an ``original_id``, the smallest id with the same text.
    Only digests are shuffled, and map-side aggregation reduces each duplicate group to its
    smallest id before the shuffle.
    """
    digests = materialize(
        texts.select(
            "doc_id",
            unhex(sha2("text", 256)).alias("digest"),
            (octet_length("text") + 1).alias("size"),
        )
    )
    groups = digests.groupBy("digest", "size").agg(
        F.min("doc_id").alias("original_id"), count("*").alias("n_documents")
    )
    [(unique_bytes,)] = groups.agg(coalesce_zero(F.sum("size"))).collect()
    duplicate_groups = groups.filter("n_documents > 1").select("digest", "original_id")
    duplicates = size_aware_join(digests, duplicate_groups, ["digest"]).filter(
        "doc_id <> original_id"
    )
    return materialize(duplicates.select("doc_id", "original_id")), unique_bytes


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``doc_id``, preserving column order."""
    ids = materialize_join_side(excluded.select(col("doc_id").alias("unwanted_id")))
    return docs.join(ids, docs["doc_id"] == ids["unwanted_id"], "left_anti")
