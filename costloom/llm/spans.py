"""Span, scanning and redaction utilities shared by the secret and PII scanners."""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from costloom.llm.arrays import rebatch_by_text_size
from costloom.llm.corpus import prepare_texts, deduplicate_documents
from costloom.llm.joins import materialize_join_side


class Span(NamedTuple):
    """A finding from a rule or a model, with end-exclusive code point offsets."""

    kind: str
    start: int
    end: int
    by_rule: bool = True


_SPAN_TYPE = pa.struct(
    dict(kind=pa.string(), start=pa.int64(), end=pa.int64(), by_rule=pa.bool_())
)
_FINDINGS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "spans": pa.list_(_SPAN_TYPE), "redacted": pa.string()}
)


def scan_documents(
    docs: DataFrame, prefilter: str, find_spans: Callable[[list[str]], list[list[Span]]]
) -> DataFrame:
    """Return each document's ``spans`` sorted by start and, if it has any, its ``redacted`` text.

    ``prefilter`` is a regex that must match every text in which ``find_spans`` could find a span.
    It is vectorised over each batch, so most prose skips the slower scan. No shuffle is needed.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            candidate_rows = np.flatnonzero(
                pc.match_substring_regex(batch["text"], prefilter)
            )
            texts = batch["text"].take(candidate_rows).to_pylist()
            spans = [[]] * len(batch)
            redacted = [None] * len(batch)
            for row, text, text_spans in zip(
                candidate_rows, texts, find_spans(texts), strict=True
            ):
                spans[row] = sorted(text_spans, key=lambda span: span.start)
                redacted[row] = _redact(text, spans[row]) if text_spans else None
            yield pa.record_batch(
                [batch["doc_id"], spans, redacted], schema=_FINDINGS_SCHEMA
            )

    return prepare_texts(docs).mapInArrow(
        scan_batches, from_arrow_schema(_FINDINGS_SCHEMA)
    )


def with_additions(by_rule: list[Span], learned: list[Span]) -> list[Span]:
    """Return all rule-based spans plus the model spans not contained in any of them."""
    sorted_spans = sorted(by_rule, key=lambda span: span.start)
    starts = [span.start for span in sorted_spans]
    max_ends = [0, *accumulate((span.end for span in sorted_spans), max)]
    additions = [
        span
        for span in learned
        if max_ends[bisect_right(starts, span.start)] < span.end
    ]
    return by_rule + additions


def apply_redactions(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Redact ``text`` and update ``n_chars`` if present, preserving all other columns."""
    redactions = materialize_join_side(
        findings.where("redacted IS NOT NULL").select("doc_id", "redacted")
    )
    doc_rows = deduplicate_documents(docs).select("doc_id", struct("*").alias("row"))
    row = col("row")
    for name, value in {"text": col("redacted"), "n_chars": length("redacted")}.items():
        if name in docs.columns:
            value = value.try_cast(docs.schema[name].dataType)
            row = row.withField(name, coalesce(value, col("row")[name]))
    return (
        doc_rows.join(redactions, "doc_id", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def format_spans(spans: Column, kinds: Sequence[str], by_kind: bool) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted first by kind or by start."""

    def to_sort_struct(span: Column) -> Column:
        sort_keys = [span["start"], array_position(lit(list(kinds)), span["kind"])]
        formatted = concat_ws(":", span["kind"], span["start"], span["end"]).alias(
            "written"
        )
        return struct(
            *(reversed(sort_keys) if by_kind else sort_keys), span["end"], formatted
        )

    return array_join(sort_array(transform(spans, to_sort_struct))["written"], ",")


def _redact(text: str, spans: list[Span]) -> str:
    """Replace each span with a ``[KIND]`` marker, merging overlapping spans."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
