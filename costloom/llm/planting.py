"""Generate labelled examples from an unlabelled corpus by inserting synthetic values into its text."""

import math
import string
from collections.abc import Callable, Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from costloom.llm.arrays import rebatch_by_text_size
from costloom.llm.corpus import prepare_texts
from costloom.session import create_local_df, materialize

_ALPHABETS = {"#": string.digits, "^": string.ascii_uppercase, "%": "0123456789abcdef"}
_CONTEXT_CHARS = 60


def generate_synthetic_examples(
    docs: DataFrame,
    make_examples: Callable[[Random, str, int], list[dict]],
    schema: pa.Schema,
    n_examples: int,
) -> DataFrame:
    """Generate about ``n_examples`` rows by calling ``make_examples(random, text, count)`` per document.

    Uses the first ``n_examples`` documents ordered by ID hash, plus one empty document.
    """
    texts = prepare_texts(docs)
    sampled_ids = materialize(
        texts.select("doc_id").orderBy(xxhash64("doc_id")).limit(n_examples)
    )
    examples_per_doc = math.ceil(n_examples / (sampled_ids.count() + 1))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            source_docs = zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True
            )
            rows = [
                row
                for seed, text in source_docs
                for row in make_examples(Random(seed), text, examples_per_doc)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    empty_doc = create_local_df(docs.sparkSession, [(-1, "")], texts.schema)
    sampled_docs = texts.join(broadcast(sampled_ids), "doc_id", "left_semi").union(
        empty_doc
    )
    return sampled_docs.mapInArrow(generate_batches, from_arrow_schema(schema))


def bounded_sample(examples: DataFrame, limit: int) -> list[dict]:
    """Collect up to ``limit`` distinct rows, selected and ordered by a hash of their values."""
    sorted_examples = examples.distinct().orderBy(xxhash64(*examples.columns))
    return sorted_examples.limit(limit).toArrow().to_pylist()


def sample_context(random: Random, text: str) -> tuple[str, str]:
    """Return the left and right context of a random space in the text, trimmed to whole words."""
    split_index = max(text.rfind(" ", 0, random.randint(0, len(text))), 0)
    left_context = text[max(split_index - _CONTEXT_CHARS, 0) : split_index]
    right_context = text[split_index : split_index + _CONTEXT_CHARS]
    return left_context.partition(" ")[2], right_context.rpartition(" ")[0].lstrip()


def fill_pattern(random: Random, pattern: str) -> str:
    """Replace ``#`` with a random digit, ``^`` with an uppercase letter and ``%`` with a hex digit."""
    return "".join(random.choice(_ALPHABETS.get(symbol, symbol)) for symbol in pattern)
