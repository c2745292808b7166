"""Score toxicity as the per-word log-likelihood ratio of two Kneser-Ney bigram models.

For each class ``c``, toxic and ordinary, with discount ``D``:

    P_c(w | v) = (n_c(v, w) - D) / n_c(v) + backoff_c(v) * P_c(w)
    P_c(u)     = (k_c(u) - D) / k_c       + backoff_c * shared(u)

``n`` is a bigram's document frequency, ``k`` is a word's continuation count (the distinct bigrams
it completes), and ``shared`` is ``k`` pooled over both classes. The first term is kept only for
*markers*: n-grams that are significantly more frequent in toxic texts. All other n-grams,
including every rare one, contribute their counts to the backoff and are about equally likely in
both classes. Otherwise sampling noise across millions of harmless words would dominate the signal.

A unigram unit ``u`` is either a marker word or all non-marker words with the same stem, which
split its probability in proportion to ``shared``. This pools the evidence from rare variants of
the same insult.

Short texts have a higher-variance ratio, so the ratio is divided by its standard error before a
sigmoid converts it to a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    nullif,
    pmod,
    shiftleft,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from costloom.functions.values import coalesce_zero, deterministic_sum
from costloom.llm.arrays import (
    from_byte_buffers,
    to_byte_buffers,
    run_start_mask,
    mix64,
    lengths_to_parent_indices,
    rebatch_by_text_size,
)
from costloom.llm.calibration import Sigmoid, fit_sigmoid
from costloom.llm.corpus import prepare_texts, deduplicate_documents, exclude_documents
from costloom.llm.joins import materialize_join_side
from costloom.llm.words import hash_strings, split_words
from costloom.operators.sizing import fits_broadcast
from costloom.operators.skew import lookup_join, size_aware_join
from costloom.session import materialize, staged

_CLASSES = ("toxic", "ordinary")
_STEM_LENGTH = 5
_MIN_DISTINCT_CONTEXTS = 3
_CALIBRATION_FOLDS = 5
# Pseudo-count of neutral words added to each text, so one word cannot dominate a very short text.
_NEUTRAL_WORDS = 10
# Texts also vary by topic, so the effective sample size of a ratio is capped at this many words.
_MAX_INDEPENDENT_WORDS = 1000
_SKETCH_BITS = 31
# Counting needs about 40x the batch size in memory, and larger batches barely reduce the shuffle.
_COUNT_BATCH_BYTES = 2**21
# A word id packs the stem hash into the high 32 bits and the word hash into the low 32 bits. Both
# are odd, so stem keys (high bits only) and context keys (low bits only) stay distinct from it.
_LOW_32_BITS_MASK = 2**32 - 1
_START_TOKEN_ID = 2
_PUNCTUATION_TO_SPACE = np.array(
    [code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class SmoothingConfig:
    """The Kneser-Ney discount and the thresholds for selecting markers.

    A marker is at least ``min_ratio`` times as frequent in toxic texts, with a G-statistic of at
    least ``min_evidence``; the default corresponds to a p-value of about 0.0001.
    """

    discount: float = 0.75
    min_ratio: float = 8.0
    min_evidence: float = 15.0


class ToxicityModel(NamedTuple):
    """The two models' log-ratio: a per-word ``baseline`` plus ``weights`` (``key``, ``weight``)."""

    weights: DataFrame
    baseline: float
    calibration: Sigmoid


def train_toxicity(
    docs: DataFrame, labels: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> ToxicityModel:
    """Train a toxicity model on 80% of the labelled documents and calibrate it on the rest.

    ``labels`` has columns ``doc_id`` and ``toxic``. Labels other than 0 and 1 and labels for
    unknown documents are ignored, and conflicting labels resolve to 1. If the holdout set is
    missing a class, calibration uses all labelled documents; if a class is still missing, every
    text scores 0.
    """
    label = col("toxic").try_cast("double")
    valid_labels = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max(label) == 1).alias("toxic"))
    )
    valid_labels = materialize_join_side(valid_labels)
    labelled_docs = prepare_texts(docs).join(valid_labels, "doc_id")
    is_holdout = pmod(xxhash64("doc_id"), lit(_CALIBRATION_FOLDS)) == 0
    with staged(_count_ngrams(labelled_docs.where(~is_holdout))) as counts:
        model = ToxicityModel(
            *_compute_log_ratio_weights(counts, smoothing), Sigmoid(0.0, -math.inf)
        )
    for calibration_docs in (labelled_docs.where(is_holdout), labelled_docs):
        # Evidence is within 1,000 of zero, so rounding bounds the size of the collected histogram.
        log_ratios = _score_log_ratios(calibration_docs, model).join(
            valid_labels, "doc_id"
        )
        bins = log_ratios.groupBy(F.round("evidence", 2), "toxic").count().collect()
        if len({is_toxic for _, is_toxic, _ in bins}) == 2:
            columns = map(np.array, zip(*sorted(bins), strict=True))
            return model._replace(calibration=fit_sigmoid(*columns))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's per-word ``log_ratio`` and ``score``, its probability of being toxic.

    Scoring uses only the text, ignoring case and punctuation. An empty text gets the same score
    as a text of neutral words.

    Rows with a null ``doc_id`` are dropped, and duplicate ids keep the greatest text. Null texts
    are treated as empty, long texts are not truncated, and other columns are ignored. Empty input
    produces an empty result.
    """
    logit = model.calibration.slope * col("evidence") + model.calibration.intercept
    score = 1 / (1 + exp(-logit))
    return _score_log_ratios(prepare_texts(docs), model).select(
        "doc_id", "log_ratio", score.alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the deduplicated documents that score below ``threshold``, keeping all columns."""
    docs = deduplicate_documents(docs)
    return exclude_documents(
        docs, score_toxicity(docs, model).where(col("score") >= threshold)
    )


class _Tokens(NamedTuple):
    """Per-word arrays for a batch: the document index, word id, and previous word's context key."""

    owner: np.ndarray
    word: np.ndarray
    context: np.ndarray

    def keys(self) -> list[np.ndarray]:
        """Return the stem, word, context and bigram keys whose weights sum to each log-ratio."""
        return [
            self.word & ~_LOW_32_BITS_MASK,
            self.word,
            self.context,
            self.word ^ self.context << 32,
        ]


def _tokenize(texts: pa.Array) -> _Tokens:
    data, offsets = to_byte_buffers(texts)
    words = split_words(
        from_byte_buffers(_PUNCTUATION_TO_SPACE[data], offsets).cast(pa.large_string())
    )
    normalized = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"\pP", "")
    stems = pc.utf8_slice_codeunits(normalized, 0, _STEM_LENGTH).dictionary_encode()
    stem_hashes = (
        hash_strings(stems.dictionary)[stems.indices.to_numpy()].view(np.int64) | 1
    )
    word_ids = (
        stem_hashes << 32
        | hash_strings(normalized).view(np.int64) & _LOW_32_BITS_MASK
        | 1
    )[words.codes]
    doc_index = lengths_to_parent_indices(words.counts)
    return _Tokens(
        doc_index,
        word_ids,
        np.where(
            run_start_mask(doc_index),
            _START_TOKEN_ID,
            np.roll(word_ids, 1) & _LOW_32_BITS_MASK,
        ),
    )


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each bigram's documents by class, and sketch its preceding words in toxic documents."""
    for batch in rebatch_by_text_size(batches, _COUNT_BATCH_BYTES):
        tokens = _tokenize(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[tokens.owner]
        prev_context = np.where(
            run_start_mask(tokens.owner), _START_TOKEN_ID, np.roll(tokens.context, 1)
        )
        sketch_bit = is_toxic << (mix64(prev_context) % _SKETCH_BITS).astype(np.int64)
        order = np.lexsort((tokens.context, tokens.word))
        doc_index, word, context, is_toxic, sketch_bit = (
            column[order] for column in (*tokens, is_toxic, sketch_bit)
        )
        is_new_bigram = run_start_mask(word) | run_start_mask(context)
        is_first_in_doc = is_new_bigram | run_start_mask(doc_index)
        run_starts = np.flatnonzero(is_new_bigram)
        yield pa.record_batch(
            {
                "word": word[run_starts],
                "context": context[run_starts],
                "toxic": np.add.reduceat(
                    is_first_in_doc & is_toxic, run_starts, dtype=np.int64
                ),
                "ordinary": np.add.reduceat(
                    is_first_in_doc & ~is_toxic, run_starts, dtype=np.int64
                ),
                "sketch": np.bitwise_or.reduceat(sketch_bit, run_starts),
            }
        )


def _count_ngrams(labelled_docs: DataFrame) -> DataFrame:
    """Count words (null context), contexts (null word) and candidate marker bigrams by class.

    ``sightings`` estimates the number of distinct words that precede a bigram in toxic texts. Like
    the continuation counts, it is not inflated by duplicates or boilerplate.
    """
    schema = "word long, context long, toxic long, ordinary long, sketch long"
    bigrams = (
        labelled_docs.select("text", "toxic")
        .mapInArrow(_count_bigrams, schema)
        .repartition("word", "context")
        .groupBy("word", "context")
        .agg(*_sum_columns(*_CLASSES), bit_count(bit_or("sketch")).alias("bits"))
    )
    approx_distinct = F.round(-_SKETCH_BITS * log(1 - col("bits") / _SKETCH_BITS)).cast(
        "long"
    )
    ngrams = bigrams.withColumn(
        "sightings", least("toxic", approx_distinct)
    ).selectExpr(
        """stack(3,
            word, CAST(NULL AS long), least(toxic, 1L), least(ordinary, 1L), 0L,
            CAST(NULL AS long), context, toxic, ordinary, 0L,
            word, context, toxic, ordinary, sightings
        ) AS (word, context, toxic, ordinary, sightings)"""
    )
    keep_condition = (
        f"word IS NULL OR context IS NULL OR sightings >= {_MIN_DISTINCT_CONTEXTS}"
    )
    return (
        ngrams.where(keep_condition)
        .groupBy("word", "context")
        .agg(*_sum_columns(*_CLASSES, "sightings"))
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _is_marker(
    toxic_count: Column, totals: dict[str, Column], smoothing: SmoothingConfig
) -> Column:
    """Test whether an n-gram's toxic count is significantly high relative to ``ordinary``."""
    counts = {"toxic": toxic_count, "ordinary": col("ordinary")}
    rates = {
        name: coalesce_zero(try_divide(counts[name], totals[name])) for name in _CLASSES
    }
    pooled_rate = try_divide(sum(counts.values()), sum(totals.values()))
    g_terms = [
        coalesce_zero(counts[name] * log(try_divide(rates[name], pooled_rate)))
        for name in _CLASSES
    ]
    return (
        (toxic_count >= _MIN_DISTINCT_CONTEXTS)
        & (rates["toxic"] >= smoothing.min_ratio * rates["ordinary"])
        & (2 * sum(g_terms) >= smoothing.min_evidence)
    )


def _discounted_frequencies(
    totals: dict[str, Column], smoothing: SmoothingConfig
) -> dict[str, Column]:
    """Return the discounted relative frequency for each class."""
    return {
        f"own_{name}": greatest(
            try_divide(col(name) - smoothing.discount, total), lit(0.0)
        )
        for name, total in totals.items()
    }


def _backoff_aggregates() -> list[Column]:
    """Return per-class aggregates of the probability mass left for the next lower-order model."""
    return [
        (1 - coalesce_zero(deterministic_sum(f"own_{name}"))).alias(f"backoff_{name}")
        for name in _CLASSES
    ]


def _log_ratio(prefix: str) -> Column:
    return log(col(f"{prefix}_toxic") / col(f"{prefix}_ordinary"))


def _compute_log_ratio_weights(
    counts: DataFrame, smoothing: SmoothingConfig
) -> tuple[DataFrame, float]:
    """Compute the weight of each key and the baseline log-ratio for words without a weight."""
    words = counts.where("context IS NULL").select("word", *_CLASSES)
    [class_totals] = words.agg(
        *[coalesce_zero(F.sum(name)) for name in _CLASSES]
    ).collect()
    totals = dict(zip(_CLASSES, map(lit, class_totals), strict=True))
    pooled_prob = (col("toxic") + col("ordinary")) / max(sum(class_totals), 1)
    is_marker = _is_marker(col("toxic"), totals, smoothing)
    unigram_key = when(is_marker, col("word")).otherwise(
        col("word").bitwiseAND(~_LOW_32_BITS_MASK)
    )
    words = words.withColumns({"key": unigram_key, "shared": pooled_prob})

    markers = words.groupBy("key").agg(*_sum_columns(*_CLASSES)).where(is_marker)
    markers = materialize(
        markers.withColumns(_discounted_frequencies(totals, smoothing))
    )
    [backoffs] = markers.agg(*_backoff_aggregates()).collect()
    baseline = math.log(backoffs[0] / backoffs[1])
    # Lift is a word's probability in a class divided by its pooled probability.
    default_lifts = {f"lift_{name}": backoffs[f"backoff_{name}"] for name in _CLASSES}
    lifts = markers.withColumns(
        {
            f"lift_{c}": col(f"own_{c}") / pooled_prob + default_lifts[f"lift_{c}"]
            for c in _CLASSES
        }
    ).select("key", *default_lifts)
    lower_order = size_aware_join(words, lifts, ["key"], "left").fillna(default_lifts)

    # Scoring also adds a marker word's stem weight, so subtract it from the word's own weight.
    unigrams = lifts.select("key", (_log_ratio("lift") - baseline).alias("weight"))
    stem_key = nullif(col("key").bitwiseAND(~_LOW_32_BITS_MASK), col("key"))
    stem_weights = unigrams.toDF("stem", "stem_weight")
    unigrams = size_aware_join(
        unigrams.withColumn("stem", stem_key), stem_weights, ["stem"], "left"
    )
    unigram_weights = unigrams.select(
        "key", (col("weight") - coalesce_zero("stem_weight")).alias("weight")
    )
    bigram_weights = _compute_bigram_weights(
        counts, lower_order.select("word", "shared", *default_lifts), smoothing
    )
    return (
        materialize(
            unigram_weights.unionByName(bigram_weights)
            .groupBy("key")
            .agg(*_sum_columns("weight"))
        ),
        baseline,
    )


def _compute_bigram_weights(
    counts: DataFrame, lower_order: DataFrame, smoothing: SmoothingConfig
) -> DataFrame:
    """Compute the weights of marker bigrams and the backoff weights of their contexts."""
    totals = {name: col(f"total_{name}") for name in _CLASSES}
    context_totals = counts.where("word IS NULL").select(
        "context", *[col(name).alias(f"total_{name}") for name in _CLASSES]
    )
    bigrams = lookup_join(
        counts.where("sightings > 0"), context_totals, ["context"], "inner"
    )
    markers = bigrams.where(_is_marker(col("sightings"), totals, smoothing))
    markers = materialize(
        markers.withColumns(_discounted_frequencies(totals, smoothing))
    )
    backoffs = markers.groupBy("context").agg(*_backoff_aggregates())
    matched_unigrams = size_aware_join(
        lower_order, markers.select("word").distinct(), ["word"], "left_semi"
    )

    def compute_gain(name: str) -> Column:
        backoff_prob = col(f"backoff_{name}") * col(f"lift_{name}") * col("shared")
        return 1 + col(f"own_{name}") / backoff_prob

    gains = size_aware_join(
        size_aware_join(markers, backoffs, ["context"]), matched_unigrams, ["word"]
    ).withColumns({f"gain_{name}": compute_gain(name) for name in _CLASSES})
    bigram_key = col("word").bitwiseXOR(shiftleft("context", 32))
    weights = gains.select(bigram_key.alias("key"), _log_ratio("gain").alias("weight"))
    return weights.union(backoffs.select("context", _log_ratio("backoff")))


def _score_log_ratios(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each text's ``log_ratio`` and ``evidence``, its standardized excess over the baseline.

    The weights are broadcast if they are small enough, and joined otherwise.
    """
    texts = texts.select("doc_id", "text")
    sum_weights = (
        _sum_weights_by_broadcast
        if fits_broadcast(model.weights)
        else _sum_weights_by_join
    )
    n_words = col("n_words") + _NEUTRAL_WORDS
    mean_weight = col("weight") / n_words
    std_error = sqrt(1 / n_words + 1 / _MAX_INDEPENDENT_WORDS)
    return sum_weights(texts, model.weights).select(
        "doc_id",
        (model.baseline + mean_weight).alias("log_ratio"),
        (mean_weight / std_error).alias("evidence"),
    )


def _sum_weights_by_broadcast(texts: DataFrame, weights: DataFrame) -> DataFrame:
    table = weights.toArrow()
    broadcast_weights = texts.sparkSession.sparkContext.broadcast(
        (pd.Index(table["key"].to_numpy()), np.append(table["weight"].to_numpy(), 0.0))
    )

    def sum_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_index, values = broadcast_weights.value
        for batch in rebatch_by_text_size(batches):
            tokens = _tokenize(batch["text"])
            word_weights = sum(
                values[key_index.get_indexer(keys)] for keys in tokens.keys()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.bincount(tokens.owner, minlength=len(batch)),
                    "weight": np.bincount(
                        tokens.owner, word_weights, len(batch)
                    ).astype(np.float64),
                }
            )

    return texts.mapInArrow(sum_weights, "doc_id long, n_words long, weight double")


def _sum_weights_by_join(texts: DataFrame, weights: DataFrame) -> DataFrame:
    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            tokens = _tokenize(batch["text"])
            # Sentinel key 0 has no weight; it ensures texts without words still produce a row.
            keys = [*tokens.keys(), np.zeros(len(batch), np.int64)]
            doc_index = np.append(
                np.tile(tokens.owner, len(keys) - 1), np.arange(len(batch))
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_index),
                "n_words": np.bincount(tokens.owner, minlength=len(batch))[doc_index],
                "key": np.concatenate(keys),
            }
            grouped = pa.table(columns).group_by(list(columns), use_threads=False)
            yield from grouped.aggregate([([], "count_all")]).to_batches()

    schema = "doc_id long, n_words long, key long, count_all long"
    return (
        lookup_join(texts.mapInArrow(count_keys, schema), weights, ["key"])
        .groupBy("doc_id", "n_words")
        .agg(coalesce_zero(F.sum(col("count_all") * col("weight"))).alias("weight"))
    )
