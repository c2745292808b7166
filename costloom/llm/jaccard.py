"""Exact document similarity join on the Jaccard index of word shingles.

1. Exact duplicates are excluded, and an inverted index is built over the remaining documents using
   the signatures from ``segments``. Only signatures that occur more than once are kept.
2. Each document selects the probe units with the shortest posting lists, which avoids
   boilerplate and empty segments.
3. Documents that share posting lists are grouped into blocks of bounded size. A document is
   replicated to each block containing one of its candidates and verified against the actual text.

Candidate pairs are never materialized as rows, so a large cluster of near-duplicates does not
cause a quadratic shuffle.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    getbit,
    greatest,
    inline,
    least,
    lit,
    max_by,
    mode,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from costloom.llm.components import connected_components
from costloom.llm.corpus import (
    find_exact_duplicates,
    prepare_texts,
    deduplicate_documents,
    exclude_documents,
)
from costloom.llm.joins import (
    compute_salt_counts,
    materialize_join_side,
    salt_skewed_keys,
)
from costloom.llm.overlaps import compute_similarity_mask, build_spanning_forest
from costloom.llm.repeats import repeated_records
from costloom.llm.segments import (
    DELETION,
    OPEN_SUBSET,
    SET_SIZE,
    SIGNATURE_DTYPE,
    signatures,
)
from costloom.operators.skew import lookup_join, size_aware_join
from costloom.session import materialize, staged

_BYTES_PER_WORD = 6
# Even a very short document occupies a full row or column of the overlap matrix.
_MIN_WEIGHT = 128
_EVEN_PARTS_MASK = 0x5555555555555555


@dataclass(frozen=True)
class JaccardJoin:
    """Settings for matching documents whose ``n``-word shingle sets meet a Jaccard ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``n`` words is a single shingle. A text with no words has no shingles and matches nothing, not
    even its exact duplicates. The threshold is inclusive.

    Rows with a null id are dropped, and duplicate ids keep the greatest text. Null text is treated
    as empty, long text is not truncated, and other columns are ignored. Empty input produces an
    empty result.

    The remaining settings only affect performance. One-deletion neighbourhoods dominate the index
    size, so they are indexed for only ``neighbourhood_share`` of the segments. Each side of a
    verification tile holds about ``block_shingles`` shingles.
    """

    n: int = 5
    threshold: float = 0.8
    neighbourhood_share: float = 0.25
    block_shingles: int = 2**17

    def __post_init__(self):
        if self.n < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "n must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


class _InvertedIndex(NamedTuple):
    texts: DataFrame
    copies: DataFrame
    sizes: DataFrame
    probes: DataFrame
    postings: DataFrame


def cluster_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    Each document is first verified against its anchors only. Documents connected in that pass are
    never compared with each other, so a cluster of near-duplicates is processed in linear time.
    """
    with _build_index(docs, join) as index:
        doc_anchors = _assign_anchors(index)
        anchor_probes = doc_anchors.filter("doc_id <> anchor").withColumnRenamed(
            "anchor", "block"
        )
        anchors = anchor_probes.select("block", col("block").alias("doc_id")).distinct()
        anchor_components = connected_components(
            _verify(index.texts, anchor_probes, anchors, join)
        )
        remaining_edges = _verify(
            index.texts,
            *_plan_block_probes(
                index, _assign_known_classes(doc_anchors, anchor_components), join
            ),
            join,
        )
        components = connected_components(anchor_components.union(remaining_edges))
        originals = index.sizes.join(components, "doc_id", "left")
        clustered = materialize(originals.withColumnRenamed("doc_id", "original_id"))
    duplicates = lookup_join(index.copies, clustered, ["original_id"])
    all_docs = clustered.withColumn("doc_id", col("original_id")).unionByName(
        duplicates
    )
    component_id = when(col("size") > 0, coalesce("component_id", "original_id"))
    return all_docs.select(
        "doc_id",
        col("size").cast("long").alias("n_shingles"),
        coalesce(component_id, "doc_id").alias("component_id"),
    )


def find_similar_pairs(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return every matching pair as ``doc_id`` and ``partner_id``, the smaller of the two ids.

    A group of exact duplicates is represented by its smallest id. Every other member appears once,
    with that id as its partner and ``is_copy`` set to true.
    """
    with _build_index(docs, join) as index:
        doc_classes = _assign_known_classes(
            _assign_anchors(index), index.copies.limit(0)
        )
        edges = _verify(
            index.texts,
            *_plan_block_probes(index, doc_classes, join),
            join,
            all_links=True,
        )
        ordered_pairs = edges.select(
            greatest(*edges.columns), least(*edges.columns), lit(False)
        )
        non_empty_ids = index.sizes.filter("size > 0").select(
            col("doc_id").alias("original_id")
        )
        duplicates = lookup_join(
            index.copies, non_empty_ids, ["original_id"], "left_semi"
        )
        pairs = ordered_pairs.distinct().union(
            duplicates.select("doc_id", "original_id", lit(True))
        )
        return materialize(pairs.toDF("doc_id", "partner_id", "is_copy"))


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all its columns."""
    docs = deduplicate_documents(docs)
    return exclude_documents(
        docs, cluster_near_duplicates(docs, join).filter("doc_id <> component_id")
    )


@contextmanager
def _build_index(docs: DataFrame, join: JaccardJoin) -> Iterator[_InvertedIndex]:
    """Yield an inverted index of the posting lists each document probes and their postings."""
    texts = prepare_texts(docs)
    duplicates, n_bytes = find_exact_duplicates(texts)
    share = join.neighbourhood_share
    signature_fn = partial(
        signatures, n=join.n, threshold=join.fraction, neighbourhood_share=share
    )
    expected_records = 2 * (1 / join.threshold - 1 + share) * n_bytes / _BYTES_PER_WORD
    with repeated_records(
        exclude_documents(texts, duplicates),
        signature_fn,
        SIGNATURE_DTYPE,
        expected_records,
    ) as records:
        sizes = records.filter(col("kind") == SET_SIZE).select("doc_id", "size")
        entries = records.filter(col("kind") != SET_SIZE)
        with staged(_allocate_probes(entries)) as probes:
            all_postings = entries.filter("home").select(
                "doc_id",
                "size",
                "band",
                _posting_list_id(col("kind") == DELETION).alias("list"),
            )
            probed_lists = probes.select("list").distinct()
            with staged(
                size_aware_join(all_postings, probed_lists, ["list"], "left_semi")
            ) as postings:
                yield _InvertedIndex(texts, duplicates, sizes, probes, postings)


def _posting_list_id(is_deletion: Column | bool) -> Column:
    """Return the posting list id. Each key has one list for subsets and one for deletions."""
    return 2 * col("key") + lit(is_deletion).cast("long")


def _allocate_probes(entries: DataFrame) -> DataFrame:
    """Return each ``list`` a document must probe per ``band`` after skipping its costliest units.

    A unit's cost is the total length of the posting lists it reads. Units absent from ``entries``
    have zero cost.
    """
    is_deletion = col("kind") == DELETION
    list_lengths = (
        entries.filter("home")
        .groupBy("key")
        .agg(
            count_if(~is_deletion).alias("n_subsets"),
            count_if(is_deletion).alias("n_deletions"),
        )
    )

    def build_read(unit: Column | int, use_deletion_list: bool, cost: Column) -> Column:
        return struct(
            lit(unit).alias("unit"),
            _posting_list_id(use_deletion_list).alias("list"),
            cost.alias("cost"),
        )

    self_count = (col("home") & ~is_deletion).cast("long")
    is_open_subset = col("kind") == OPEN_SUBSET
    reads = array(
        build_read(1 + is_deletion.cast("int"), False, col("n_subsets") - self_count),
        build_read(2, True, when(is_open_subset, col("n_deletions"))),
    )
    band_cols = ["doc_id", "size", "band", "spare"]
    segments = (
        lookup_join(entries, list_lengths, ["key"], "inner")
        .select(
            *band_cols,
            "segment",
            (is_open_subset | is_deletion).alias("opened"),
            inline(reads),
        )
        .filter("cost > 0")
        .repartition("doc_id")
        .groupBy(*band_cols, "segment", "opened")
        .agg(collect_list(struct("unit", "list", "cost")).alias("reads"))
    )

    def compute_unit_cost(unit: Column | int) -> Column:
        read_costs = F.filter("reads", lambda read: read["unit"] == unit)["cost"]
        return aggregate(
            read_costs, lit(0).cast("long"), lambda total, cost: total + cost
        )

    # A segment's second unit depends on its first, so it must be skipped before the first is.
    sort_order = [desc("cost"), "segment", desc("unit")]
    cost_window = Window.partitionBy("doc_id", "band").orderBy(*sort_order)
    units = sequence(lit(1), 1 + col("opened").cast("int"))
    return (
        segments.withColumn("unit", explode(units))
        .withColumn(
            "cost", greatest(compute_unit_cost(1), compute_unit_cost(col("unit")))
        )
        .withColumn(
            "lists", F.filter("reads", lambda read: read["unit"] == col("unit"))["list"]
        )
        .withColumn("skipped", row_number().over(cost_window) <= col("spare"))
        .filter("NOT skipped")
        .select("doc_id", "size", "band", explode("lists").alias("list"))
    )


def _assign_anchors(index: _InvertedIndex) -> DataFrame:
    """Assign each candidate (``doc_id``, ``size``) an ``anchor`` its near-duplicates likely share.

    A posting list's ``leader`` is the member that appears in the most lists. A document's anchor
    in a band is the most frequent leader of its lists in that band. The choice of anchor affects
    only the number of comparisons, not correctness.
    """
    memberships = index.probes.unionByName(index.postings)
    with_list_counts = index.postings.withColumn(
        "n_lists", count("*").over(Window.partitionBy("doc_id"))
    )
    leaders = with_list_counts.groupBy("list").agg(
        max_by("doc_id", struct("n_lists", "doc_id")).alias("leader")
    )
    with_leaders = size_aware_join(memberships, leaders, ["list"])
    anchors = with_leaders.groupBy("doc_id", "size", "band").agg(
        mode("leader", True).alias("anchor")
    )
    return materialize(anchors.drop("band"))


def _assign_known_classes(doc_anchors: DataFrame, components: DataFrame) -> DataFrame:
    """Label each candidate with its current component (``known_class``) and probe group (``crowd``).

    The probe group is the smallest component id among the candidate's anchors.
    """
    probe_groups = size_aware_join(
        doc_anchors, components.toDF("anchor", "crowd"), ["anchor"], "left"
    )
    return (
        probe_groups.groupBy("doc_id")
        .agg(F.min(coalesce("crowd", "anchor")).alias("crowd"))
        .join(components.toDF("doc_id", "known_class"), "doc_id", "left")
        .withColumn("known_class", coalesce("known_class", "doc_id"))
    )


def _weight() -> Column:
    return greatest("size", lit(_MIN_WEIGHT))


def _assign_blocks(
    probes: DataFrame, postings: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Assign each indexed candidate a block: a blocking key (``district``) and a salt (``part``).

    Documents probed by the same group (``crowd``) are co-located to avoid replicating that group
    once per document. A document's blocking key is therefore the group that most often probes its
    most-probed posting list. Members of that group's own component get odd salts, and all other
    documents get even salts.
    """
    probe_stats = probes.groupBy("list").agg(
        count("*").alias("n_probes"), mode("crowd", True).alias("district")
    )
    keyed_docs = materialize(
        size_aware_join(postings, probe_stats, ["list"])
        .groupBy("doc_id", "size", "known_class")
        .agg(F.max(struct("n_probes", "district"))["district"].alias("district"))
        .withColumn("is_own", (col("known_class") == col("district")).cast("int"))
    )
    salted_docs = salt_skewed_keys(
        keyed_docs, ["district", "is_own"], _weight(), join.block_shingles, ["doc_id"]
    )
    return salted_docs.selectExpr("doc_id", "district", "2 * part + is_own AS part")


def _plan_block_probes(
    index: _InvertedIndex, doc_classes: DataFrame, join: JaccardJoin
) -> tuple[DataFrame, DataFrame]:
    """Return the blocks each document must probe and the block each document is indexed in.

    The larger set in a pair probes the smaller, and documents skip their own ``known_class``. The
    salts of each blocking key (``district``) are tracked in bitmasks, 64 per row.
    """
    doc_classes = materialize_join_side(doc_classes)
    probes, postings = (
        df.join(doc_classes, "doc_id") for df in (index.probes, index.postings)
    )
    block_assignments = _assign_blocks(probes, postings, join)
    known_class = col("known_class")
    list_blocks = (
        postings.join(materialize_join_side(block_assignments), "doc_id")
        .groupBy("list", "district", expr("part - part % 64 AS first_part"))
        .agg(
            bit_or(expr("shiftleft(1L, int(part % 64))")).alias("parts"),
            when(F.min(known_class) == F.max(known_class), F.min(known_class)).alias(
                "only_class"
            ),
            F.min(struct("size", "doc_id")).alias("smallest"),
            F.max("size").alias("largest"),
        )
    )
    other_class_mask = when(known_class == col("district"), _EVEN_PARTS_MASK).otherwise(
        -1
    )
    set_bits = F.filter(
        sequence(lit(0), lit(63)), lambda bit: getbit("parts", bit) == 1
    )
    block_probes = (
        size_aware_join(probes, list_blocks, ["list"])
        .filter(~known_class.eqNullSafe(col("only_class")))
        .filter(col("smallest") < struct("size", "doc_id"))
        .filter(col("largest") + 1 > col("size") * join.threshold)
        .groupBy("doc_id", "size", "district", "first_part")
        .agg(bit_or(col("parts").bitwiseAND(other_class_mask)).alias("parts"))
        .withColumn("bit", explode(set_bits))
        .withColumn("part", col("first_part") + col("bit"))
    )
    block = xxhash64("district", "part").alias("block")
    return materialize(
        block_probes.select(block, "doc_id", "size")
    ), block_assignments.select(block, "doc_id")


def _verify(
    texts: DataFrame,
    visitors: DataFrame,
    residents: DataFrame,
    join: JaccardJoin,
    all_links: bool = False,
) -> DataFrame:
    """Verify candidates within each block and return edges as (``visitor``, ``resident``).

    Returns every matching pair if ``all_links`` is set, otherwise only enough edges to form the
    same components. Each block's probe side (``visitors``) is salted, and its indexed side
    (``residents``) is replicated to every salt.
    """
    n, threshold = join.n, join.fraction
    salt_counts = materialize(
        compute_salt_counts(visitors, ["block"], _weight(), join.block_shingles)
    )
    both_sides = visitors.select(
        "block", "doc_id", lit(False).alias("resides")
    ).unionByName(residents.select("block", "doc_id", lit(True).alias("resides")))
    salts = when(col("resides"), sequence(lit(0), col("n_parts") - 1)).otherwise(
        array(pmod(xxhash64("doc_id", "block"), "n_parts"))
    )
    with_salt_counts = size_aware_join(both_sides, salt_counts, ["block"])
    tile_assignments = materialize_join_side(
        with_salt_counts.select(*both_sides.columns, explode(salts).alias("part"))
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        doc_ids = tile["doc_id"].to_numpy()
        is_indexed = tile["resides"].to_numpy()
        rows, columns = np.nonzero(
            compute_similarity_mask(
                tile["text"].combine_chunks(), is_indexed, n, threshold
            )
        )
        endpoints = doc_ids[~is_indexed][rows], doc_ids[is_indexed][columns]
        edges = (
            [ids[endpoints[0] != endpoints[1]] for ids in endpoints]
            if all_links
            else build_spanning_forest(*endpoints)
        )
        return pa.table(list(edges), ["visitor", "resident"])

    tiles = texts.join(tile_assignments, "doc_id").groupBy("block", "part")
    return tiles.applyInArrow(verify_tile, "visitor long, resident long")
