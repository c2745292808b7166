from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from costloom.llm import repeats
from costloom.llm.arrays import mix64
from costloom.llm.components import connected_components
from costloom.llm.corpus import (
    find_exact_duplicates,
    prepare_texts,
    deduplicate_documents,
)
from costloom.llm.repeats import make_record_dtype, repeated_records
from tests.llm.support import documents, make_edge_case_rows, texts_by_id
from tests.support import collect_sorted_rows


def test_deduplicates_by_id_keeping_max_text(spark):
    docs = documents(spark, make_edge_case_rows())
    assert sorted(collect_sorted_rows(prepare_texts(docs))) == list(
        texts_by_id(make_edge_case_rows()).items()
    )
    assert deduplicate_documents(docs).dtypes == docs.dtypes


def test_exact_duplicates_map_to_min_doc_id(spark, as_if_huge):
    texts = prepare_texts(
        documents(spark, {3: "é", 1: "é", 2: "b", 4: "é", 5: None, 6: ""})
    )
    duplicates, size = find_exact_duplicates(texts)
    assert (collect_sorted_rows(duplicates), size) == ([(3, 1), (4, 1), (6, 5)], 6)


@pytest.mark.parametrize("most_blocks", [2048, 3])
def test_finds_duplicate_keys_with_single_or_multiple_shuffles(
    spark, monkeypatch, most_blocks
):
    monkeypatch.setattr(repeats, "_BUCKET_RECORDS", 50_000)
    monkeypatch.setattr(repeats, "_MOST_BLOCKS", most_blocks)
    rng = Random(1)
    dtype = make_record_dtype(value="<i4")
    values_by_id = {
        doc_id: [0, *rng.sample(range(1, 9000), 20)] for doc_id in range(200)
    }

    def extract_records(batch):
        pairs = [
            (row["doc_id"], v) for row in batch.to_pylist() for v in row["text"].split()
        ]
        records = np.zeros(len(pairs), dtype)
        records["doc_id"], records["value"] = np.array(pairs, np.int64).T
        records["key"] = mix64(records["value"])
        return records

    docs = documents(
        spark,
        {doc_id: " ".join(map(str, values)) for doc_id, values in values_by_id.items()},
    )
    counts = Counter(value for values in values_by_id.values() for value in values)
    expected = [
        (doc_id, v)
        for doc_id, values in values_by_id.items()
        for v in values
        if counts[v] > 1
    ]
    with repeated_records(
        prepare_texts(docs), extract_records, dtype, 1e6, batch_bytes=1000
    ) as duplicates:
        assert collect_sorted_rows(
            duplicates.select("doc_id", "value")
        ) == collect_sorted_rows(expected)


def test_hot_key_is_distributed_across_all_buckets():
    records = np.zeros(10_000, make_record_dtype())
    records["doc_id"] = np.arange(len(records))
    blocks = repeats._partition_records(records, bucket=0, digit=0, base=10)[
        "block"
    ].to_pylist()
    assert max(int.from_bytes(block[:8], "little") for block in blocks) < 1200


def test_repartitioning_is_independent_of_block_order():
    dtype = make_record_dtype()
    records = np.zeros(100, dtype)
    records["doc_id"] = np.arange(len(records))
    blocks = pa.table(repeats._partition_records(records, bucket=0, digit=0, base=4))
    first, second = (
        repeats._unpack_blocks(ordered_blocks, dtype)
        for ordered_blocks in (blocks, blocks[::-1])
    )
    assert repeats._partition_records(first, 0, 1, 4) == repeats._partition_records(
        second, 0, 1, 4
    )


def test_connected_components_handles_shuffled_chain_star_and_self_loop(spark):
    chain = Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((200, n) for n in range(100, 150)),
        (7, 7),
    ]
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = {n: 0 for n in range(1, 40)} | {n: 100 for n in [*range(101, 150), 200]}
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected.items())
