from random import Random

import pytest

from costloom.llm.decontamination import find_contamination, decontaminate
from costloom.sources.tables import ParquetFolder
from tests.llm.support import documents, make_edge_case_rows, random_text, texts_by_id
from tests.support import get_executed_plan, collect_sorted_rows

# The benchmark questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{a} walks {n} {unit} to the market and meets {b}, who has already walked {m} {unit}. "
    "How much further has {b} walked than {c}?"
)
ORIGINAL_VALUES = dict(a="Alice", b="Bob", c="Alice", n="3", m="7", unit="miles")
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(**ORIGINAL_VALUES)


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").selectExpr(
        "*", "1 AS view"
    )


def make_variant(**overrides):
    return f"some words before. {QUESTION_TEMPLATE.format(**ORIGINAL_VALUES | overrides)} and some after"


@pytest.mark.parametrize("plan", ["broadcast", "as_if_huge"])
def test_detects_copies_and_consistent_variants(spark, request, plan):
    if plan == "as_if_huge":
        request.getfixturevalue(plan)
    texts = {
        1: make_variant(),
        2: make_variant(n="1,250.5", m="twelve"),
        3: make_variant(a="Zoë", c="Zoë", b="Omar", unit="km"),
        4: BENCHMARK_ITEM.upper(),
        5: BENCHMARK_ITEM.lower().replace(",", "").replace(" ", "\n"),
        6: make_variant(n="5", m="5"),
        7: BENCHMARK_ITEM.replace("who has already", "who has, they say, already"),
        8: make_variant(a="Carl", b="Dana", c="Erik"),
        9: make_variant(a="Carl", b="Carl", c="Carl"),
        10: " ".join(BENCHMARK_ITEM.split()[:12]),
        11: " ".join(BENCHMARK_ITEM.split()[:13]),
    }
    matches_df = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, [(70, BENCHMARK_ITEM)])
    )
    changed_word_counts = {1: 0, 2: 2, 3: 6, 4: 0, 5: 0, 6: 2, 7: 0}
    expected = [
        (doc_id, 70, 24, 24, count) for doc_id, count in changed_word_counts.items()
    ]
    assert collect_sorted_rows(matches_df) == collect_sorted_rows(
        [*expected, (11, 70, 13, 24, 0)]
    )


def test_matches_brute_force_on_plain_words(spark):
    rng = Random(1)
    items = {
        item_id: random_text(rng, rng.randint(5, 30)).split() for item_id in range(12)
    }
    texts = {}
    for doc_id in range(80):
        item = items[rng.randrange(12)]
        excerpt = item[rng.choice([0, 0, 3]) : rng.randint(5, 40)]
        texts[doc_id] = " ".join(
            [random_text(rng, 20), *excerpt, random_text(rng, doc_id % 3)]
        )
    expected = []
    for doc_id, text in texts.items():
        for item_id, item in items.items():
            ngrams = {i: " ".join(item[i : i + 8]) for i in range(len(item) - 7)}
            match_starts = [
                i for i, ngram in ngrams.items() if f" {ngram} " in f" {text} "
            ]
            n_covered = len({i + offset for i in match_starts for offset in range(8)})
            if n_covered >= min(13, len(item)):
                expected.append((doc_id, item_id, n_covered, len(item), 0))
    rows = [(item_id, " ".join(item)) for item_id, item in items.items()]
    assert len(expected) > 20
    matches_df = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, rows)
    )
    assert collect_sorted_rows(matches_df) == collect_sorted_rows(expected)


def test_numeric_only_item_requires_exact_match(spark):
    numbers = " ".join(map(str, range(1, 15)))
    docs_df = documents(spark, {1: numbers, 2: numbers.replace("1", "8")})
    assert collect_sorted_rows(
        find_contamination(docs_df, make_benchmark_df(spark, [(7, numbers)]))
    ) == [(1, 7, 14, 14, 0)]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rows = [
        *make_edge_case_rows(),
        (1, f"{random_text(Random(2), 30_000)} {BENCHMARK_ITEM}"),
        (2, f"{BENCHMARK_ITEM} " * 50),
    ]
    invalid_items = [(2, None), (3, ""), (4, "two texts")]
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            *invalid_items,
        ],
    )
    docs_df = documents(spark, rows)
    matches_df = find_contamination(docs_df, benchmark_df).select("doc_id", "item_id")
    assert collect_sorted_rows(matches_df) == collect_sorted_rows(
        [(1, 1), (1, None), (2, 1), (2, None)]
    )
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in clean_df.collect()) == list(
        texts_by_id(make_edge_case_rows())
    )


def test_handles_empty_tables(spark, no_documents):
    assert (
        find_contamination(
            no_documents, make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
        ).count()
        == 0
    )
    assert (
        decontaminate(
            documents(spark, {1: BENCHMARK_ITEM}), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_plans_have_no_python_udfs_or_cartesian_products(spark, small_dir, monkeypatch):
    docs_df, benchmark_df = map(
        ParquetFolder(spark, small_dir).read, ["documents", "benchmark"]
    )
    plans = []
    original_checkpoint = type(docs_df).checkpoint
    monkeypatch.setattr(
        type(docs_df),
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or original_checkpoint(df),
    )
    plans.append(get_executed_plan(find_contamination(docs_df, benchmark_df)))
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("Python", "Arrow", "Cartesian")
    )
