"""Small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = "key count row size score start spans place part group list tokens toxic ids".split()


def random_words(rng: Random, count: int) -> list[str]:
    syllables = ["ka", "lo", "mi", "nu", "ré", "sa", "tü", "vo", "ña", "ze"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = random_words(rng, rng.randint(len(words) == 1, 2))
    return " ".join(words)


def documents(spark: SparkSession, rows: list[tuple] | dict) -> DataFrame:
    """Build a multi-partition document DataFrame with extra columns that must not affect results."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    columns = {
        "source": pa.array(["made-up"] * len(rows), pa.string()),
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "n_chars": pa.array(
            [row[1] and len(row[1]) or None for row in rows], pa.int64()
        ),
        **{name: pa.nulls(len(rows), pa.string()) for name in CONFLICTING_COLUMN_NAMES},
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls, empty and long texts, duplicate texts, rows and IDs, and extreme IDs."""
    rng = Random(7)
    text = random_text(rng, 60)
    long_text = random_text(rng, 40_000)
    return [
        (None, text),
        (None, None),
        (-(2**63), text),
        (2**63 - 1, text),
        (-5, None),
        (-4, None),
        (-3, ""),
        (-2, " \t\r\n "),
        (9001, text.upper()),
        (9002, "twice the same row"),
        (9002, "twice the same row"),
        (9003, "one id"),
        (9003, "two texts"),
        (9003, None),
        (9004, long_text),
        (9005, "a start " + long_text),
        (9006, "z" * 70_000),
        (9007, "z" * 300),
        (9008, "字 🙂 é \x00 <|endoftext|> ^ İ"),
    ]


def texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null ID, in ascending order, to its maximum text. Null texts count as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
