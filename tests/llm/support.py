"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "document key row node shard size score spans matches items position epoch weight origin blob due".split()


def generate_text(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate random words made of lowercase letters that are not hex digits."""
    rng = random.Random(seed)
    return " ".join(
        str(rng.randrange(vocabulary)).translate(_DIGITS_TO_LETTERS)
        for _ in range(num_words)
    )


_DIGITS_TO_LETTERS = str.maketrans("0123456789", "klmnoprstu")

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "\ufeffnaïve\u00a0café 東京 😀😀 \x00 e\u0301 \u2028 \x1c \x85 end"),
    (9005, "z" * 5000),
    (9006, generate_text(30_000, seed=9006)),
    (None, generate_text(90, seed=9007)),
    (None, None),
    (9008, generate_text(120, seed=9008)),
    (9008, generate_text(120, seed=9008)),
    (9009, generate_text(40, seed=9009)),
    (9009, generate_text(50, seed=9010)),
    (-(2**62), "one"),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names collide with the operators' own."""
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return make_df(spark, ddl, rows).repartition(3, "doc_id").withColumns(extra_columns)


def sample_rows(
    sample_data: Path,
    scale: str,
    table: str = "documents",
    columns: str = "doc_id text",
) -> list[tuple]:
    arrow_table = pq.read_table(
        sample_data / scale / f"{table}.parquet", columns=columns.split()
    )
    return list(zip(*arrow_table.to_pydict().values()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: Sequence, n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with words that occur nowhere else."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"x{seed}y{pos}".translate(_DIGITS_TO_LETTERS)
    return " ".join(words)


def find_consecutive_runs(positions: set[int]) -> list[tuple[int, int]]:
    """Return maximal runs of consecutive positions as half-open ``(start, end)`` intervals."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def assert_same_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Like ``assert_rows_equal``, but compares values exactly and supports nested values."""

    def normalize(value: object) -> object:
        return (
            tuple(map(normalize, value)) if isinstance(value, list | tuple) else value
        )

    actual_rows, expected_rows = (
        sorted(map(normalize, rows), key=repr) for rows in (actual.collect(), expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row
