"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = (
    "ba co de fi gu ha jo ke li mo nu pa re si to vu wa ze an el in or ul".split()
)
_STOP_WORDS = "the of and to a in is that it for was on with as".split()

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMN_NAMES = "row row_key words place offset total slice block size votes node host others".split()


def words(seed: int, count: int) -> list[str]:
    """Generate synthetic words, nearly all of them distinct."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=4)) for _ in range(count)]


def prose(seed: int, count: int = 120) -> str:
    """Generate ten-word sentences from synthetic words and stop words."""
    rng = random.Random(seed)
    tokens = [
        rng.choice(_STOP_WORDS) if rng.random() < 0.4 else w for w in words(seed, count)
    ]
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    tokens = text.split(" ")
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(tokens)
    )


def make_documents(
    spark: SparkSession, rows: Iterable[tuple | str | None]
) -> DataFrame:
    """Build a DataFrame from texts (with sequential IDs) or ``(id, text[, source])`` tuples."""
    rows_with_ids = (
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    )
    padded_rows = [(*row, "web")[:3] for row in rows_with_ids]
    return spark.createDataFrame(padded_rows, "doc_id long, text string, source string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that operators must tolerate: conflicting names, a dotted name and a map."""
    edge_case_columns = {"a.b": F.lit(1), "tags": F.create_map(F.lit("k"), F.lit("v"))}
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")) | edge_case_columns
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and long texts, duplicate IDs and rows."""
    long_text = prose(90, 30_000)
    return [
        (1, prose(1), "web"),
        (1, prose(1), "web"),
        (2, prose(1), None),
        (3, None, "web"),
        (4, "", "books"),
        (5, " \t\n\x0b\x0c\r", None),
        (6, long_text, "books"),
        (7, replace_words(long_text, 15_000), "books"),
        (8, prose(2), "web"),
        (8, prose(3), "web"),
        (9, prose(3), "web"),
        (10, "Ünïcödé 😀 東京\xa0x " * 30, "web"),
        (11, "z" * 5000, "web"),
        (-12, "two words", "web"),
        (None, prose(1), "web"),
        (None, prose(4), None),
        (None, None, None),
    ]
