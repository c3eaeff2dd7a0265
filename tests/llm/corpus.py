"""Builders for small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditmart.session import create_local_df

SYLLABLES = ("ka", "lo", "mi", "nu", "pe", "ri", "so", "ta", "vu", "ze")

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One two\tthree\nfour",
    "1234 5678 ?!",
    "É é   ß İ K \U0001f600 中文 é é  ́a",
    "nul\x00byte it's 'll x  \n\n  y \x1c z",
    "before <|endoftext|> after",
    "x" * 3000,
    "ka lo mi nu pe " * 30_000,
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score size words key row_id row bucket ids copy label lines weight cap".split()
)


def generate_words(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(
    seed: int, num_words: int = 40, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate ``num_words`` random words, grouped into eight-word sentences."""
    words = generate_words(seed, num_words, syllables)
    return " ".join(
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, num_words, 8)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    return with_conflicting_columns(create_local_df(spark, rows, schema).repartition(3))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows for the edge-case texts, plus a duplicate row, two texts sharing an ID, and rows with null IDs."""
    duplicates = [
        (50, generate_text(1)),
        (50, generate_text(1)),
        (51, generate_text(2)),
        (51, generate_text(3)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicates,
        (None, generate_text(4)),
        (None, None),
    ]
