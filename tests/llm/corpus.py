"""Synthetic corpus generators and shared test helpers."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelkit.session import create_local_dataframe

SYLLABLES = "ba co du é fi go hu ji ka lo mü ne pi ro sa tu vo wa xe zo".split()

# Output and intermediate column names used by the operators, plus two that need escaping.
CONFLICTING_COLUMNS = (
    "found value row rest key doc doc_rank doc_hash line size rank part node digest count kept"
    " is_duplicate contaminated n_removed_lines a.b c`d"
).split()

Doc = tuple[int | None, str | None]


def random_words(rng: random.Random, n: int) -> list[str]:
    """Generate `n` random words, nearly all distinct."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n)]


def random_prose(rng: random.Random, n_lines: int = 4, n_words: int = 25) -> str:
    """Generate random text with one sentence per line."""
    return "\n".join(
        " ".join(random_words(rng, n_words)).capitalize() + "." for _ in range(n_lines)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index, replacement in zip(
        rng.sample(range(len(words)), n_edits), random_words(rng, n_edits)
    ):
        words[index] = replacement
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Build documents with nulls, empty and long texts, duplicate rows and IDs, and special characters."""
    rng = random.Random(99)
    duplicate_text = random_prose(rng)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\n"),
        (None, random_prose(rng)),
        (None, None),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, random_prose(rng)),
        (9005, random_prose(rng)),
        (
            -(2**63),
            "Ünï code 漢字 😀 İ ΟΔΟΣ é\r\nx\x0by\x0cz \x00 \x01 it's <|endoftext|>",
        ),
        (2**63 - 1, "x" * 700_000),
        (9006, random_prose(rng, 60, 400)),
    ]


def make_docs_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to expose name collisions."""
    df = create_local_dataframe(spark, docs, "doc_id long, text string")
    return df.select("*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def rank(doc: Doc) -> tuple[bool, int]:
    """Return a sort key that orders documents by ID, nulls last."""
    return doc[0] is None, doc[0] or 0


def collect_and_check_rows(
    result_df: DataFrame, docs: Sequence[Doc], overwritten_columns: Sequence[str] = ()
) -> list[Row]:
    """Collect the result, asserting one row per input row and that extra columns are preserved."""
    rows = result_df.collect()
    assert sorted(rank((row.doc_id, None)) for row in rows) == sorted(map(rank, docs))
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert all(
        row[name] == "own"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_columns
    )
    return rows
