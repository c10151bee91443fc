"""Small test corpora. All words, insults and texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    " \t\r\n\x0b\x0c",
    "  two  spaces, a\ttab and\n\n\nlines  ",
    "it's 1234 o'clock; we'll see \n next",
    "Éaiantre größer ñandú 日本語の文章 🙂👍🏽 e\u0301",
    "no\xa0break \xa0 and \u2028 wide \u3000 blanks \x85 \x1c \x00",
    "▁marked▁ <s> <|endoftext|> \\ \ufffd",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    *"version row is_first salt size digest bytes spans anchor wanted rank order count".split(),
    *"Kept keep_id fingerprint component_id n_removed removed offset ids with.dot".split(),
]


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, using its name as the value."""
    for name in CONFLICTING_COLUMNS:
        df = df.selectExpr("*", f"'{name}' AS `{name}`")
    return df


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words separated by single spaces."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}
