"""Helpers for building small test corpora. All words and edge-case texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.tables import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï\u00a0côdé 東京 😀 e\u0301 \u2028 \x00 \x85 end",
    "a" * 5000,
    "it's   <|endoftext|>\n\n\n  12345 DON'T \\ ",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    """_place _slice block blocks code component_id content copies digest expected host
    ids layout matches n_tokens node original page path payload rank row score shard size target
    turns weight odd.name""".split()
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()


def random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate synthetic words with few duplicates."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate a line of ``num_words`` space-separated random words."""
    return " ".join(random_words(rng, num_words))


def create_df_with_conflicting_columns(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return create_df(spark, ddl, rows).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, with the conflicting columns added."""
    return create_df_with_conflicting_columns(spark, "doc_id bigint, text string", rows)
