"""Test data helpers for the corpus tests. All texts, hosts and identifiers in these tests are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from churnkeel.plans.frames import with_columns, create_local_df

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row",
    "key",
    "_key",
    "words",
    "lines",
    "draw",
    "number",
    "node",
    "site",
    "fold",
    "blocks",
    "raw",
    "a.b`c",
)


def make_frame(spark: SparkSession, rows: Iterable[tuple], **schema: str) -> DataFrame:
    return create_local_df(spark, (dict(zip(schema, row)) for row in rows), schema)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame, filling omitted trailing columns with null."""
    return make_frame(spark, rows, **DOCUMENTS_SCHEMA)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return with_columns(df, **dict.fromkeys(COLLIDING_COLUMNS, "'mine'"))


def assert_colliding_columns_preserved(rows: Iterable) -> None:
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"mine"}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(
    rng: random.Random, num_words: int, word_length_range: tuple[int, int] = (3, 7)
) -> str:
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(*word_length_range)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, insertions or deletions to the text."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = [
            make_random_text(rng, 1)
        ] * rng.randint(len(tokens) < 2, 1)
    return " ".join(tokens)
