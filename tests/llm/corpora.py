"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

Document = tuple[int | None, str | None]

_SYLLABLES = "ba be ca co da de fe fi ga la le li ma me mi na no pa pe ra re ri sa se so ta te to va ve".split()
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Input column names that could collide with output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row score predicted found words bounds cut key count root fingerprint doc_order doc_variant doc_key units plain "
    "n_words n_removed kept contaminated label prompt start host suffix parts verdict Text_ a.b"
).split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, weighted toward short words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 2, 3, 4])))
        for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [40, 3, 3, 1])[0] for word in words
    ).replace("\n ", "\n")


def edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, unusual whitespace and Unicode, duplicate rows/IDs and multi-block text."""
    return [
        (-5, generate_prose(1, 60)),
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (5, "two still-one  Ünï\x00code\x1fx y 漢字 🙂\r\nİSTANBUL  \n"),
        (6, generate_prose(2, 80)),
        (6, generate_prose(2, 80)),
        (7, generate_prose(3, 50)),
        (7, generate_prose(4, 50)),
        (8, generate_prose(2, 80).upper()),
        (9, "same " * 70),
        (10, "x" * 5_000),
        (11, generate_prose(5, 400_000)),
        (None, generate_prose(1, 60)),
        (None, generate_prose(6, 40)),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, documents: list[Document], partitions: int = 3
) -> DataFrame:
    ids, texts = zip(*documents) if documents else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def assert_columns_preserved(df: DataFrame, overwritten_cols: set[str]) -> None:
    """Assert that each conflicting column appears once and is unchanged unless listed in ``overwritten_cols``."""
    assert len(set(df.columns)) == len(df.columns) and set(CONFLICTING_COLUMNS) <= set(
        df.columns
    )
    preserved_cols = [
        col(f"`{name}`") for name in CONFLICTING_COLUMNS if name not in overwritten_cols
    ]
    assert {
        value
        for row in df.select(*preserved_cols).distinct().collect()
        for value in row
    } == {"mine"}


def lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
