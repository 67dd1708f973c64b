"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' output or internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = "kept score size count words spans ids copies queue draw document content row rank target a.b".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\x00",
    "İK\u212a ΣΑΣ é\u00a0e\u0301 \u3000😀 日本語",
    "x" * 70_000,
]


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words from a vocabulary large enough that different seeds do not share word sequences."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "cor",
        "da",
        "el",
        "fin",
        "gu",
        "ho",
        "is",
        "ké",
        "lo",
        "mu",
        "nor",
        "os",
        "pa",
        "ri",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def split_words(value: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", value or "")


def lower_ascii(value: str | None) -> str:
    return (value or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def table(
    spark: SparkSession, rows: Sequence[Sequence], **types: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame, padding short rows with nulls and appending `CONFLICTING_COLUMNS`."""
    records = [dict(zip(types, row)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(
            pa.Table.from_pylist(records, pa.schema(types))
        ).repartition(3)
    )


def documents(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    return table(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        source=pa.string(),
        lang=pa.string(),
    )


def build_rows_with_edge_cases(texts: Sequence[str]) -> list[tuple]:
    """Assign sequential ids to `texts` and `EDGE_CASE_TEXTS`, then append a duplicate row and a row with a null id."""
    return [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, texts[0]), (None, texts[0])]
