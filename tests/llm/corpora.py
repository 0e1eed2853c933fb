"""Helpers for building small test corpora. All texts are synthetic."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)

# Column names the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "anchor block bucket cell copies count doc fold hash host key label length positions rank row "
    "score seed shape site strength target template threshold tile tokens training words"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "É é\u00a0é\u2003\0 🎵",
    "x" * 70_000,
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWERCASE_MAP) if lower else text
    )


def generate_text(rng: Random, num_words: int) -> str:
    """Generate a text of random synthetic words, each with one to four syllables."""
    syllables = "ba de ki lo mu na or pe ra si ta un ve wo".split()
    lengths = rng.choices((1, 2, 3, 4), k=num_words)
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"other{rng.randrange(10**6)}"
    return " ".join(words)


def create_df(spark, schema: str, rows) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_documents_df(spark, texts: dict, *extra_rows: tuple) -> DataFrame:
    """Build a multi-partition DataFrame with conflicting columns from texts by ID and extra rows."""
    df = create_df(spark, "doc_id long, text string", [*texts.items(), *extra_rows])
    return add_conflicting_columns(df.repartition(3))
