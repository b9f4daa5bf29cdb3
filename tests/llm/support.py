"""Helpers and small synthetic corpora for testing the corpus operators."""

import os
import random
import re
from collections.abc import Callable, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridload.llm.tasks import arrow_schema

# Synthetic edge cases for tokenizers and word splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "word",
    " two  words ",
    "a\xa0b \xa0 c\u2003 d \u3000 e\x85 f ▁ g▁ ▁h",
    "Éé e\u0301 \u0301 İI ſ ΟΔΟΣ 中文 字 😀 😀😀 a\x00b \x1f z",
    "line\nline\r\n\n\nline\n \n \nline",
    "<s> </s> <unk> <|endoftext|> x<|startoftext|>y it's 'll 12 345",
    "#*$%&|<> " * 3 + "y" * 700 + " " * 40 + "y" * 700,
]


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate text by sampling synthetic words uniformly from a vocabulary of the given size."""
    rng = random.Random(seed)
    syllables = "ba de fi go ku la me ni po ré".split()
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        n_removed, n_added = rng.choice([(1, 1), (1, 1), (0, 1), (1, 0)])
        words[position : position + n_removed] = [f"edit{rng.randrange(50)}"] * n_added
    return " ".join(words)


def create_df(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema."""
    schema = arrow_schema(ddl)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table, ddl)


def documents(
    spark: SparkSession, texts: Sequence[str | None], *extra_columns: str
) -> DataFrame:
    """Create a documents DataFrame with IDs from 0 and extra columns to test name collisions."""
    docs = create_df(spark, list(enumerate(texts)), "doc_id long, text string")
    return docs.withColumns({name: lit("mine") for name in extra_columns})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict indexed by the key column, asserting that keys are unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_sample_rows(data_dir: str, name: str = "documents") -> list[dict]:
    """Read a Parquet table from the data directory without Spark."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@cache
def library(name: str) -> Callable[[str], list[int]]:
    """Return a reference encoder that tokenizes a full text with the upstream library."""
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
