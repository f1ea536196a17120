"""Small synthetic corpora for the tests."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import cache
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fxlake.llm.subwords import DEFAULT_TOKENIZER_FILE
from tests.support import get_dataset_path, table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "words text_hash n_words count kept row position curve set_id block slot word ids host rule "
    "digest payload original value _range _tie"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "it's  They'LL\n\n\nx.\ny,z;  ",
    "É é ß İ ǅ 中文 😀\u00a0 a\u2003 b\x85c\x1c d\x00e",
    "a<|endoftext|>b  <|endoftext|>\n\n<|endof",
    "x" * 5000,
]


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random words that share no trigram with those from another seed."""
    rng = Random(seed)
    return [
        "".join(rng.choices("abcdefgh", k=rng.randint(4, 6))) for _ in range(n_words)
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(table("doc_id bigint, text string", rows))


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return rows with edge-case texts, a very long text, duplicate rows and ids, and a null id."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, " ".join(generate_words(0, long_text_words))])
    )
    return [
        *rows,
        (50, "said twice"),
        (50, "said twice"),
        (50, "another text"),
        (None, "no id"),
    ]


def sample(table_name: str, dataset: str = "sf0.01") -> list[dict]:
    return pq.read_table(
        f"{get_dataset_path(dataset)}/{table_name}.parquet"
    ).to_pylist()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )


def encode_with_reference_tokenizer(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids
