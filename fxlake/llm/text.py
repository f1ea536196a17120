"""Column expressions and joins for splitting text into words and identifying document rows."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.functions.arrays import indices
from fxlake.operators.grouping import null_safe_join

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
# Lowercase letters, digits and all non-ASCII characters.
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Ids may be null or duplicated, so results are joined back on both id and text hash.
ROW_KEY = ("doc_id", "text_hash")
# Maximum number of 64-bit rows in a Bloom filter, which bounds its broadcast size.
_BLOOM_FILTER_CELLS = 1 << 20


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(col_name, F.lit(""))


def text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, preserving case and punctuation."""
    return F.regexp_extract_all(text, F.lit(NON_WHITESPACE_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_plain_words(text: Column) -> Column:
    """Extract lowercased words, excluding ASCII punctuation."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(PLAIN_WORD_PATTERN), 0)


def hash_ngrams(words: Column, width: int) -> Column:
    """Return a 64-bit hash of each n-gram of ``width`` words, in order."""
    starts = indices(F.size(words) - (width - 1))
    return F.transform(
        starts, lambda start: F.xxhash64(*(words[start + i] for i in range(width)))
    )


def _apply_bloom_filter(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents against a Bloom filter of the text hashes in ``keys``.

    This avoids shuffling texts that cannot match. The false positive rate grows with the number
    of keys, but the exact join that follows keeps the result correct.
    """

    def cell_index(hash_col: Column) -> Column:
        return F.pmod(F.shiftright(hash_col, 6), _BLOOM_FILTER_CELLS)

    def bit_mask(hash_col: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(hash_col, 64).cast("int")
        )

    key_hash = F.col("text_hash")
    doc_hash = F.xxhash64(documents["text"])
    bloom_filter = keys.groupBy(cell_index(key_hash).alias("cell")).agg(
        F.bit_or(bit_mask(key_hash)).alias("bits")
    )
    might_contain = (cell_index(doc_hash) == bloom_filter.cell) & (
        bit_mask(doc_hash).bitwiseAND(bloom_filter.bits) != 0
    )
    return documents.join(F.broadcast(bloom_filter), might_contain, how)


def _join_on_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    candidates = _apply_bloom_filter(documents, keys, "left_semi").alias("own")
    doc_keys = {name: F.col(f"own.{name}") for name in keys.columns}
    doc_keys["text_hash"] = F.xxhash64("own.text")
    join_conditions = [
        column.eqNullSafe(F.col(f"key.{name}")) for name, column in doc_keys.items()
    ]
    return candidates.join(keys.alias("key"), join_conditions, how)


def with_texts(keys: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the document ``text`` to ``keys`` with a null-safe inner join on ``ROW_KEY``."""
    candidates = _apply_bloom_filter(documents, keys, "left_semi").select(
        "doc_id", text_hash(), "text"
    )
    return null_safe_join(candidates, keys, ROW_KEY, "inner")


def semi_join_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents that match a key on ``text_hash`` and all other key columns."""
    return _join_on_keys(documents, keys, "left_semi")


def anti_join_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents that match no key, the complement of ``semi_join_documents``."""
    return _apply_bloom_filter(documents, keys, "left_anti").union(
        _join_on_keys(documents, keys, "left_anti")
    )
