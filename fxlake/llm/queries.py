"""Queries that run each operator on a dataset, as functions of ``(spark, data_dir)``.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html) and ``benchmark`` (item_id, text). Files are written to a new folder under
``spark.checkpoint.dir`` and read back. Each public ``*_SQL`` constant is the DuckDB SQL equivalent
of the function below it.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm import bpe, web_archives
from fxlake.llm.decontamination import find_contamination
from fxlake.llm.hilbert import write_shards
from fxlake.llm.host_reputation import (
    UrlRule,
    classify_urls,
    label_junk_pages,
    fit_reputation,
)
from fxlake.llm.language_model import score_documents
from fxlake.llm.licenses import scan_licenses
from fxlake.llm.near_duplicates import find_near_duplicates
from fxlake.llm.quality import evaluate_quality
from fxlake.llm.subwords import SubwordTokenizer
from fxlake.llm.token_shards import write_token_shards
from fxlake.sources.datasets import read_table
from fxlake.workspace import create_temp_folder

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(
        F.sort_array(F.array_distinct(values.cast("array<string>"))), ","
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as wavelet matrices, then read them back and checksum them."""
    documents = read_table(spark, data_dir, "documents")
    shards = write_token_shards(
        documents, create_temp_folder(spark, "tokens"), SubwordTokenizer()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return shards.documents().select("doc_id", "start", "n_tokens", checksum)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to its host's junk page rate."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, fit_reputation(label_junk_pages(pages)), URL_RULES)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label documents with the licenses they mention or quote; score the best template match."""
    results = scan_licenses(read_table(spark, data_dir, "documents"))
    return results.select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.at").cast("bigint").alias("first_word"),
        F.array_max("mentions.at").cast("bigint").alias("last_word"),
        _join_sorted_distinct(F.col("mentions.label")).alias("base_labels"),
        _join_sorted_distinct(F.concat("mentions.label", "matches.label")).alias(
            "labels"
        ),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

NEAR_DUPLICATE_CLASSES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]
    ) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(target) AS component_id,
       min(target) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.8."""
    results = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )
    return results.select("doc_id", "n_shingles", "component_id", "kept")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1]
           FOR i IN range(1, 160, 5)
       ], '') AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to
FROM payloads
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records in ZIP files, then return their metadata via range reads."""
    pages = read_table(spark, data_dir, "pages")
    folder = create_temp_folder(spark, "archives")
    web_archives.write_packages(pages, folder)
    return web_archives.resolve_revisits(web_archives.read_records(folder))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate documents against the base rules and the limits for their language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality(read_table(spark, data_dir, "documents"))
    outliers = _join_sorted_distinct(F.col("outliers")).alias("outliers")
    return results.select("doc_id", *count_columns, "base_failed", "kept", outliers)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents, and return digests of the token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer = SubwordTokenizer()
    return bpe.decode(bpe.encode(documents, tokenizer), tokenizer).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        # to_json comma-separates the ids without allocating a string for each one.
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


_PLAIN_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (
    SELECT item_id, {_PLAIN_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark
), windows AS (
    SELECT item_id, n, unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM items WHERE n > 0
), texts AS (
    SELECT doc_id, {_PLAIN_WORDS_SQL} AS words FROM documents
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start,
           unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM texts, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS place
    FROM passages JOIN windows USING (passage)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id, len(words)
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(_join_sorted_distinct(F.col("item_ids")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language models with one seventh of the documents held out, then score all of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out, SubwordTokenizer()
    )


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write eight shards of equal row count, in Hilbert order over language, source and length."""
    documents = read_table(spark, data_dir, "documents")
    folder = create_temp_folder(spark, "shards")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    shards = write_shards(documents, folder, ["lang", "source", "n_chars"], shards=8)
    return shards.read().select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
