"""Convert raw documents to token IDs: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns,
including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlake.llm import bpe
from fxlake.llm.decontamination import drop_contaminated
from fxlake.llm.near_duplicates import drop_near_duplicates
from fxlake.llm.quality import drop_low_quality
from fxlake.llm.steps import CheckpointManager, keep
from fxlake.llm.subwords import SubwordTokenizer
from fxlake.session import configure
from fxlake.sources.datasets import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within their language and source."""
    configure(spark)
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest ID."""
    configure(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that share a word 10-gram with a benchmark item or fully contain a shorter one."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, BPE token ``ids`` and decoded ``text``."""
    configure(spark)
    tokenizer = SubwordTokenizer()
    # Materialize the token IDs before decoding to avoid a third Python worker per task.
    return bpe.decode(keep(bpe.encode(docs, tokenizer)), tokenizer)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's ``documents`` table, checkpointing after each stage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with CheckpointManager(spark) as checkpoints:
        for _, stage in filter_stages:
            docs = checkpoints.save(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))
