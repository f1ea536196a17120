import hashlib
import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fxlake.llm import bpe, queries
from fxlake.llm.subwords import SubwordTokenizer
from tests.llm.support import (
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    sample,
    tokenizer,
)
from tests.support import (
    assert_rows,
    get_dataset_path,
    get_executed_plan,
    session_settings,
    table,
)

FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.,!<|>-_aZ9éß×я中😀\u0301\u1c89"]
FRAGMENTS += ["'s", "'re", "  ", "<|endoftext|>", " the", "\n\n"]
SUBWORDS = SubwordTokenizer()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_word_level_encoding_matches_reference_tokenizer(texts):
    chunks = [pa.array(part, pa.string()) for part in (texts[:1], [""], texts[1:])]
    first, _, rest = (chunk.to_pylist() for chunk in SUBWORDS.encode(chunks))
    actual = [np.frombuffer(ids, SUBWORDS.id_type).tolist() for ids in first + rest]
    assert actual == [encode_with_reference_tokenizer(text) for text in texts]


def test_rejects_tokenizer_incompatible_with_word_level_encoding():
    with pytest.raises(ValueError, match="byte-level"):
        SubwordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_multi_block_round_trip_matches_reference_on_edge_cases(spark):
    rng = Random(1)
    subword_tokenizer = SubwordTokenizer()
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(FRAGMENTS, k=20))) for n in range(2000)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        encoded = bpe.encode(documents(rows), subword_tokenizer, block_words=1000)
    actual = bpe.decode(encoded, subword_tokenizer).selectExpr(
        "doc_id", "CAST(ids AS string)", "text"
    )
    assert_rows(
        actual,
        [
            (n, str(encode_with_reference_tokenizer(text)), text or "")
            for n, text in rows
        ],
    )


def test_each_distinct_word_is_encoded_once(spark, monkeypatch):
    encoded_words = []
    with_word_ids = bpe.with_word_ids

    def spy_with_word_ids(words, *args):
        encoded_words.extend(row.word for row in words.collect())
        return with_word_ids(words, *args)

    monkeypatch.setattr(bpe, "with_word_ids", spy_with_word_ids)
    bpe.encode(documents([(n, "to be, to be") for n in range(40)]), SubwordTokenizer())
    assert sorted(encoded_words) == ["", " be", " to", ",", "to"]


def test_decodes_edge_case_ids_without_shuffle(spark):
    partial_char_ids = encode_with_reference_tokenizer("😀")[:1]
    rows = [(1, None), (2, []), (3, partial_char_ids), (4, [50256, 99_999, None, 64])]
    decoded = bpe.decode(
        table("doc_id bigint, ids array<int>", rows), SubwordTokenizer()
    )
    partial_char_text = tokenizer().decode(partial_char_ids)
    expected = [(1, ""), (2, ""), (3, partial_char_text), (4, "<|endoftext|>a")]
    assert_rows(decoded.select("doc_id", "text"), expected)
    assert "BroadcastHashJoin" in get_executed_plan(
        decoded
    ) and "Shuffle" not in get_executed_plan(decoded)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_handles_empty_input(spark, rows):
    decoded = bpe.decode(
        bpe.encode(documents(rows), SubwordTokenizer()), SubwordTokenizer()
    )
    assert sorted(decoded.collect()) == [(n, [], "") for n, _ in rows]


def test_digests_on_sample_data(spark):
    def compute_digests(row):
        ids = encode_with_reference_tokenizer(row["text"])
        texts = ",".join(map(str, ids)), tokenizer().decode(
            ids, skip_special_tokens=False
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    actual = queries.bpe_round_trip(spark, get_dataset_path("sf0.01"))
    assert_rows(actual, map(compute_digests, sample("documents")))


def test_each_partition_holds_at_most_one_block(spark):
    rows = [(n, "one two three four five six seven eight nine") for n in range(120)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        encoded = bpe.encode(documents(rows), SubwordTokenizer(), block_words=50)
    partitions = (
        encoded.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in partitions) == 120
        and max(size for _, size in partitions) <= 5
    )
