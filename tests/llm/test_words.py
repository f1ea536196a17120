"""Check that pre-tokenization splits text into short words without changing its token IDs."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import encode_with_reference_tokenizer
from tests.llm.test_bpe import FRAGMENTS, SUBWORDS

PARTS = [*FRAGMENTS, *" ᠎   ﻿\x7f한क"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS)).map("".join) | st.text(), min_size=1))
def test_word_splitting_preserves_text_and_token_ids(texts):
    for text, words in zip(
        texts, SUBWORDS.words(pa.array(texts)).to_pylist(), strict=True
    ):
        assert "".join(words) == text
        assert [
            token_id
            for word in words
            for token_id in encode_with_reference_tokenizer(word)
        ] == encode_with_reference_tokenizer(text)


def test_splits_multilingual_text_on_spaces_and_newlines():
    words = SUBWORDS.words(pa.array(["한글 글자\n中文 ok,\nthen"]))
    assert words.to_pylist() == [
        ["한글", " 글자", "\n", "中文", " ok", ",", "\n", "then"]
    ]
