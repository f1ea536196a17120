"""A byte-level BPE tokenizer that encodes each distinct word only once."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fxlake.llm.batches import (
    lengths_to_offsets,
    pack_binary_array,
    unpack_binary_array,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Vocabulary files map printable bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[np.setdiff1d(_BYTE_TO_UNICODE, _PRINTABLE_BYTES)] = np.arange(
    256, 512 - len(_PRINTABLE_BYTES)
)

# An optional space followed by Latin, Greek or Cyrillic letters needs no further pre-tokenization.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏά-ώЀ-џ]+$"
_WORDS_PER_BATCH = 1 << 15
# The last two bytes of every non-ASCII character that may count as whitespace.
_WHITESPACE_BYTE_SUFFIXES = [
    int.from_bytes(chr(code_point).encode()[-2:], "big")
    for code_point in range(0x80, 0x3001)
    if chr(code_point).isspace() or code_point == 0x180E
]


class SubwordTokenizer:
    """A tokenizer loaded from a ``tokenizers`` JSON file, which only the driver needs to read.

    Texts are split only where the underlying tokenizer would split them, so the ids match its
    output exactly. Ids are serialized as little-endian integers of type ``id_type``.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._added = {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["model"]["type"] != "BPE"
            or config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
            )
            or re.search(r"\s", "".join(self._added.values()))
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE that can be applied word by word"
            )
        self.size = max(*config["model"]["vocab"].values(), *self._added) + 1
        self.id_type = np.dtype("<u2" if self.size < 2**16 else "<u4")

    def pieces(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""
        unicode_to_byte = {
            int(code_point): byte for byte, code_point in enumerate(_BYTE_TO_UNICODE)
        }
        pieces = [b""] * self.size
        for token, token_id in json.loads(self._definition)["model"]["vocab"].items():
            pieces[token_id] = token.translate(unicode_to_byte).encode(
                "latin-1", "replace"
            )
        for token_id, content in self._added.items():
            pieces[token_id] = content.encode()
        return pieces

    def word_ends(self) -> str:
        """Return the punctuation characters that always start a new token after a letter."""
        return "".join(
            c for c in string.punctuation if c not in "".join(self._added.values())
        )

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Split non-null texts into words at guaranteed token boundaries.

        Concatenating the words reproduces the text. A word includes its leading whitespace and
        ends before the next whitespace or between a letter and punctuation. A single line break
        is a separate word.
        """
        data, offsets = unpack_binary_array(texts)
        is_boundary = self._boundaries(data, offsets)
        after_multibyte = (
            np.flatnonzero((data[1:-1] > 0x7F) & (data[2:] <= ord(" "))) + 2
        )
        suffixes = (
            data[after_multibyte - 2].astype(np.uint16) << 8 | data[after_multibyte - 1]
        )
        starts_whitespace = np.isin(data[after_multibyte], list(b" \t\r\n")) & ~np.isin(
            suffixes, _WHITESPACE_BYTE_SUFFIXES
        )
        is_boundary[after_multibyte[starts_whitespace]] = True
        line_starts = np.flatnonzero((data[:-1] == ord("\n")) & is_boundary[:-2]) + 1
        first_bytes = data[line_starts]
        is_boundary[
            line_starts[
                (first_bytes > ord(" "))
                & ~np.isin(first_bytes, list(b"\xc2\xe1\xe2\xe3"))
            ]
        ] = True
        word_starts = np.flatnonzero(is_boundary)
        text_offsets = np.searchsorted(word_starts, offsets).astype(np.int32)
        return pa.ListArray.from_arrays(
            text_offsets, pack_binary_array(data, word_starts).view(pa.string())
        )

    def encode(self, chunks: Sequence[pa.Array]) -> Iterator[pa.BinaryArray]:
        """Yield the token ids for each chunk of non-null texts, using a shared word dictionary."""
        words, offsets_by_chunk = zip(*map(self._split, chunks), strict=True)
        dict_encoded = pa.chunked_array(words).dictionary_encode()
        ids_by_word = self._encode_words(
            dict_encoded.chunk(0).dictionary if len(dict_encoded) else words[0]
        )
        word_indices = pa.chunked_array(
            [chunk.indices for chunk in dict_encoded.chunks], pa.int32()
        )
        for start, text_offsets in zip(
            lengths_to_offsets([len(chunk) for chunk in words]),
            offsets_by_chunk,
            strict=False,
        ):
            data, offsets = unpack_binary_array(
                ids_by_word.take(
                    word_indices.slice(start, text_offsets[-1]).combine_chunks()
                )
            )
            yield pack_binary_array(data, offsets[text_offsets])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cuts(self) -> np.ndarray:
        """Lookup table of the ASCII byte pairs that always have a token boundary between them."""
        is_boundary = np.zeros((256, 256), bool)
        is_boundary[0x21:0x7F, list(b" \t\r\n")] = True
        is_boundary[
            np.ix_(list(string.ascii_letters.encode()), list(self.word_ends().encode()))
        ] = True
        return is_boundary.ravel()

    def _boundaries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets where words start, plus the end of the buffer."""
        # Two-byte characters from U+00C0 are never whitespace; treat their last byte as printable.
        prev_bytes = data.astype(np.uint16)
        prev_bytes[1:][(data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)] = ord("!")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[prev_bytes[:-1] << 8 | data[1:]]
        is_boundary[offsets] = True
        return is_boundary

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all words and the offset of each text within it."""
        data, offsets = unpack_binary_array(texts)
        word_starts = np.flatnonzero(self._boundaries(data, offsets))
        return pack_binary_array(data, word_starts).view(pa.string()), np.searchsorted(
            word_starts, offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        apply_bpe = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        encoded = [pa.array([], pa.binary())]
        for batch_start in range(0, len(words), _WORDS_PER_BATCH):
            batch = words.slice(batch_start, _WORDS_PER_BATCH)
            plain_mask = pc.match_substring_regex(batch, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            data, offsets = unpack_binary_array(batch)
            raw_bytes, mapped_text = data.tobytes(), _BYTE_TO_UNICODE[
                data
            ].tobytes().decode("utf-16-le")
            ids = []
            id_offsets = [0]
            byte_offsets = offsets.tolist()
            for start, stop, is_plain in zip(
                byte_offsets, byte_offsets[1:], plain_mask.tolist(), strict=False
            ):
                if is_plain:
                    ids += [token.id for token in apply_bpe(mapped_text[start:stop])]
                else:
                    word = raw_bytes[start:stop].decode(errors="replace")
                    ids += encode(word, add_special_tokens=False).ids
                id_offsets.append(len(ids))
            encoded.append(
                pack_binary_array(np.array(ids, self.id_type), np.array(id_offsets))
            )
        return pa.concat_arrays(encoded)
