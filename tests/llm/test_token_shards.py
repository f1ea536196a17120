import zlib

import numpy as np
import pyarrow as pa
import pytest

from fxlake.llm import queries
from fxlake.llm.subwords import SubwordTokenizer
from fxlake.llm.token_shards import write_token_shards
from fxlake.llm.wavelet import BLOCK_BITS, WaveletMatrix, write_matrix
from tests.llm.support import (
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    sample,
)
from tests.support import assert_rows, get_dataset_path, session_settings


def serialize_token_ids(token_ids):
    stream = pa.BufferOutputStream()
    write_matrix(stream, token_ids)
    return stream.getvalue()


@pytest.mark.parametrize(
    ("length", "alphabet"),
    [
        (1, 1),
        (500, 2),
        (5000, 256),
        (5000, 257),
        (BLOCK_BITS, 9),
        (3 * BLOCK_BITS + 5, 100_000),
    ],
)
def test_wavelet_matrix_queries_match_numpy(length, alphabet):
    rng = np.random.default_rng(length)
    token_ids = rng.integers(alphabet, size=length, dtype=np.uint32)
    matrix = WaveletMatrix(pa.BufferReader(serialize_token_ids(token_ids)))
    positions = np.append(rng.integers(length, size=200), [0, length - 1])
    assert np.array_equal(matrix.read_all(), token_ids)
    assert np.array_equal(matrix.access(positions), token_ids[positions])
    for token in (
        int(token_ids[0]),
        int(token_ids[-1]),
        int(token_ids.max()),
        alphabet,
    ):
        assert np.array_equal(
            matrix.occurrences(token), np.flatnonzero(token_ids == token)
        )
        assert matrix.count(token) == np.sum(token_ids == token)
        start, stop = length // 3, length // 2
        assert matrix.count(token, start, stop) == np.sum(
            token_ids[start:stop] == token
        )


def test_compresses_skewed_ids_and_rejects_truncated_file():
    content = serialize_token_ids(
        (np.random.default_rng(0).zipf(1.3, 300_000) % 5000).astype(np.uint16)
    )
    assert len(content) < 300_000
    with pytest.raises(ValueError, match="cut short"):
        WaveletMatrix(pa.BufferReader(content[:-1]))


def compute_expected_layout(rows):
    def sort_key(row):
        return -1 if row[0] is None else row[0], zlib.crc32((row[1] or "").encode())

    offset = 0
    for doc_id, text in sorted(rows, key=sort_key):
        token_ids = np.array([*encode_with_reference_tokenizer(text), 0], "<u4")
        yield doc_id, offset, token_ids
        offset += len(token_ids)


def test_edge_case_rows_round_trip_and_are_searchable_across_shards(spark, folder):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        shards = write_token_shards(
            documents(make_edge_case_rows()), folder, SubwordTokenizer(), shard_bytes=1
        )
    expected = list(compute_expected_layout(make_edge_case_rows()))
    assert shards.manifest().count() == len(expected)
    assert_rows(
        shards.documents(),
        [
            (doc_id, offset, len(token_ids), token_ids.tobytes())
            for doc_id, offset, token_ids in expected
        ],
    )

    token_rows = [
        (token, offset + i, doc_id, i)
        for doc_id, offset, token_ids in expected
        for i, token in enumerate(token_ids.tolist())
    ]
    assert_rows(
        shards.tokens_at([0, 7, 9000, 10**9]), [token_rows[pos] for pos in (0, 7, 9000)]
    )
    assert_rows(shards.occurrences(0), [row for row in token_rows if row[0] == 0])
    assert_rows(
        shards.count([0, 50256, 50000]), [(0, len(expected)), (50256, 2), (50000, 0)]
    )
    with pytest.raises(FileExistsError):
        write_token_shards(documents([]), folder, SubwordTokenizer())


def test_empty_input_writes_no_shards(folder):
    assert (
        write_token_shards(documents([]), folder, SubwordTokenizer())
        .documents()
        .collect()
        == []
    )


def test_checksums_on_sample_data(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample("documents")]
    expected = [
        (doc_id, offset, len(token_ids), zlib.crc32(token_ids))
        for doc_id, offset, token_ids in compute_expected_layout(rows)
    ]
    assert_rows(queries.token_shards(spark, get_dataset_path("sf0.01")), expected)
