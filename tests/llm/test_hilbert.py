import zlib
from collections import defaultdict
from itertools import product
from random import Random

import numpy as np
import pytest

from fxlake.llm import queries
from fxlake.llm.hilbert import hilbert_index, write_shards
from tests.llm.support import documents, make_edge_case_rows, sample
from tests.support import assert_rows, get_dataset_path, table


def assert_balanced(df, n_shards):
    slots_by_shard = defaultdict(list)
    for row in df.collect():
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert len(slots_by_shard) == n_shards and max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_range_filter_on_any_dimension_prunes_most_runs(folder):
    rng = Random(1)
    rows = [
        (n, rng.lognormvariate(0, 4), f"s{rng.randrange(90):02}") for n in range(3203)
    ]
    df = table("doc_id bigint, length double, source string", rows)
    shards = write_shards(df, folder, ["length", "source"], shards=4, run_rows=51)
    assert_balanced(shards.read(), 4)
    for col_index, column, low, high in [
        (1, "length", 2.0, 5.0),
        (2, "source", "s10", "s14"),
    ]:
        assert (
            len(shards.runs_within({column: (low, high)}))
            <= len(shards.runs_within({})) / 3
        )
        actual = shards.read({column: (low, high)}).select(*df.columns)
        assert_rows(actual, [row for row in rows if low <= row[col_index] <= high])


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], make_edge_case_rows(2000) + [(7, "hot")] * 200],
    ids=["empty", "one row", "odd and repeated"],
)
def test_edge_case_rows_are_balanced_across_shards(folder, rows):
    written = write_shards(
        documents(rows), folder, ["doc_id", "text", "count"], shards=8
    ).read()
    assert_balanced(written, 8)
    assert_rows(
        written.select("doc_id", "text", "curve"), [(*row, "other") for row in rows]
    )


def test_shards_on_sample_data(spark):
    actual = queries.curve_shards(spark, get_dataset_path("sf0.01"))
    texts = {row["doc_id"]: row["text"].encode() for row in sample("documents")}
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "rows", None) for n, text in texts.items()
    ]
    assert_rows(actual.drop("shard", "slot"), expected)
    assert_balanced(actual, 8)
