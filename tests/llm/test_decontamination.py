from random import Random

import pytest

from fxlake.llm import decontamination
from fxlake.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    split_normalized_words,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_rows, table


def benchmark(items):
    return with_conflicting_columns(table("item_id bigint, text string", items))


def brute_force_contamination(rows, items):
    ngram_index = {}
    for item_id, words in ((n, split_normalized_words(text)) for n, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for doc_id, words in ((n, split_normalized_words(text)) for n, text in rows):
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids - {None}
        yield doc_id, len(words), len(matched_positions), str(sorted(matched_ids))


def assert_hits(rows, items, **options):
    actual = find_contamination(documents(rows), benchmark(items), **options)
    columns = "doc_id", "n_words", "n_hit", "string(item_ids)"
    assert_rows(actual.selectExpr(*columns), brute_force_contamination(rows, items))


@pytest.mark.parametrize(("gram_words", "broadcast"), [(5, 1000), (2, 0)])
def test_finds_all_ngram_matches_with_ties_and_short_items(
    spark, monkeypatch, gram_words, broadcast
):
    monkeypatch.setattr(decontamination, "_BROADCAST_WINDOWS", broadcast)
    rng = Random(gram_words)

    def generate_text(n_words):
        return " ".join(rng.choices(["a", "B"], k=n_words))

    items = [(n, generate_text(n)) for n in (7, 9, 10, 11, 25)] + [(1, "a " * 12)]
    assert_hits(
        [(n, generate_text(n)) for n in range(200)], items, gram_words=gram_words
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    suffix = " ".join(generate_words(0, 30_000)[-12:])
    items = [
        (1, suffix),
        (1, suffix),
        (2, suffix),
        (3, "SAID, twice!"),
        (None, "id"),
        (4, "é ß"),
    ]
    assert_hits(make_edge_case_rows(), [*items, (5, None), (6, "?!")])


def test_merges_spans_and_drops_only_contaminated_rows(spark):
    item = generate_words(1, 30)
    texts = [["x", *item[:12], "y", *item[20:]], [*item[:9], "y", *item[10:19]]]
    docs = documents((1, " ".join(t)) for t in texts)
    items = benchmark([(1, " ".join(item))])
    spans = sorted(row.spans for row in find_contamination(docs, items).collect())
    assert spans == [[], [(1, 12), (14, 23)]]
    assert drop_contaminated(docs, items).collect() == docs.collect()[1:]


def test_empty_tables(spark):
    assert_hits([], [(1, "some item")])
    assert_hits([(1, "some text"), (2, None)], [])
