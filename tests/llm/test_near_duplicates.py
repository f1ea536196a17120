from fractions import Fraction
from math import comb
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fxlake.llm import chosen_path
from fxlake.llm.chosen_path import ForestConfig
from fxlake.llm.confirmation import ComparisonConfig
from fxlake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from fxlake.llm.shingles import (
    SIGNATURE_SIZE,
    compute_intersection_sizes,
    build_shingle_sets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    make_edge_case_rows,
    generate_words,
    split_on_whitespace,
)
from tests.support import assert_rows, table


def shingles(text, width):
    words = split_on_whitespace(lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_duplicate_classes(rows, width):
    shingle_sets = [shingles(text, width) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if (
                j not in clusters[i]
                and left
                and 5 * len(left & right) >= 4 * len(left | right)
            ):
                for member in (merged := clusters[i] | clusters[j]):
                    clusters[member] = merged
    for (doc_id, _), shingle_set, members in zip(rows, shingle_sets, clusters):
        min_doc_id = min(
            (rows[i][0] for i in members if rows[i][0] is not None), default=None
        )
        yield doc_id, len(shingle_set), min_doc_id, min_doc_id == doc_id


def assert_classes(rows, **options):
    result_df = find_near_duplicates(documents(rows), shingle_words=4, **options).drop(
        "text_hash"
    )
    assert_rows(result_df, brute_force_duplicate_classes(rows, 4))


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.random()}"
    return words


def test_intersection_sizes_match_python_sets():
    rng = Random(1)
    base_words = generate_words(1, 5000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b a b a b",
        *(" ".join(apply_random_edits(base_words, rng, n)) for n in (0, 9, 400)),
    ]
    left_mask = np.arange(len(texts)) % 2 == 0
    shingle_sets = [shingles(text, 3) for text in texts]
    actual = compute_intersection_sizes(
        build_shingle_sets(pa.array(texts), 3), left_mask, ~left_mask
    )
    assert actual.tolist() == [
        [len(a & b) for b in shingle_sets[1::2]] for a in shingle_sets[::2]
    ]


def test_handles_edge_case_rows_transitive_matches_and_exact_threshold(spark):
    words = generate_words(1, 300)
    texts = ["A b", "a\tB ", "a b c", "É b", "é b", None, "", "no id"]
    texts += [
        " ".join(generate_words(seed, 103)[:n])
        for seed, n in [(2, 103), (2, 83), (3, 103), (3, 82)]
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(200, 0, -8)]
    assert_classes(make_edge_case_rows() + list(enumerate(texts, 100)))


def test_handles_dense_clusters_outliers_and_shared_passages_across_blocks(spark):
    rng = Random(7)
    base_words = generate_words(4, 120)
    passage = generate_words(5, 60)
    texts = [
        apply_random_edits(base_words, rng, rng.choice([0, 1, 1, 2, 3, 4, 6]))
        for _ in range(250)
    ]
    texts += [passage + generate_words(100 + n, 70) for n in range(250)]
    texts += [apply_random_edits(rng.choice(texts), rng, 2) for _ in range(120)]
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    assert_classes(rows, leaf_size=8, block_size=16)


def test_templated_texts_avoid_all_pairs_comparison(spark, monkeypatch):
    visit_counts = []
    original_links = ComparisonConfig.links

    def spy_links(self, visits, texts):
        visit_counts.append(visits.count())
        return original_links(self, visits, texts)

    monkeypatch.setattr(ComparisonConfig, "links", spy_links)
    texts = [generate_words(1, 103) + generate_words(100 + n, 20) for n in range(400)]
    texts += [texts[7][:-1], [*texts[8], "more"]]
    assert_classes(list(enumerate(map(" ".join, texts))), leaf_size=8, block_size=16)
    assert sum(visit_counts) < 3 * len(texts)


def test_unique_shingle_pruning_keeps_pairs_at_threshold(spark):
    shared_words = [f"w{i}" for i in range(80)]
    unique_counts = [0, 10, 11, 20, 21]
    rows = [
        (n, " ".join(shared_words + [f"{n}.{i}" for i in range(n)]))
        for n in unique_counts
    ]
    set_rows = [(n, n % 2, len(shared_words) + n) for n in unique_counts]
    sets_df = table("set_id bigint, meeting bigint, n_shingles bigint", set_rows)
    config = ComparisonConfig(1, Fraction(4, 5), 16)
    result_df = config.linkable(sets_df, table("set_id bigint, text string", rows))
    assert_rows(
        result_df.select("set_id", "loose"),
        [(0, False), (10, False), (11, True), (20, True)],
    )


def test_pairs_at_threshold_meet_target_recall(spark):
    pairs = [
        (" ".join(generate_words(seed, 53)), " ".join(generate_words(seed, 43)))
        for seed in range(1500)
    ]
    result_df = find_near_duplicates(
        documents(enumerate(sum(pairs, ()))), shingle_words=4
    )
    assert 0.998 * len(pairs) <= result_df.filter("NOT kept").count() <= len(pairs)


def false_negative_probability(forest, n_trees, depth):
    miss_prob = 0.0
    for n in range(SIGNATURE_SIZE + 1):
        collision_prob = float(n >= forest.min_agreement)
        for _ in range(depth):
            child_collision_prob = (
                n / SIGNATURE_SIZE
            ) ** chosen_path.TOKENS_PER_STEP * collision_prob
            collision_prob = 1 - (1 - child_collision_prob) ** forest.branches
        agreement_prob = comb(SIGNATURE_SIZE, n) * 0.8**n * 0.2 ** (SIGNATURE_SIZE - n)
        miss_prob += agreement_prob * (1 - collision_prob) ** n_trees
    return miss_prob


def test_tree_count_meets_target_recall_for_deep_boilerplate_paths(spark, monkeypatch):
    roots = set()
    depths = []
    original_children = chosen_path._children

    def spy_children(members, branches):
        # Root IDs are sequential from zero; all other node IDs are hashes.
        if new_roots := set(
            members.filter("node BETWEEN 0 AND 999").select("node").collect()
        ):
            roots.update(new_roots)
            depths.append(0)
        depths[-1] += 1
        return original_children(members, branches)

    monkeypatch.setattr(chosen_path, "_children", spy_children)
    texts = [generate_words(5, 60) + generate_words(100 + n, 45) for n in range(400)]
    texts += [words[:-10] for words in texts[:20]]
    assert_classes(list(enumerate(map(" ".join, texts))), leaf_size=8)
    assert max(depths) > 5
    assert (
        false_negative_probability(
            ForestConfig.plan(0.8, 0.999, 8), len(roots), max(depths)
        )
        <= 0.001
    )


def test_higher_recall_requires_more_trees():
    assert (
        ForestConfig.plan(0.8, 0.9, 256).trees
        < ForestConfig.plan(0.8, 0.9999, 256).trees
    )
    assert ForestConfig.plan(1.0, 0.999, 256).trees == 1


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(spark, rows):
    assert_classes(rows)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(generate_words(1, 200))
    documents_df = documents(
        [(3, text), (2, text + " more"), (2, text + " more"), (4, None), (5, "alone")]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text_hash"),
        [(2, "other"), (4, "other"), (5, "other")],
    )
