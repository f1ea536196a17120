from random import Random

import pytest

from fxlake.llm import queries
from fxlake.llm.licenses import PHRASES, TEMPLATES, LicenseTemplate, scan_licenses
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    split_normalized_words,
    generate_words,
    sample,
)
from tests.support import assert_rows, get_dataset_path


def align_words(words, template_words):
    row = [0] * (len(template_words) + 1)
    for word in words:
        prev_row, row = row, [0]
        for i, template_word in enumerate(template_words):
            row.append(
                prev_row[i] + 1
                if word == template_word
                else max(prev_row[i + 1], row[i])
            )
    return row[-1]


def matches_license_notice(words, template, threshold):
    template_words = split_normalized_words(template.text)
    required_words = split_normalized_words(template.needs)
    excluded_words = set(split_normalized_words(template.unless))
    if excluded_words.isdisjoint(words):
        return True
    positions = [pos for pos, word in enumerate(words) if word not in excluded_words]
    size = len(template_words)
    starts = range(max(len(positions) - size + 1, 1))
    spans = [
        [pos for pos in positions[i : i + size] if words[pos] in template_words]
        for i in starts
    ]
    scores = [
        align_words([words[pos] for pos in span], template_words) / size
        for span in spans
    ]
    return any(
        excluded_words.isdisjoint(
            words[span[0] : span[-1] + 2 * (words[span[-1]] in required_words)]
        )
        for i, span in enumerate(spans)
        if scores[i]
        >= max(min(threshold, max(scores)), *scores[max(i - size + 1, 0) : i + size])
    )


def brute_force_matches(text, templates, threshold):
    words = split_normalized_words(text)
    stride = max(len(split_normalized_words(template.text)) for template in templates)
    matches = []
    for start in range(0, max(len(words) - stride, 1), stride):
        block = set(words[start : start + 2 * stride])
        for template in templates:
            containment = len(block & set(split_normalized_words(template.text))) / len(
                set(split_normalized_words(template.text))
            )
            if containment >= threshold and block >= set(
                split_normalized_words(template.needs)
            ):
                is_match = matches_license_notice(
                    words[start : start + 2 * stride], template, threshold
                )
                matches += [(start, template.label, containment)] * is_match
    return sorted(matches)


def brute_force_mentions(text):
    words = split_normalized_words(text)
    return [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in PHRASES.items()
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng, vocabulary = Random(2), generate_words(2, 40)

    def make_text(n_words):
        return " ".join(rng.choices(vocabulary, range(1, 41), k=n_words))

    templates = [LicenseTemplate(f"t{n}", make_text(n)) for n in (1, 2, 5, 10, 10, 14)]
    rows = [(doc_id, make_text(rng.randrange(90))) for doc_id in range(150)]
    actual = scan_licenses(documents(rows), templates, threshold).collect()
    expected = {
        doc_id: brute_force_matches(text, templates, threshold) for doc_id, text in rows
    }
    assert {row.doc_id: row.matches for row in actual} == expected
    assert any(expected.values())


def test_detects_reworded_notices_and_distinguishes_related_licenses(spark):
    filler = " ".join(generate_words(3, 20_000))
    labels_by_notice = {
        f"{filler} Permission is granted,\n# free of charge, to any person obtaining a copy\n# of "
        "this software and documentation files, to deal in it without restriction": {
            "mit"
        },
        "This library is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License": {"lgpl"},
        "LICENSED UNDER CC BY-NC 4.0": {"cc-by-nc"},
        "He was released under the terms of his driving license.": set(),
    }
    actual = (
        scan_licenses(documents(enumerate(labels_by_notice))).sort("doc_id").collect()
    )
    assert [{match.label for match in row.matches} for row in actual] == list(
        labels_by_notice.values()
    )


def test_excluded_words_apply_only_within_notice(spark):
    # The notices and their surrounding text are synthetic.
    by, sa, nc, nd = (
        f"Licensed under CC BY{suffix} 4.0." for suffix in ("", "-SA", "-NC", "-ND")
    )
    gpl = "This work is licensed under the GNU General Public License, version 3."
    labels_by_notice = {
        f"Voici sa photo. {by}": {"cc-by"},
        f"nd {by} nd": {"cc-by"},
        "nd under CC BY 4.0 nd": {"cc-by"},
        f"{by} {sa}": {"cc-by"},
        f"{nc} {by}": {"cc-by"},
        f"Shared under CC BY 4.0. {sa}": {"cc-by"},
        f"{gpl} Lesser works are not.": {"gpl"},
        gpl.replace("GNU", "GNU Lesser"): set(),
        f"{sa} {sa}": set(),
        f"{nd} {nc}": set(),
        "Licensed under CC BY-NC-SA 4.0.": set(),
        "Version 4.0, licensed under CC BY-ND.": set(),
    }
    documents_df = documents(enumerate([*labels_by_notice, f"{sa} {nc}"]))
    *actual, dual_license_row = scan_licenses(documents_df).sort("doc_id").collect()
    labels = [
        {match.label for match in row.matches} & {"cc-by", "gpl"} for row in actual
    ]
    assert dict(zip(labels_by_notice, labels)) == labels_by_notice
    assert (0, "cc-by", 1.0) in actual[0].matches
    assert dual_license_row.matches == [(0, "cc-by-nc", 1.0), (0, "cc-by-sa", 1.0)]


def test_detects_verbatim_notice_at_any_offset_among_related_licenses(spark):
    # Synthetic texts: a random mix of related notices and their distinguishing keywords.
    rng = Random(5)
    fragments = [
        template.text
        for template in TEMPLATES
        if template.label in ("gpl", "lgpl", "cc-by-sa", "cc-by-nc")
    ]
    fragments += ["sa", "nd", "nc", "lesser", *generate_words(5, 8)]

    def make_filler(n_words):
        return " ".join(
            split_normalized_words(" ".join(rng.choices(fragments, k=n_words)))[
                :n_words
            ]
        )

    rows = [
        (n, f"{make_filler(n)} Licensed under CC BY 4.0. {make_filler(40)}")
        for n in range(90)
    ]
    actual = {
        row.doc_id: row.matches for row in scan_licenses(documents(rows)).collect()
    }
    assert all(
        ("cc-by", 1.0) in [match[1:] for match in matches]
        for matches in actual.values()
    )
    assert actual == {
        doc_id: brute_force_matches(text, TEMPLATES, 0.8) for doc_id, text in rows
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = (
        make_edge_case_rows()
        + [(60, "MIT-license; general\npublic_LICENSE mit licenses Émit license")] * 2
    )
    result_df = scan_licenses(documents(rows)).selectExpr(
        "doc_id", "n_words", "string(mentions.at)"
    )
    expected_positions = [
        str([pos for pos, _ in brute_force_mentions(text)]) for _, text in rows
    ]
    assert_rows(
        result_df,
        [
            (doc_id, len(split_normalized_words(text)), positions)
            for (doc_id, text), positions in zip(rows, expected_positions)
        ],
    )
    assert expected_positions[-1] == "[0, 2]"
    assert scan_licenses(documents([])).collect() == []


def test_labels_match_brute_force_on_sample_data(spark):
    def build_expected_row(row):
        mentions = brute_force_mentions(row["text"])
        matches = brute_force_matches(row["text"], TEMPLATES, 0.8)
        positions = [pos for pos, _ in mentions]
        labels = (
            sorted({hit[1] for hit in hits}) for hits in (mentions, mentions + matches)
        )
        position_bounds = min(positions, default=None), max(positions, default=None)
        score = max((match[2] for match in matches), default=0.0)
        counts = len(split_normalized_words(row["text"])), len(positions)
        return row["doc_id"], *counts, *position_bounds, *map(",".join, labels), score

    result_df = queries.license_labels(spark, get_dataset_path("sf0.01"))
    assert_rows(result_df, map(build_expected_row, sample("documents")))
