"""Detect license notices with an exact set-similarity join between text blocks and templates.

A block matches when it contains enough of a template's words, in any order, so notices are found
after rewrapping and light edits. Words are ordered by their frequency in the whole corpus, rarest
first, and only pairs that pass the prefix, length and positional filters are compared. None of
the filters causes false negatives. See Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008).
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.functions.arrays import indices, let
from fxlake.llm.steps import CheckpointManager, keep
from fxlake.llm.text import PLAIN_WORD_PATTERN, extract_plain_words, text_or_empty
from fxlake.workspace import create_local_df


@dataclass(frozen=True)
class LicenseTemplate:
    """The reference text of a license notice.

    Related licenses differ by only a word or two, so a matching block must also contain all the
    required words (``needs``), and the notice itself must contain no excluded words (``unless``).
    Excluded words may appear elsewhere in the block.
    """

    label: str
    text: str
    needs: str = ""
    unless: str = ""


# Standard notices for common licenses.
TEMPLATES = (
    LicenseTemplate("mit", "Released under the MIT License.", "mit license"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    LicenseTemplate(
        "apache", "Licensed under the Apache License, Version 2.0.", "apache"
    ),
    LicenseTemplate(
        "gpl",
        "This work is licensed under the GNU General Public License, version 3.",
        "gnu",
        "lesser affero",
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        "gnu",
        "lesser affero",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the GNU Lesser General Public License", "gnu lesser"
    ),
    LicenseTemplate(
        "agpl", "under the terms of the GNU Affero General Public License", "affero"
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "mozilla",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "purpose fee",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication", "cc0"),
    LicenseTemplate("cc-by", "Licensed under CC BY 4.0.", "cc by", "nc nd sa"),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA 4.0.", "cc sa", "nc"),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC 4.0.", "cc nc"),
    LicenseTemplate("all-rights-reserved", "All rights reserved."),
)
# License names mapped to labels. Any exact phrase match counts as a mention.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_PREFIX_ENTRY_SCHEMA = (
    "token int, label string, template array<int>, template_rest int, needed int, "
    "needs array<string>, unless array<string>, wording array<string>, needed_in_order int"
)


def _tokenize(text: str) -> list[str]:
    return re.findall(PLAIN_WORD_PATTERN, text.encode().lower().decode())


def _find_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_phrase(phrase: list[str], label: str) -> Column:
        starts = F.filter(
            indices(F.when(F.array_contains(words, phrase[-1]), F.size(words))),
            lambda pos: F.slice(words, pos + 1, len(phrase)) == F.lit(phrase),
        )
        return F.transform(
            starts, lambda pos: F.struct(pos.alias("at"), F.lit(label).alias("label"))
        )

    empty_array = F.array().cast("array<struct<at int, label string>>")
    mentions = (
        find_phrase(_tokenize(phrase), label) for phrase, label in phrases.items()
    )
    return F.sort_array(F.concat(empty_array, *mentions))


def _scan_texts(
    documents: DataFrame, vocabulary: set[str], phrases: Mapping[str, str], stride: int
) -> DataFrame:
    """Find each text's mentions and split it into half blocks, nulling out-of-vocabulary words."""
    words = F.col("words")

    def build_half_block(half_index: Column) -> Column:
        chunk = F.slice(words, half_index * stride + 1, stride)
        return F.transform(
            chunk, lambda word: F.when(word.isin(sorted(vocabulary)), word)
        )

    tokenized = documents.select(
        "doc_id", extract_plain_words(text_or_empty()).alias("words")
    )
    n_halves = F.ceil(F.size(words) / stride).cast("int")
    return tokenized.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size(words).cast("bigint").alias("n_words"),
        _find_mentions(words, phrases).alias("mentions"),
        F.transform(indices(n_halves), build_half_block).alias("halves"),
    )


def _sort_words_by_frequency(scanned: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort the template vocabulary by how many half blocks contain each word, rarest first."""
    distinct_words = F.transform(
        "halves", lambda half: F.array_compact(F.array_distinct(half))
    )
    words = scanned.select(F.explode(F.flatten(distinct_words)).alias("word"))
    counts = dict(words.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_index(
    templates: Sequence[LicenseTemplate], sorted_vocab: Sequence[str], threshold: float
) -> list[tuple]:
    """Index each template's prefix: its rarest words, at least one of which is in every match."""
    word_to_rank = {word: rank for rank, word in enumerate(sorted_vocab)}

    def to_sorted_ranks(text: str) -> list[int]:
        return sorted({word_to_rank[word] for word in _tokenize(text)})

    entries = []
    exact_threshold = Fraction(str(threshold))
    for template in templates:
        tokens = to_sorted_ranks(template.text)
        template_words = _tokenize(template.text)
        min_overlap = math.ceil(exact_threshold * len(tokens))
        min_lcs = math.ceil(exact_threshold * len(template_words))
        rules = (
            _tokenize(template.needs),
            _tokenize(template.unless),
            template_words,
            min_lcs,
        )
        for pos, token in enumerate(tokens[: len(tokens) - min_overlap + 1]):
            entries.append(
                (token, template.label, tokens, len(tokens) - pos, min_overlap, *rules)
            )
    return entries


def _lcs_length(words: Column, template_words: Column) -> Column:
    """Return the length of the longest common subsequence (Hunt and Szymanski, 1977)."""

    def find_positions(word: Column) -> Column:
        return F.reverse(
            F.filter(
                indices(F.size(template_words)), lambda pos: template_words[pos] == word
            )
        )

    def update_tails(tails: Column, pos: Column) -> Column:
        suffix = F.slice(F.filter(tails, lambda tail: tail >= pos), 2, F.size(tails))
        return F.concat(F.filter(tails, lambda tail: tail < pos), F.array(pos), suffix)

    empty_array = F.array().cast("array<int>")
    return F.size(
        F.aggregate(
            F.flatten(F.transform(words, find_positions)), empty_array, update_tails
        )
    )


def _has_valid_notice(words: Column) -> Column:
    """Check whether a matching block contains a notice with no ``unless`` word inside it.

    Candidate spans are as long as the template, not counting ``unless`` words, and are scored by
    their longest common subsequence with it. A span is a notice if no overlapping span scores
    higher and it either meets the threshold or has the block's best score. Word order matters
    here; otherwise the end of one notice and the start of the next could form a false match.
    """
    template_words = F.col("wording")
    template_length = F.size("wording")

    def is_word_in(column_name: str, pos: Column) -> Column:
        return F.coalesce(
            F.array_contains(column_name, F.get(words, pos)), F.lit(False)
        )

    def score_span(matched_positions: Column) -> Column:
        first = F.array_min(matched_positions)
        last = F.array_max(matched_positions)
        # If the notice ends with the license name, also check for a suffix, as in "CC BY-SA".
        notice_positions = F.sequence(
            first, last + is_word_in("needs", last).cast("int")
        )
        return F.struct(
            _lcs_length(
                F.transform(matched_positions, lambda pos: words[pos]), template_words
            ).alias("fit"),
            F.exists(notice_positions, lambda pos: is_word_in("unless", pos)).alias(
                "vetoed"
            ),
        )

    def build_spans(positions: Column) -> Column:
        def build_span(start: Column) -> Column:
            span_positions = F.slice(positions, start + 1, template_length)
            return let(
                F.filter(span_positions, lambda pos: is_word_in("wording", pos)),
                score_span,
            )

        return F.transform(
            indices(F.greatest(F.size(positions) - template_length + 1, F.lit(1))),
            build_span,
        )

    def has_valid_span(spans: Column) -> Column:
        def is_valid_span(span: Column, start: Column) -> Column:
            overlapping_scores = F.filter(
                spans.fit,
                lambda _, other_start: F.abs(other_start - start) < template_length,
            )
            min_score = F.least("needed_in_order", F.array_max(spans.fit))
            return (
                ~span.vetoed
                & (span.fit >= min_score)
                & (span.fit == F.array_max(overlapping_scores))
            )

        return F.size(F.filter(spans, is_valid_span)) > 0

    allowed_positions = F.filter(
        indices(F.size(words)), lambda pos: ~is_word_in("unless", pos)
    )
    has_excluded_word = F.arrays_overlap("unless", words)
    return F.when(
        has_excluded_word, let(let(allowed_positions, build_spans), has_valid_span)
    ).otherwise(True)


def _match_blocks(
    scanned: DataFrame,
    prefix_index: DataFrame,
    sorted_vocab: Sequence[str],
    stride: int,
) -> DataFrame:
    """Return one ``(row, match)`` for each block-template pair that meets the threshold."""
    halves = F.col("halves")
    block = F.col("block")
    min_overlap = F.col("needed")
    reversed_vocab = F.lit(list(reversed(sorted_vocab)))

    def build_ranked_block(half: Column, half_index: Column) -> Column:
        words = F.concat(half, F.coalesce(F.get(halves, half_index + 1), F.array()))
        known_words = F.array_compact(F.array_distinct(words))
        ranks = F.transform(
            known_words,
            lambda word: len(sorted_vocab) - F.array_position(reversed_vocab, word),
        )
        return F.struct(
            F.sort_array(ranks.cast("array<int>")).alias("block"), words.alias("words")
        )

    # The last half block does not start a block unless it is the only one.
    leading_halves = F.slice(halves, 1, F.greatest(F.size(halves) - 1, F.lit(1)))
    blocks = F.posexplode(F.transform(leading_halves, build_ranked_block)).alias(
        "nth", "ranked"
    )
    ranked_blocks = scanned.select("row", blocks).select("row", "nth", "ranked.*")
    tokens = ranked_blocks.select("*", F.posexplode(block).alias("place", "token"))

    length_filter = F.size(block) >= min_overlap
    positional_filter = (
        F.least(F.size(block) - F.col("place"), "template_rest") >= min_overlap
    )
    candidates = tokens.join(F.broadcast(prefix_index), "token").filter(
        length_filter & positional_filter
    )

    overlap = F.array_intersect(block, "template")
    # The join emits a pair once per shared prefix word; deduplicate by keeping the rarest.
    matches = candidates.filter(
        (F.size(overlap) >= min_overlap) & (F.array_min(overlap) == F.col("token"))
    )
    matches = matches.filter(F.size(F.array_except("needs", "words")) == 0)
    match = F.struct(
        (F.col("nth") * stride).alias("at"),
        "label",
        (F.size(overlap) / F.size("template")).alias("containment"),
    )
    # Filtering via explode keeps the notice check out of the join, so it runs only on matches.
    valid_match = F.when(_has_valid_notice(F.col("words")), F.array(match))
    return matches.select("row", F.explode(valid_match).alias("match"))


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return ``n_words``, phrase ``mentions`` and template ``matches`` per ``(doc_id, text)`` row.

    Blocks are twice as long as the longest template and overlap by half, so every template-length
    passage is fully contained in some block. Each match has the block's word offset (``at``), the
    ``label``, and the ``containment``: the fraction of the template's distinct words found in the
    block, which is at least ``threshold``. Null and empty texts have no words, mentions or
    matches. Duplicate rows each get their own result. Templates are treated as configuration and
    broadcast in full to every executor.
    """
    lengths = [len(_tokenize(template.text)) for template in templates]
    if not 0 < threshold <= 1 or not min(lengths, default=0):
        raise ValueError(
            "templates need words, and the threshold must be above 0 and at most 1"
        )
    vocabulary = {
        word
        for template in templates
        for word in _tokenize(f"{template.text} {template.needs} {template.unless}")
    }
    spark = documents.sparkSession
    with CheckpointManager(spark) as checkpoints:
        scanned = checkpoints.save(
            _scan_texts(documents, vocabulary, phrases, max(lengths))
        )
        sorted_vocab = _sort_words_by_frequency(scanned, vocabulary)
        prefix_index = create_local_df(
            spark,
            _build_prefix_index(templates, sorted_vocab, threshold),
            _PREFIX_ENTRY_SCHEMA,
        )
        matches = _match_blocks(
            scanned, prefix_index, sorted_vocab, max(lengths)
        ).groupBy("row")
        matches = matches.agg(F.sort_array(F.collect_list("match")).alias("matches"))
        results = scanned.drop("halves").join(matches, "row", "left").drop("row")
        return keep(results.withColumn("matches", F.coalesce("matches", F.array())))
