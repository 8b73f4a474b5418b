"""License detection by phrase matching and an exact set-similarity join of blocks with notices.

A text block matches a notice if it contains enough of the notice's distinct words, in any order.
The join is PPJoin (Xiao et al., 2008): tokens are sorted by ascending corpus frequency, only each
notice's prefix of rarest tokens is indexed, and length and positional filters prune candidates
before verification.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    flatten,
    inline,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
)

from hoopmart.llm import shards
from hoopmart.llm.corpus import doc_key
from hoopmart.llm.scratch import materialize
from hoopmart.session import create_small_df

MIN_CONTAINMENT = 0.85

type Wordings = Sequence[tuple[str, str]]

# (label, phrase) pairs for exact phrase matching.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# (label, notice) pairs with the standard notices and opening sentences of public licenses.
NOTICES = (
    ("agpl-3", "GNU Affero General Public License, version 3"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification,"
        " are permitted provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    (
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-3", "GNU General Public License, version 3"),
    ("lgpl-3", "GNU Lesser General Public License, version 3"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy"
        " of this software and associated documentation files",
    ),
    ("mpl-2", "Subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Blocks end at a blank line or a line that ends a sentence, so line-wrapped notices are not split.
BLOCK_END = re.compile(rb"[.!?\n][ \t\r]*\n")

_SCAN_RESULT_SCHEMA = (
    "struct<n_words: long, places: array<struct<word: long, label: string>>,"
    " blocks: array<struct<word: long, tokens: array<int>>>>"
)
_MATCHES_SCHEMA = (
    "array<struct<word: long, label: string, containment: double, closest: boolean>>"
)


def scan_licenses(
    docs: DataFrame,
    notices: Wordings = NOTICES,
    phrases: Wordings = PHRASES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``places``, ``matches``, ``labels`` and ``score``.

    Matching ignores ASCII case and punctuation, and word offsets are 0-based. ``places`` holds the
    starting ``word`` offset and ``label`` of every phrase occurrence. ``matches`` holds every
    block-notice pair that reaches ``min_containment``. Related licenses have similar wording, so a
    match is flagged ``closest`` only if no other match in its block covers the same words with a
    larger overlap or higher containment. ``labels`` holds the sorted labels of the phrase
    occurrences and closest matches. ``score`` is 1 if a phrase occurs, otherwise the highest
    containment, or 0 if nothing matches (including null or empty text).
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    if not notices or not all(_tokenize(text) for _, text in [*notices, *phrases]):
        raise ValueError(
            "at least one notice is needed, and every wording needs a word"
        )
    vocabulary = sorted(
        {word for _, text in [*notices, *phrases] for word in _tokenize(text)}
    )
    word_to_id = {word: token_id for token_id, word in enumerate(vocabulary, 1)}
    notice_tokens, phrase_tokens = (
        [
            (label, [word_to_id[word] for word in _tokenize(text)])
            for label, text in entries
        ]
        for entries in (notices, phrases)
    )
    scan_fn = partial(_scan, vocabulary=pa.array(vocabulary), phrases=phrase_tokens)
    scan_result = shards.map_text_shards(scan_fn, _SCAN_RESULT_SCHEMA).alias("found")
    scanned_df = docs.select(doc_key().alias("doc"), "doc_id", scan_result)
    scanned_df = materialize(scanned_df.select("doc", "doc_id", "found.*"))

    blocks_df = scanned_df.select("doc", inline("blocks"))
    matches_df = _containment_join(
        blocks_df, notice_tokens, len(vocabulary), min_containment
    )
    joined_df = scanned_df.join(
        materialize(_group_matches_by_document(matches_df)).hint("merge"), "doc", "left"
    )
    joined_df = joined_df.withColumn(
        "matches", coalesce("matches", array().cast(_MATCHES_SCHEMA))
    )
    return joined_df.selectExpr(
        "doc_id",
        "n_words",
        "places",
        "matches",
        "array_sort(array_union(places.label, filter(matches, m -> m.closest).label)) as labels",
        "if(size(places) > 0, 1d, coalesce(array_max(matches.containment), 0d)) as score",
    )


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(shards.NORMALIZATION_TABLE).split()


def _scan(
    texts: list[bytes], vocabulary: pa.Array, phrases: list[tuple[str, list[int]]]
) -> pa.Array:
    """Find phrase occurrences and reduce each block to its set of ``vocabulary`` token ids."""
    shard = shards.TokenizedShard.plain(texts)
    token_ids = shard.numbers_in(vocabulary)
    vocab_positions = np.flatnonzero(token_ids)

    phrase_hits = [[] for _ in texts]
    for label, phrase in phrases:
        starts = vocab_positions[vocab_positions + len(phrase) <= len(token_ids)]
        for offset, token_id in enumerate(phrase):
            starts = starts[token_ids[starts + offset] == token_id]
        for start, text_idx in zip(
            starts, shards.find_text_indices(shard.bounds, starts)
        ):
            if start + len(phrase) <= shard.bounds[text_idx + 1]:
                phrase_hits[text_idx].append((start - shard.bounds[text_idx], label))

    block_ends = np.array(
        [match.end() for match in BLOCK_END.finditer(b"\0".join(texts))], np.int64
    )
    block_starts = np.union1d(np.searchsorted(shard.starts, block_ends), shard.bounds)
    block_ids, block_tokens = shards.distinct_pairs(
        shards.find_text_indices(block_starts, vocab_positions),
        token_ids[vocab_positions],
    )
    is_block_start = shards.group_start_mask(block_ids)
    starts = block_starts[block_ids[is_block_start]]
    text_idx = shards.find_text_indices(shard.bounds, starts)
    block_tokens = shards.to_list_array(
        np.cumsum(is_block_start) - 1, len(starts), block_tokens
    )
    blocks = shards.to_struct_array(
        word=starts - shard.bounds[text_idx], tokens=block_tokens
    )
    hit_type = pa.struct({"word": pa.int64(), "label": pa.string()})
    return shards.to_struct_array(
        n_words=np.diff(shard.bounds),
        places=pa.array(map(sorted, phrase_hits), pa.list_(hit_type)),
        blocks=shards.to_list_array(text_idx, len(texts), blocks),
    )


def _containment_join(
    blocks_df: DataFrame,
    notices: list[tuple[str, list[int]]],
    vocab_size: int,
    min_containment: float,
) -> DataFrame:
    """Return the block-notice pairs that reach ``min_containment`` and their ``shared`` tokens."""
    token_counts = dict(
        blocks_df.select(explode("tokens")).groupBy("col").count().collect()
    )
    rarest_first = sorted(
        range(vocab_size + 1), key=lambda token: token_counts.get(token, 0)
    )
    token_ranks = np.argsort(rarest_first).tolist()

    prefix_index = []
    for notice_id, (label, notice_tokens) in enumerate(notices):
        notice_ranks = sorted({token_ranks[token] for token in notice_tokens})
        min_overlap = math.ceil(Fraction(str(min_containment)) * len(notice_ranks))
        for position, token in enumerate(
            notice_ranks[: len(notice_ranks) - min_overlap + 1]
        ):
            prefix_index.append(
                (token, position, notice_id, label, notice_ranks, min_overlap)
            )
    schema = "token int, notice_place int, notice int, label string, wanted array<int>, needed int"
    prefixes_df = broadcast(
        create_small_df(blocks_df.sparkSession, prefix_index, schema)
    )

    block_ranks = sort_array(transform("tokens", lambda token: lit(token_ranks)[token]))
    probes_df = blocks_df.withColumn("tokens", block_ranks)
    probes_df = probes_df.select(
        "*", posexplode_outer("tokens").alias("block_place", "token")
    )
    length_filter = size("tokens") >= col("needed")
    prefix_filter = col("block_place") <= size("tokens") - col("needed")
    max_suffix_overlap = expr(
        "least(size(tokens) - block_place, size(wanted) - notice_place) - 1"
    )
    candidates_df = (
        probes_df.join(prefixes_df, "token")
        .filter(length_filter & prefix_filter)
        .groupBy("doc", "word", "tokens", "notice", "label", "wanted", "needed")
        .agg((count("*") + F.min(max_suffix_overlap)).alias("within_reach"))
    )
    verified_df = (
        candidates_df.filter("within_reach >= needed")
        .withColumn("shared", array_intersect("wanted", "tokens"))
        .filter("size(shared) >= needed")
    )
    containment_expr = "size(shared) / size(wanted) as containment"
    return verified_df.selectExpr("doc", "word", "label", containment_expr, "shared")


def _group_matches_by_document(matches_df: DataFrame) -> DataFrame:
    """Collect the ``matches`` of each ``doc``, flagging the closest ones in each block."""

    def dominates(other: Column, match: Column) -> Column:
        is_superset = size(array_except(match.shared, other.shared)) == 0
        has_larger_overlap = size(other.shared) > size(match.shared)
        return is_superset & (
            has_larger_overlap | (other.containment > match.containment)
        )

    def flag_closest(match: Column) -> Column:
        is_closest = ~exists("rivals", lambda other: dominates(other, match))
        return struct("word", match.label, match.containment, is_closest)

    block_matches = collect_list(struct("label", "containment", "shared")).alias(
        "rivals"
    )
    by_block_df = matches_df.groupBy("doc", "word").agg(block_matches)
    doc_matches = flatten(
        collect_list(transform("rivals", flag_closest).cast(_MATCHES_SCHEMA))
    )
    return by_block_df.groupBy("doc").agg(sort_array(doc_matches).alias("matches"))
