"""Near-duplicate detection with SimHash (Charikar, 2002) and Golay-code fuzzy blocking keys.

Each fingerprint is split into three segments. If two fingerprints differ in at most two bits, one
segment is identical and the next differs in at most two bits, so both versions of it share a nearby
Golay codeword. A blocking key therefore combines one exact segment with a codeword index of the
next. A fingerprint has at most 18 keys of about 33 bits each. A self-join on these keys finds every
similar pair, and the candidates are then verified by Hamming distance.

Only distinct fingerprints are joined, so exact duplicates add no cost to the join.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, explode, expr, struct

from hoopmart.llm import golay, shards
from hoopmart.llm.components import find_connected_components
from hoopmart.llm.corpus import doc_key, select_keyed_rows
from hoopmart.llm.hot_groups import with_group_sizes, with_group_min
from hoopmart.llm.scratch import Save, scratch_tables, materialize
from hoopmart.operators.joins import hot_keys, salted_join
from hoopmart.operators.keys import top_n_per_key

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# The bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Keys with more fingerprints than this skip the self-join; see `_find_pairs_by_midpoint`.
HOT_KEY_THRESHOLD = 32


def remove_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the first row of each group from :func:`find_near_duplicate_groups`, with the input schema."""
    groups_df = _assign_groups(docs_df, shingle_words, max_distance)
    representatives_df = groups_df.filter("doc = head.doc").select("doc")
    deduped_df = top_n_per_key(
        select_keyed_rows(docs_df), ["doc"], "xxhash64(string(row))"
    )
    return deduped_df.join(representatives_df.hint("merge"), "doc", "left_semi").select(
        "row.*"
    )


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, which must be 2
    or less. ``component_id`` is the smallest ``doc_id`` in the connected component, or null if all
    of its IDs are null. Null texts and texts without words have fingerprint zero, so they form one
    group.
    """
    groups_df = _assign_groups(docs_df, shingle_words, max_distance)
    return groups_df.selectExpr("doc_id", "fingerprint", "head.doc_id as component_id")


def simhash_fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of a text: the bits set in more than half of its shingles' XXH64 hashes.

    The text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    consecutive words joined by spaces, or all the words if the text is shorter than that.
    """
    return shards.map_text_shards(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def find_similar_pairs(
    fingerprints_df: DataFrame, max_distance: int, save: Save
) -> DataFrame:
    """Return (``larger``, ``smaller``) pairs of similar values from a distinct ``fingerprint`` column.

    Every returned pair is within ``max_distance``, and any two fingerprints within that distance
    are connected by the pairs, either directly or transitively.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"three segments cover distances up to {MAX_DISTANCE}")
    keyed_df = save(
        fingerprints_df.select("fingerprint", _blocking_keys().alias("keys"))
    )
    keyed_df = keyed_df.select("fingerprint", explode("keys").alias("key"))
    key_counts_df = (
        keyed_df.groupBy("key").agg(count("*").alias("size")).filter("size > 1")
    )
    shared_keys_df = save(with_group_sizes(keyed_df, save(key_counts_df), "key"))

    cold_df = shared_keys_df.filter(col("size") <= HOT_KEY_THRESHOLD)
    right_df = cold_df.selectExpr("key", "fingerprint as smaller").hint("merge")
    cold_pairs_df = (
        cold_df.selectExpr("key", "fingerprint as larger")
        .join(right_df, "key")
        .drop("key")
    )
    hot_df = (
        shared_keys_df.filter(col("size") > HOT_KEY_THRESHOLD)
        .select("fingerprint")
        .distinct()
    )
    candidates_df = cold_pairs_df.unionByName(_find_pairs_by_midpoint(hot_df))
    return candidates_df.filter(
        f"larger > smaller and bit_count(larger ^ smaller) <= {max_distance}"
    )


def _assign_groups(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc``, ``doc_id`` and ``fingerprint``, with its group's first document as ``head``."""
    fingerprint_col = simhash_fingerprint(shingle_words).alias("fingerprint")
    hashed_df = materialize(
        docs_df.select(doc_key().alias("doc"), "doc_id", fingerprint_col)
    )
    with scratch_tables(docs_df.sparkSession) as save:
        representative_col = F.min(struct("doc", "doc_id")).alias("head")
        distinct_df = save(hashed_df.groupBy("fingerprint").agg(representative_col))
        components_df = find_connected_components(
            find_similar_pairs(distinct_df, max_distance, save), save
        ).hint("merge")
        members_df = distinct_df.join(
            components_df, expr("fingerprint = node"), "left"
        ).selectExpr("fingerprint", "head", "coalesce(root, fingerprint) as root")
        representatives_df = with_group_min(members_df, "root", "head")
        representatives_df = materialize(
            representatives_df.selectExpr("fingerprint", "minimum as head")
        )
    hot_fingerprints = hot_keys(hashed_df, ["fingerprint"])
    return salted_join(
        hashed_df, representatives_df.hint("merge"), ["fingerprint"], hot_fingerprints
    )


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for i, text in enumerate(texts):
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        digests = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
        )
        bits = np.unpackbits(np.fromiter(digests, np.uint64).view(np.uint8)).reshape(
            -1, 64
        )
        majority_bits[i] = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return pa.array(np.packbits(majority_bits).view(np.int64))


def _blocking_keys() -> Column:
    """Return the blocking keys of ``fingerprint``.

    Each key packs a segment's index and bits with the index of a codeword near the next segment.
    """
    syndrome_table = golay.build_syndrome_table()

    def compute_keys(fingerprints: pa.Array) -> pa.Array:
        segments = [
            (fingerprints.to_numpy() >> offset) % (1 << width)
            for offset, width in SEGMENTS
        ]
        keys = []
        for segment_index, (exact, fuzzy) in enumerate(
            zip(segments, segments[1:] + segments[:1])
        ):
            prefix = (segment_index << golay.WORD_BITS | exact) << golay.INDEX_BITS
            keys.append(
                prefix[:, None] | golay.decode_neighborhood(fuzzy, syndrome_table)
            )
        keys = np.sort(np.hstack(keys))
        distinct_mask = np.diff(keys, prepend=-1) != 0
        return shards.to_list_array(
            distinct_mask.nonzero()[0], len(keys), keys[distinct_mask]
        )

    return arrow_udf(compute_keys, "array<long>")("fingerprint")


def _find_pairs_by_midpoint(fingerprints_df: DataFrame) -> DataFrame:
    """Link the fingerprints of hot keys with exact connectivity and no pairwise comparison.

    Two fingerprints within Hamming distance 2 are both within distance 1 of some midpoint. At most
    65 fingerprints share a midpoint, and all are linked to one of them as a hub: the midpoint
    itself, if it is in the input.
    """
    midpoints_expr = (
        "transform(sequence(0, 63), bit -> fingerprint ^ shiftleft(1L, bit))"
    )
    midpoints_df = fingerprints_df.selectExpr(
        "fingerprint",
        f"explode(array_append({midpoints_expr}, fingerprint)) as midpoint",
    )
    window_spec = "partition by midpoint order by fingerprint != midpoint, fingerprint"
    return midpoints_df.selectExpr(
        "*", f"first(fingerprint) over ({window_spec}) as hub"
    ).selectExpr(
        "greatest(fingerprint, hub) as larger", "least(fingerprint, hub) as smaller"
    )
