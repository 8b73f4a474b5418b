"""Test SimHash clustering, Golay blocking keys and connected components against brute force."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from hoopmart.llm import components, golay, queries, simhash
from hoopmart.llm.scratch import scratch_tables
from hoopmart.session import create_small_df
from tests.llm import brute_force, made_up
from tests.llm.tables import assert_rows, read_texts


def test_clusters_match_brute_force(spark, any_corpus):
    expected = brute_force.near_duplicates(read_texts(any_corpus))
    assert_rows(queries.near_duplicates(spark, any_corpus), expected)


def test_words_within_hamming_distance_two_share_a_codeword():
    syndrome_table = golay.build_syndrome_table()
    assert golay.compute_syndromes(syndrome_table).tolist() == list(range(2048))
    flip_masks = np.array(
        [0, *(1 << a | 1 << b for a, b in combinations(range(23), 2))]
    )
    for word in np.random.default_rng(0).integers(0, 1 << 23, 100):
        codewords, *neighbor_sets = map(
            set, golay.decode_neighborhood(word ^ flip_masks, syndrome_table).tolist()
        )
        assert len(codewords) in (1, 6) and all(
            codewords & neighbor_set for neighbor_set in neighbor_sets
        )


@pytest.mark.parametrize("distance", [1, 2])
def test_similar_pairs_connect_sparse_chains_and_dense_cluster(spark, distance):
    rng = random.Random(distance)

    def flip_random_bits(bits: int, positions: range, max_flips: int) -> int:
        return bits ^ sum(
            1 << bit for bit in rng.sample(positions, rng.randint(1, max_flips))
        )

    center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(400):
        chain.append(flip_random_bits(chain[-1], range(64), 3))
    cluster = [flip_random_bits(center, range(40, 64), 6) for _ in range(500)]
    nodes = {bits - 2**63 for bits in chain + cluster}

    def is_within_distance(a: int, b: int) -> bool:
        return ((a ^ b) % 2**64).bit_count() <= distance

    with scratch_tables(spark) as save:
        fingerprints_df = create_small_df(spark, zip(nodes), "fingerprint long")
        edges = set(
            map(
                tuple,
                simhash.find_similar_pairs(fingerprints_df, distance, save).collect(),
            )
        )
    assert all(is_within_distance(*edge) for edge in edges)
    actual = brute_force.connected_components(
        nodes, lambda a, b: (max(a, b), min(a, b)) in edges
    )
    assert actual == brute_force.connected_components(nodes, is_within_distance)


def test_connected_components_of_long_path_and_star_graph(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in pairwise(path)]
    edges += [(2000, leaf) for leaf in range(100, 2000)]
    with scratch_tables(spark) as save:
        roots_df = components.find_connected_components(
            create_small_df(spark, edges, "larger long, smaller long"), save
        )
        assert_rows(
            roots_df,
            [(n, 0) for n in range(1, 40)] + [(n, 100) for n in range(101, 2001)],
        )


def test_dedup_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c = (
        made_up.generate_text(seed, 50, "ka lo mi") for seed in range(3)
    )
    texts = [
        (4, text_a),
        (2, text_a.upper()),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_c),
    ]
    docs_df = made_up.documents(spark, [*texts, (9, None), (8, " ")], clashing=True)
    deduped_df = simhash.remove_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [texts[1], (7, text_b), (7, text_c), (8, " ")],
    )
