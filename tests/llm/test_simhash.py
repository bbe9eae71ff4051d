"""Test SimHash grouping and union-find against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import pytest

from martloom.llm import queries, simhash
from martloom.llm.union_find import union_find
from martloom.operators.literals import literal_table
from tests.llm import brute_force
from tests.support.compare import assert_rows_equal


def test_groups_match_brute_force(spark, any_dir, docs):
    groups_df = queries.simhash_groups(spark, any_dir)
    assert_rows_equal(groups_df.collect(), brute_force.simhash_groups(docs))


@pytest.mark.parametrize("population", [0, 10**7, 10**11])
@pytest.mark.parametrize("distance", [0, 3, 4])
def test_fingerprints_within_hamming_distance_match_under_some_mask(
    population, distance
):
    masks = simhash.build_block_masks(distance, population)
    rng = Random(1)
    assert (
        min((mask % 2**64).bit_count() for mask in masks)
        >= population.bit_length() - 10
    )
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(flipped_bits & mask == 0 for mask in masks)


@pytest.mark.usefixtures("as_if_large")
def test_tiling_skewed_bucket_preserves_connected_components(spark):
    rng = Random(2)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(30), 5)) for _ in range(300)
    }
    df = literal_table(spark, zip(fingerprints), "fingerprint long")
    edges = simhash.close_links(df, 4, tile_size=16).collect()
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= 4
    ]
    assert brute_force.components(fingerprints, edges) == brute_force.components(
        fingerprints, expected
    )


def test_union_find_handles_chain_star_and_cycle_graphs(spark):
    chain = Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, n) for n in range(100, 130)),
        (7, 7),
        (500, 500),
    ]
    edges += [(-3, -2), (-2, -1), (-1, -3), (-2, -3), (600, None)]
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in (199, *range(101, 130))
    ]
    roots_df = union_find(literal_table(spark, edges, "one long, other long"))
    assert_rows_equal(roots_df.collect(), [*expected, (-2, -3), (-1, -3)])
