import random

import pytest

from highstreet.llm import queries
from highstreet.llm.simhash import find_near_duplicates, find_near_duplicate_edges
from tests.llm import brute_force
from tests.llm.corpus import sort_nulls_first, make_edge_case_documents
from tests.support.comparing import rows


def signed(value):
    return value - (value >> 63 << 64)


def collect_near_links(spark, fingerprints, distance, **options):
    df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    ).coalesce(2)
    return rows(find_near_duplicate_edges(df, distance, **options))


def test_fingerprints_and_components_match_brute_force(
    spark, corpus, without_broadcasts
):
    result_df = queries.near_duplicate_groups(
        spark, corpus(make_edge_case_documents())
    ).drop("component_size")
    expected = sort_nulls_first(brute_force.near_duplicates(make_edge_case_documents()))
    assert rows(result_df) == expected
    assert {(202, 27), (203, 27), (100, -7)} <= {(row[0], row[2]) for row in expected}


def test_long_text_shingling_matches_brute_force(spark):
    gap = " " * 100_000
    texts = [
        gap,
        f"one{gap}two",
        f"a b C{gap}d{gap}e\x0bf",
        "x" * 100_000 + " y",
        "z " * 100_000,
    ]
    documents_df = spark.createDataFrame(
        enumerate(texts), "doc_id long, text string"
    ).coalesce(1)
    assert rows(find_near_duplicates(documents_df), "doc_id", "fingerprint") == [
        (doc_id, signed(brute_force.simhash(text))) for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(("distance", "segments"), [(3, 2), (3, 4), (5, 2), (0, 2)])
def test_edges_produce_exact_hamming_components(spark, distance, segments):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(0, distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = list(map(signed, fingerprints))
    edges = collect_near_links(spark, fingerprints, distance, segments=segments)
    assert brute_force.components(
        fingerprints, edges
    ) == brute_force.hamming_components(fingerprints, distance)


def test_splitting_skewed_bucket_preserves_components(spark):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(32) for _ in range(500)]
    fingerprints += [
        fp ^ sum(1 << bit for bit in rng.sample(range(40), 3)) for fp in fingerprints
    ]
    edges = collect_near_links(spark, fingerprints, 3, bucket_size=8)
    assert brute_force.components(
        fingerprints, edges
    ) == brute_force.hamming_components(fingerprints, 3)


def test_dense_component_emits_at_most_one_edge_per_probe_instead_of_all_pairs(spark):
    edges = collect_near_links(spark, range(256), 3)
    assert len(edges) <= sum(1 + fp.bit_count() for fp in range(256))
    assert set(brute_force.components(range(256), edges).values()) == {0}
