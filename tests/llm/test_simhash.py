"""SimHash fingerprints and near-duplicate groups match a brute-force, all-pairs reference."""

import random
from itertools import combinations

import pytest
import xxhash

from doorstep.llm import simhash
from doorstep.llm.queries import simhash_groups
from doorstep.llm.simhash import (
    SimHashConfig,
    find_near_duplicate_edges,
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_unique_words,
    sample_texts,
    split_words,
)
from tests.tables import make_df


def reference_fingerprint(text: str | None) -> int:
    words = split_words(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_ids(nodes, edges) -> list:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return [min(components[node]) for node in nodes]


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_groups_match_brute_force_reference(spark, small_tables, tmp_path):
    original = make_unique_words(1, 900)
    near_duplicates = [
        " ".join(original[:i] + original[i + 1 :]) for i in range(0, 900, 30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        "ONE",
        "a b c d",
        "w " * 70_000 + "a b c",
        *sample_texts(small_tables),
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted_by_id(simhash_groups(spark, str(tmp_path)))

    fingerprints = [reference_fingerprint(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    assert [row["fingerprint"] for row in rows] == [
        f"{bits:016x}" for bits in fingerprints
    ]
    assert [row["component_id"] for row in rows] == reference_component_ids(
        range(len(texts)), edges
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_every_bit_difference_within_radius_is_excluded_by_some_mask(radius):
    for fixed_bits in (0, build_covering_masks(radius)[0]):
        masks = build_covering_masks(radius, fixed_bits)
        assert all(mask & fixed_bits == fixed_bits for mask in masks)
        for flipped_bits in combinations(
            [1 << bit for bit in range(64) if not fixed_bits >> bit & 1], radius
        ):
            assert any(mask & sum(flipped_bits) == 0 for mask in masks)


@pytest.mark.parametrize("bucket_size", [8, 256])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, like_a_cluster, bucket_size
):
    rng = random.Random(2)
    config = SimHashConfig(bucket_size=bucket_size)
    base_fingerprint = rng.getrandbits(64)
    variants = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(900)
    }
    fingerprints = sorted(bits - 2**63 for bits in variants)
    fingerprints_df = make_df(spark, [(bits,) for bits in fingerprints], "bits bigint")
    reference_edges = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 2
    ]

    assert reference_component_ids(
        fingerprints,
        collect_sorted_tuples(find_near_duplicate_edges(fingerprints_df, config)),
    ) == reference_component_ids(fingerprints, reference_edges)
    bucket_sizes_df = (
        simhash._assign_buckets(fingerprints_df, config)
        .distinct()
        .groupBy("mask", "bucket")
        .count()
    )
    assert bucket_sizes_df.agg({"count": "max"}).first()[0] <= bucket_size


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    first, second, third, fourth = (
        " ".join(make_unique_words(seed, 30)) for seed in range(4)
    )
    rows = [
        *[(5, first), (3, first.upper()), (None, first)],
        *[(7, second, "en"), (7, second, "en"), (7, second, "de"), (8, second)],
        *[(None, third), (None, third)],
        (5, fourth),
    ]
    docs = make_df(spark, rows, DOCUMENT_SCHEMA)
    deduplicated_df = drop_near_duplicates(docs)
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (None, third),
        (3, first.upper()),
        (5, fourth),
        (7, second),
    ]
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        drop_near_duplicates(make_df(spark, rows[::-1], DOCUMENT_SCHEMA))
    )
    groups_df = (
        find_near_duplicate_groups(docs)
        .select("component_id", "component_size")
        .distinct()
    )
    assert collect_sorted_tuples(groups_df) == [(None, 2), (3, 3), (5, 1), (7, 4)]
