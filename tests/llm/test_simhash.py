import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from pitchframe.llm import jobs, simhash
from pitchframe.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    documents,
    expected_component_ids,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_same_rows, read_table, collect_rows, collect_column


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(rows: list[tuple], radius: int) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    adjacency = [
        [(left ^ right).bit_count() <= radius for right in fingerprints]
        for left in fingerprints
    ]
    return list(zip(ids, fingerprints, expected_component_ids(ids, adjacency)))


def flip_random_bits(rng: random.Random, value: int, max_flips: int) -> int:
    return value ^ sum(
        1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips))
    )


def make_near_duplicates(rng: random.Random) -> list[tuple]:
    originals = [prose(rng, 300).split() for _ in range(12)]
    rows = []
    for doc_id in rng.sample(range(400), 400):
        words = list(rng.choice([originals[0], rng.choice(originals)]))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(300)] = prose(rng, 1).upper()
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_slicing_finds_exactly_the_pairs_within_hamming_radius(radius, monkeypatch):
    monkeypatch.setattr(simhash, "_COMPARISONS_AT_ONCE", 100)
    rng = random.Random(radius)
    sizes = [1, 63, 2, 130, 1, 64, 5]
    values = [
        flip_random_bits(rng, rng.choice([0, 2**64 - 1]), radius + 1)
        for _ in range(sum(sizes))
    ]
    ends = np.repeat(np.cumsum(sizes), sizes)
    actual = [
        pair
        for index_arrays in find_close_pairs(
            np.array(values, dtype=np.uint64), ends, radius
        )
        for pair in zip(*index_arrays)
    ]
    pairs = combinations(range(len(values)), 2)
    assert sorted(actual) == [
        (i, j)
        for i, j in pairs
        if j < ends[i] and (values[i] ^ values[j]).bit_count() <= radius
    ]


def test_splits_oversized_buckets_without_losing_close_pairs(spark):
    rng = random.Random(0)
    values = {flip_random_bits(rng, 2**63 + 12345, 3) for _ in range(900)}
    nodes = spark.createDataFrame([(value - 2**63,) for value in values], "node long")
    entries = collect_rows(
        simhash._build_bounded_buckets(nodes, radius=2, max_bucket=30)
    )
    assert max(Counter(bucket for bucket, _ in entries).values()) <= 30
    buckets = {value: set() for value in values}
    for bucket, node in entries:
        buckets[node + 2**63].add(bucket)
    close_pairs = [
        (left, right)
        for left, right in combinations(values, 2)
        if (left ^ right).bit_count() <= 2
    ]
    assert close_pairs and all(
        buckets[left] & buckets[right] for left, right in close_pairs
    )


@pytest.mark.parametrize(("radius", "max_bucket"), [(2, 16), (4, 4096)])
def test_groups_match_brute_force(spark, radius, max_bucket):
    rows = make_near_duplicates(random.Random(radius)) + make_edge_case_documents()
    actual = collect_rows(
        find_near_duplicates(
            documents(spark, rows), radius=radius, max_bucket=max_bucket
        )
    )
    assert_same_rows(
        [(doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual],
        brute_force_groups(rows, radius),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_near_duplicates(random.Random(5)) + make_edge_case_documents()
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    groups = [
        group
        for *_, group in brute_force_groups(
            [(n, row[1]) for n, row in enumerate(rows)], 2
        )
    ]
    min_id_by_group = dict(
        zip(groups, (group for *_, group in brute_force_groups(rows, 2)))
    )
    assert deduplicated.columns == docs.columns
    assert Counter(collect_column(deduplicated, "doc_id")) == Counter(
        min_id_by_group.values()
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table(data_root / "sf0.001", "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in brute_force_groups(rows, 2)
    ]
    assert_same_rows(
        collect_rows(jobs.simhash_groups(spark, str(data_root / "sf0.001"))), expected
    )
