import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cohortlens.llm import golay, simhash
from cohortlens.llm.components import connected_components
from cohortlens.runtime.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, split, table
from tests.support import get_final_plan


def reference_simhash(text):
    words = split((text or "").encode().lower().decode())
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_every_word_decodes_to_a_codeword_within_three_bits():
    words = np.arange(1 << 23, dtype=np.int32)
    indices = golay.decode(words)
    assert set(np.bincount(indices)) == {2048}
    assert set(golay.decode(np.array(golay.bit_flip_masks(23, 3), np.int32))) == {0}


@pytest.mark.parametrize("limit", range(simhash.MAX_DISTANCE + 1))
def test_fingerprints_within_max_distance_share_a_key(limit):
    rng = random.Random(limit)
    masks = golay.bit_flip_masks(64, min(limit, 2))
    masks += [sum(1 << bit for bit in rng.sample(range(64), limit)) for _ in range(500)]
    fingerprints = np.array([rng.getrandbits(64) for _ in masks], np.uint64)
    keys, flipped_keys = (
        set(
            zip(
                *(column.tolist() for column in golay.fuzzy_keys(values, limit)),
                strict=True,
            )
        )
        for values in (fingerprints, fingerprints ^ np.array(masks, np.uint64))
    )
    assert {row for row, _ in keys & flipped_keys} == set(range(len(masks)))


@pytest.mark.parametrize("max_paired_bucket", [1, 1000])
def test_dense_fingerprint_components_match_all_pairs(spark, max_paired_bucket):
    rng = random.Random(1)
    masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), 4)) for _ in range(300)
    )
    fingerprints = sorted({(0x9E3779B97F4A7C15 ^ mask) - 2**63 for mask in masks})
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = simhash.fingerprint_links(fingerprints_df, 2, max_paired_bucket).collect()
    similar_pairs = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 2
    ]
    expected = reference_connected_components(fingerprints, similar_pairs)
    assert 1 < len(set(expected.values())) < len(fingerprints)
    assert reference_connected_components(fingerprints, edges) == expected


def test_key_join_does_not_broadcast_small_fingerprint_table(spark, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_final_plan(df))
        return materialize(df)

    monkeypatch.setattr(simhash, "materialize", materialize_spy)
    simhash.fingerprint_links(materialize(spark.range(50).toDF("fingerprint")), 2)
    assert "Join" in plans[0] and "Broadcast" not in plans[0]
    assert "hashpartitioning(key" in plans[0]


def test_midpoint_join_for_skewed_buckets_does_not_broadcast(spark):
    skewed_df = materialize(spark.range(50).toDF("fingerprint"))
    plan = get_final_plan(simhash._midpoint_links(skewed_df, 2))
    assert "Join" in plan and "Broadcast" not in plan


def test_finds_connected_components_across_tasks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "8"})
    chain = random.Random(2).sample(range(-50, 50), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(990, 1020)),
        (7000, 7000),
    ]
    actual_df = connected_components(
        table(spark, edges, "a long, b long"), links_per_task=8
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual_df.collect()) == sorted(
        (a, b) for a, b in expected.items() if a != b
    )


def test_near_duplicate_groups_match_brute_force(spark):
    words = generate_text(1, 4000).split()
    variants = [
        " ".join([*words[: 40 * i], "changed", *words[40 * i + 1 :]]) for i in range(12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\nwords",
        "É a",
        "é a",
        generate_text(2, 30_000),
        *variants,
    ]
    rows = [*enumerate(texts[::-1]), (3, texts[-4]), (None, "no id")]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows[:-1]}
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)
    group_ids = reference_connected_components(fingerprints, similar_pairs)

    actual = simhash.near_duplicate_groups(table(spark, rows)).collect()
    assert sorted((row[0], row[1] % 2**64, row[2]) for row in actual) == sorted(
        (doc_id, fingerprints[doc_id], group_ids[doc_id]) for doc_id, _ in rows[:-1]
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    schema = "doc_id long, text string, id string, fingerprint string, row int"
    first = (1, generate_text(1, 50), "a", None, 1)
    second = (5, generate_text(2, 50), None, "f", 2)
    rows = [
        first,
        first,
        (2, first[1].upper(), "b", "g", 3),
        second,
        (None, "no id", "", "", 4),
    ]
    deduplicated_df = simhash.drop_near_duplicates(table(spark, rows, schema))
    assert deduplicated_df.columns == ["doc_id", "text", "id", "fingerprint", "row"]
    assert sorted(deduplicated_df.collect()) == [first, second]
