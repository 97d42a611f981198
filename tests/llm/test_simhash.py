"""Tests that SimHash fingerprints match a reference implementation and grid-based grouping matches brute force."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from coppice.llm import simhash
from coppice.llm.components import find_component_roots
from coppice.sources.scratch import ScratchFolder
from tests.llm.support import (
    prose,
    reference_connected_components,
    make_text_table,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_tuples


def plain_fingerprint(text):
    words = [
        "".join(char.lower() if "A" <= char <= "Z" else char for char in word)
        for word in split_words(text)
    ]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_near_duplicate_pairs(fingerprints, distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= distance
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "É",
        "é",
        "a b",
        "A\tB",
        "a b c d",
        "a b c " * 9,
        prose(40_000, "long"),
    ]
    texts += [
        f"{prose(400, seed)} {prose(extra_words, extra_words)}"
        for seed in range(6)
        for extra_words in range(8)
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    roots = reference_connected_components(
        fingerprints, reference_near_duplicate_pairs(fingerprints, 2)
    )
    actual = collect_sorted_tuples(
        simhash.find_near_duplicate_groups(
            with_conflicting_columns(make_text_table(spark, texts), "fingerprint")
        )
    )
    assert [(n, fingerprint % 2**64, group) for n, fingerprint, group in actual] == [
        (n, fingerprints[n], roots[n]) for n in fingerprints
    ]
    assert len(set(fingerprints.values())) > len(set(roots.values()))


@pytest.mark.parametrize("distance", [2, 3])
def test_preserves_connected_components_in_sparse_and_dense_cells(spark, distance):
    rng = random.Random(distance)

    def sample_neighbors(center, bits, count, max_flips):
        return {
            center
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips)))
            for _ in range(count)
        }

    dense_cluster = sample_neighbors(
        0, [bit for bit in range(64) if bit // 2 % (distance + 1) == 0], 400, 8
    )
    values = dense_cluster.union(
        *(sample_neighbors(rng.getrandbits(64), range(64), 5, 3) for _ in range(80))
    )
    fingerprints = {value - (value >> 63 << 64): value for value in values}
    with ScratchFolder(spark) as scratch:
        fingerprints_df = spark.createDataFrame(
            [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
        )
        edges = collect_sorted_tuples(
            simhash.link_fingerprints(fingerprints_df, distance, scratch)
        )
    assert all(
        (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance for a, b in edges
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, reference_near_duplicate_pairs(fingerprints, distance)
    )


def test_embedding_hamming_distance_equals_manhattan_distance_of_segment_counts(spark):
    pairs = spark.range(200).select(
        F.xxhash64("id").alias("a"), F.xxhash64(-F.col("id")).alias("b")
    )
    hamming_distance = F.bit_count(
        simhash.embed_fingerprint(F.col("a")).bitwiseXOR(
            simhash.embed_fingerprint(F.col("b"))
        )
    )
    for a, b, actual in pairs.withColumn("distance", hamming_distance).collect():
        assert actual == sum(
            abs((a >> shift & 3).bit_count() - (b >> shift & 3).bit_count())
            for shift in range(0, 64, 2)
        )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    a, b, c, d = (prose(50, seed) for seed in range(4))
    rows = [
        (5, a),
        (3, a.upper()),
        (None, a),
        (7, b),
        (7, b),
        (7, c),
        (None, d),
        (None, d),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "copies", "n_rows"
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (None, d),
        (3, a.upper()),
        *sorted([(7, b), (7, c)]),
        (8, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.find_near_duplicate_groups(make_text_table(spark, [])).collect() == []
    )


def test_finds_component_roots_for_chain_star_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (900, 900),
        (901, 902),
        (902, 901),
    ]
    with ScratchFolder(spark) as scratch:
        actual = dict(
            collect_sorted_tuples(
                find_component_roots(
                    spark.createDataFrame([*edges, (None, 903)], "a long, b long"),
                    scratch,
                )
            )
        )
    roots = reference_connected_components(range(1000), edges)
    assert actual == {node: root for node, root in roots.items() if node != root}
