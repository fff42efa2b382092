"""Test the trie join, connected components and p-stable LSH against brute-force references."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tallyhouse.llm.components import find_component_roots
from tallyhouse.llm.embedding_dedup import LshTables, cluster_embeddings
from tallyhouse.llm.hamming_trie import find_hamming_links, search_subtrees
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.runtime.session import settings_of
from tests.llm import brute_force
from tests.llm.odd_corpus import make_edge_case_vectors
from tests.support.frames import frame, collect_sorted_rows
from tests.support.plans import get_physical_plan


def clustered_fingerprints(num_centres: int, samples_per_centre: int) -> np.ndarray:
    rng = random.Random(2)
    hashes = {
        centre
        ^ sum(
            1 << bit
            for bit in rng.sample([*range(0, 64, 5), 62, 63], rng.randint(0, 3))
        )
        for centre in (
            0,
            (1 << 64) - 1,
            *(rng.getrandbits(64) for _ in range(num_centres)),
        )
        for _ in range(samples_per_centre)
    }
    return np.array(sorted(hashes), np.uint64).view(np.int64)


def find_hamming_pairs(hashes: np.ndarray, radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(sorted(hashes.tolist()), 2)
        if ((a ^ b) % (1 << 64)).bit_count() <= radius
    ]


@pytest.mark.parametrize("budget", [0, 1, 2, 4])
def test_trie_search_finds_each_pair_within_hamming_distance_once(budget):
    hashes = clustered_fingerprints(30, 40)
    pairs = [
        tuple(sorted(pair))
        for left, right in search_subtrees(hashes, hashes, 0, 0, budget)
        for pair in zip(left, right)
    ]
    assert sorted(pairs) == find_hamming_pairs(hashes, budget)


def test_splitting_oversized_subtrees_preserves_all_links(spark):
    hashes = clustered_fingerprints(20, 12)
    links = find_hamming_links(
        frame(spark, "fingerprint bigint", zip(hashes.tolist())), 2, subtree_size=12
    )
    assert sorted(
        tuple(sorted(link[:2])) for link in links.collect()
    ) == find_hamming_pairs(hashes, 2)


def test_chain_and_star_graphs_spanning_tasks_form_one_component_each(spark):
    nodes = random.Random(4).sample(range(-500, 500), 200)
    links = [
        *pairwise(nodes[:60]),
        *((nodes[60], leaf) for leaf in nodes[60:199]),
        (nodes[199], nodes[199]),
    ]
    expected = brute_force.min_id_components(nodes, links)
    roots = find_component_roots(
        frame(spark, "left bigint, right bigint", links), edges_per_task=60
    )
    assert collect_sorted_rows(roots) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_blockwise_comparison_of_oversized_buckets_preserves_all_links(spark):
    vectors = dict(enumerate(make_edge_case_vectors()))
    links = brute_force.cosine_links(vectors, 0.95)
    roots = brute_force.min_id_components(vectors, links)
    degrees = Counter(node for link in links for node in link)
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = cluster_embeddings(
            frame(spark, "vec_id bigint, embedding array<double>", vectors.items()),
            block_size=8,
        )
        assert collect_sorted_rows(result) == [
            (key, degrees[key], roots[key]) for key in vectors
        ]


def test_pair_colliding_in_multiple_passes_is_counted_once(spark):
    vectors = frame(
        spark,
        "vec_id bigint, embedding array<double>",
        enumerate(make_edge_case_vectors()),
    )
    multi_pass, single_pass = (
        collect_sorted_rows(cluster_embeddings(vectors, tables_per_pass=n))
        for n in (2, 1000)
    )
    assert multi_pass == single_pass and any(n_links for _, n_links, _ in single_pass)


def test_tiles_spanning_arrow_batches_preserve_all_links(spark):
    vectors = dict(enumerate(make_edge_case_vectors()))
    degrees = Counter(
        node for link in brute_force.cosine_links(vectors, 0.95) for node in link
    )
    df = frame(spark, "vec_id bigint, embedding array<double>", vectors.items())
    with settings_of(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1000"}):
        result = collect_sorted_rows(
            cluster_embeddings(df, tables_per_pass=1000), "vec_id", "n_links"
        )
    assert result == [(key, degrees[key]) for key in vectors]


def test_exact_duplicates_are_clustered_without_shuffling_vectors(spark):
    rows = [
        (1, [0.0, 1.0]),
        (2, [-0.0, 1.0]),
        (2, [0.0, 1.0]),
        (3, [0.1, 1.0]),
        (4, [1.0, 0.0]),
        (5, [0.0, 1.0, 0.0]),
    ]
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = cluster_embeddings(
            frame(spark, "vec_id bigint, embedding array<float>", rows),
            tables_per_pass=1000,
        )
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput.*", get_physical_plan(result, "formatted")
        )
        assert collect_sorted_rows(result) == [
            (1, 3, 1),
            (2, 3, 1),
            (2, 3, 1),
            (3, 3, 1),
            (4, 0, 4),
            (5, 0, 5),
        ]
    assert shuffle_inputs and not re.search("vector|embedding", "".join(shuffle_inputs))


@pytest.mark.parametrize("corpus_size", [10**3, 10**6, 10**9])
def test_lsh_has_high_recall_at_threshold_and_few_false_positives(corpus_size):
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(1).standard_normal((3000, 64, 2))
    )[0].transpose(2, 0, 1)
    tables = LshTables.sized_for(corpus_size, threshold=0.95, recall=0.999, seed=0)
    base_buckets, similar_buckets, orthogonal_buckets = (
        tables.buckets(RaggedArray.of_lengths(vectors.ravel(), [64] * 3000))
        for vectors in (
            base,
            0.95 * base + np.sqrt(1 - 0.95**2) * orthogonal,
            orthogonal,
        )
    )
    assert (base_buckets == similar_buckets).any(axis=1).mean() > 0.99
    assert (base_buckets == orthogonal_buckets).mean() < max(1000 / corpus_size, 1e-5)
