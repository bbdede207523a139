import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from chequered.llm import jaccard_join as join_module
from chequered.llm import queries
from chequered.llm.components import find_component_roots
from chequered.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from chequered.llm.minhash import Banding, hash_word_ngrams
from chequered.llm.prefix_filter import build_prefix_buckets
from chequered.sources.scratch import stage
from chequered.sources.tables import create_small_df
from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    documents,
    random_text,
    read_sample_rows,
    with_passthrough_columns,
)


def grams(text):
    words = (text or "").lower().encode().split()
    return {
        tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, bool(words)))
    }


def brute_force_clusters(rows):
    ngram_sets = [grams(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    degrees = Counter()
    for (i, a), (j, b) in combinations(enumerate(ngram_sets), 2):
        if a and 5 * len(a & b) >= 4 * len(a | b):
            degrees.update([i, j])
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    cluster_ids = [
        min({rows[m][0] for m in members} - {None}, default=None)
        for members in clusters
    ]
    return Counter(
        (row[0], cluster_ids[i], len(clusters[i]), degrees[i])
        for i, row in enumerate(rows)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def build_edge_case_rows():
    """Build rows covering near-threshold similarity, a transitive chain, duplicates, nulls and blanks."""
    variants = [
        apply_random_edits(random_text(1, 150), seed, seed % 4) for seed in range(70)
    ]
    chain = [
        " ".join(random_text(2, 400).split()[8 * step :][:104]) for step in range(20)
    ]
    at_threshold = [random_text(3, 84), random_text(3, 104), random_text(3, 105)]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "two words more",
        random_text(4, 30),
    ]
    rows = list(enumerate(variants + chain + at_threshold + edge_cases, start=-5))
    return [
        *rows,
        rows[-1],
        (None, variants[1]),
        (None, random_text(5, 9)),
        (rows[0][0], random_text(6, 20)),
    ]


def build_shared_header_pages(count):
    """Build pages that share a header but are not near-duplicates (Jaccard similarity 0.5 to 0.75)."""
    return [
        (n, f"{random_text(0, 70)} {random_text(n, 11 + n % 23, 10**6)}")
        for n in range(1, count + 1)
    ]


@pytest.mark.parametrize(("block", "crowd"), [(1500, 100), (6, 100), (1500, 1), (6, 4)])
def test_links_and_clusters_match_brute_force_for_any_block_size(spark, block, crowd):
    rows = build_edge_case_rows()
    result = jaccard_join(
        documents(spark, rows), SimilarityConfig(block_texts=block, crowd_texts=crowd)
    )
    assert Counter(map(tuple, result.collect())) == brute_force_clusters(rows)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_prefix_filter_prunes_candidates_without_losing_similar_pairs(spark, threshold):
    rng = random.Random(0)
    token_sets = [set(rng.sample(range(11), rng.randint(1, 10))) for _ in range(250)]
    rows = [
        (node, len(tokens), " ".join(map(str, tokens)))
        for node, tokens in enumerate(token_sets)
    ]
    texts = create_small_df(
        spark, rows, {"node": "long", "grams": "long", "text": "string"}
    )
    texts = texts.withColumn("crowd", texts.node % 7)
    lead_flags = defaultdict(dict)
    for node, bucket, _, is_lead in build_prefix_buckets(
        texts, 1, threshold, stage
    ).collect():
        lead_flags[node][bucket] = is_lead
    n_candidates = n_similar = 0
    for (i, a), (j, b) in combinations(enumerate(token_sets), 2):
        is_candidate = any(
            lead_flags[i][key] or lead_flags[j][key]
            for key in lead_flags[i].keys() & lead_flags[j]
        )
        is_similar = len(a & b) / len(a | b) >= threshold
        assert is_candidate or not is_similar
        n_candidates = n_candidates + is_candidate
        n_similar = n_similar + is_similar
    assert 0 < n_similar < n_candidates < len(token_sets) * (len(token_sets) - 1) / 2


def test_verification_cost_scales_linearly_with_shared_boilerplate(spark, monkeypatch):
    costs, original_verify = [], join_module._verify

    def verify_spy(candidates, tile_assignments, similarity):
        tile_sizes = Counter(
            (row.host, row.turn) for row in tile_assignments.collect()
        ).values()
        costs.append(
            (sum(tile_sizes), sum(size * (size - 1) // 2 for size in tile_sizes))
        )
        return original_verify(candidates, tile_assignments, similarity)

    monkeypatch.setattr(join_module, "_verify", verify_spy)
    for count in (2000, 8000):
        rows = build_shared_header_pages(count)
        near_duplicates = [(-doc_id, f"{text} more") for doc_id, text in rows[::50]]
        linked = (
            jaccard_join(documents(spark, rows + near_duplicates))
            .filter("n_links > 0")
            .collect()
        )
        assert sorted(linked) == sorted(
            (n, dup_id, 2, 1)
            for dup_id, _ in near_duplicates
            for n in (dup_id, -dup_id)
        )
    (baseline_texts, baseline_pairs), (n_texts, n_pairs) = costs
    assert n_texts <= 5 * baseline_texts and n_pairs <= 5 * baseline_pairs
    assert n_pairs < 0.005 * 8000**2 / 2


@pytest.mark.parametrize("crowd", [100, 5])
def test_templated_documents_skip_pairwise_verification(spark, monkeypatch, crowd):
    monkeypatch.setattr("chequered.llm.jaccard_join.verify_tile", None)
    rows = [(n, f"{random_text(1, 2000)} number{n % 60}") for n in range(90)]
    result = jaccard_join(
        documents(spark, rows), SimilarityConfig(block_texts=10, crowd_texts=crowd)
    )
    assert sorted(result.collect()) == [(n, 0, 90, 89) for n in range(90)]


def test_deduplication_keeps_one_row_per_cluster_and_compares_full_text(spark):
    long_text = random_text(1, 100_000)
    rows = [
        (4, long_text),
        (2, apply_random_edits(long_text, 1, 50)),
        (3, f"{long_text} {random_text(2, 100_000)}"),
    ]
    rows += [(7, "a b"), (7, "a b"), (7, "A B"), (8, None), (9, None)]
    passthrough_columns = ("digest", "leads", "class_id", "node")
    docs = with_passthrough_columns(documents(spark, rows), *passthrough_columns)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [2, 3, 7, 8, 9]
    assert_passthrough_columns_preserved(deduplicated, *passthrough_columns)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert SimilarityConfig().banding == Banding(bands=24, rows=5)
    assert Banding(23, 5).recall(0.8) < 0.9999 <= Banding(24, 5).recall(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, max_hashes=8)


def test_band_collision_rate_matches_theoretical_probability():
    banding = Banding(bands=6, rows=5)
    seeds = range(3000)
    short_hashes, long_hashes = (
        banding.hashes(
            *hash_word_ngrams(
                pa.array([random_text(seed, n_words) for seed in seeds]), 5
            )
        )
        for n_words in (84, 104)
    )
    assert np.mean(short_hashes == long_hashes) == pytest.approx(0.8**5, abs=0.015)
    assert np.mean((short_hashes == long_hashes).any(axis=1)) == pytest.approx(
        banding.recall(0.8), abs=0.02
    )


def test_finds_connected_components_of_long_shuffled_paths(spark):
    nodes = random.Random(1).sample(range(120), 120)
    paths = [nodes[:100], nodes[100:]]
    edges = [edge for path in paths for edge in zip(path, path[1:], strict=False)]
    roots = find_component_roots(
        create_small_df(spark, edges, {"node": "long", "other": "long"}), stage
    )
    expected = [
        (node, min(path)) for path in paths for node in path if node != min(path)
    ]
    assert sorted(roots.collect()) == sorted(expected)


def test_near_duplicate_clusters_match_brute_force_on_sample(spark, sample_dir):
    result = queries.near_copy_classes(spark, sample_dir).collect()
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert Counter(map(tuple, result)) == brute_force_clusters(rows)
