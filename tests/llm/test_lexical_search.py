import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chequered.errors import InputError
from chequered.llm import lexical_search, queries, sql
from chequered.llm.accumulators import ScoreAccumulators, TopKThresholds, Postings
from chequered.llm.lexical_index import LexicalIndex
from chequered.llm.lexical_search import Bm25, search_top_documents
from chequered.sources.tables import create_small_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    random_text,
    run_corpus_sql,
    read_sample_rows,
    with_passthrough_columns,
)

DOCS = [(n, "the " + random_text(n, 5 + n % 40, 60)) for n in range(10, 200)]
DOCS += [(n, "the same copy w1") for n in range(300, 320)]
DOCS += [
    (1, None),
    (2, ""),
    (3, "?! _"),
    (4, "Éa ÉA éa x_y z"),
    (None, "the same copy w1"),
]
DOCS += [(5, "w2 twice"), (5, "w2 twice"), (6, random_text(1, 200_000, 60) + " needle")]
ITEMS = [(f"q{n}", random_text(1000 + n, 1 + n, 70)) for n in range(12)]
ITEMS += [
    ("copy", "SAME same copy"),
    ("case", "Éa y z"),
    ("none", "absent"),
    ("null", None),
]
ITEMS += [("two", "needle"), ("two", "twice needle"), (None, "the"), ("empty", "")]


def items(spark, rows):
    return create_small_df(spark, rows, {"item_id": "string", "text": "string"})


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(docs, query_rows, k, k1=20, b=50):
    doc_term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_docs = len(doc_term_freqs)
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    terms_by_item, results = defaultdict(set), []
    for item_id, text in query_rows:
        terms_by_item[item_id] |= set(terms(text))
    for item_id, query_terms in terms_by_item.items():
        scores = []
        for doc_id, term_freqs in doc_term_freqs:
            length_norm = 100 - b + b * term_freqs.total() * n_docs // n_terms
            score = sum(
                math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                * (
                    10**9
                    * term_freqs[term]
                    // (1000 * term_freqs[term] + k1 * length_norm)
                )
                for term in query_terms & term_freqs.keys()
            )
            scores += [(-score, doc_id is None, doc_id)] if score else []
        top_k = enumerate(sorted(scores)[:k], start=1)
        results += [
            (item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in top_k
        ]
    return Counter(results)


def postings(gains):
    doc_indices = np.array(sorted(gains))
    return Postings(
        doc_indices, np.array([gains[idx] for idx in doc_indices]), max(gains.values())
    )


posting_lists_strategy = st.lists(
    st.dictionaries(st.integers(0, 15), st.sampled_from([1, 2, 3, 9]), min_size=1)
)


@settings(max_examples=300, deadline=None)
@given(st.lists(posting_lists_strategy, min_size=1, max_size=3), st.integers(1, 5))
def test_accumulator_pruning_keeps_top_k_with_ties(query_batch, k):
    accumulators = ScoreAccumulators(16)
    for query in query_batch:
        totals = sum(map(Counter, query), Counter())
        kth_score = min(sorted(totals.values())[-k:], default=0)
        actual = dict(
            zip(*accumulators.rank(list(map(postings, query)), k), strict=True)
        )
        assert actual == {
            idx: score for idx, score in totals.items() if score >= kth_score
        }


def test_common_term_only_updates_existing_accumulators():
    accumulators = ScoreAccumulators(1000)
    rare = {3: 50, 5: 49, 8: 48, 9: 1}
    common = dict.fromkeys(range(1000), 1) | {8: 5}
    query = [postings(rare), postings(common)]
    assert dict(zip(*accumulators.rank(query, 2), strict=True)) == {3: 51, 8: 53}
    assert accumulators.created == 4


@settings(max_examples=300, deadline=None)
@given(st.lists(posting_lists_strategy, min_size=1, max_size=4), st.integers(1, 5))
def test_threshold_shared_across_shards_keeps_top_k_with_ties(shards, k):
    thresholds, totals, actual = TopKThresholds(k), {}, {}
    for shard, query in enumerate(shards):
        totals |= {
            (shard, idx): score
            for idx, score in sum(map(Counter, query), Counter()).items()
        }
        doc_indices, scores = ScoreAccumulators(16).rank(
            list(map(postings, query)), k, thresholds.of("q")
        )
        thresholds.add("q", scores)
        actual |= {
            (shard, idx): score for idx, score in zip(doc_indices, scores, strict=True)
        }
    kth_score = min(sorted(totals.values())[-k:], default=0)
    assert (
        {entry for entry in totals.items() if entry[1] >= kth_score}
        <= actual.items()
        <= totals.items()
    )


def test_unreachable_threshold_creates_no_accumulators():
    accumulators = ScoreAccumulators(16)
    doc_indices, _ = accumulators.rank(
        [postings({3: 5}), postings({3: 2, 4: 1})], 2, floor=8
    )
    assert (len(doc_indices), accumulators.created) == (0, 0)


def test_later_shards_in_task_return_fewer_candidates(
    spark, tmp_path, with_conf, monkeypatch
):
    docs = [(n, random_text(n, 5 + n * 7 % 41, 60)) for n in range(2000)]
    index = LexicalIndex.build(
        documents(spark, docs), f"{tmp_path}/index", shard_bytes=4000
    )
    candidate_counts = []
    original_top_rows = lexical_search.top_rows

    def top_rows_spy(df, *args):
        candidate_counts.append(df.count())
        return original_top_rows(df, *args)

    monkeypatch.setattr(lexical_search, "top_rows", top_rows_spy)
    with with_conf({"spark.sql.shuffle.partitions": 1}):
        actual = search_top_documents(
            index, items(spark, ITEMS[:12]), 5, block_terms=20
        ).collect()
    assert Counter(map(tuple, actual)) == brute_force_search(docs, ITEMS[:12], 5)
    assert index.shards().count() > 50 and candidate_counts[0] < 8 * len(actual)


@pytest.mark.parametrize(("shard_bytes", "block_terms"), [(8 << 20, 50_000), (900, 20)])
def test_edge_case_rows_match_brute_force_for_any_shard_and_block_size(
    spark, tmp_path, shard_bytes, block_terms
):
    docs = with_passthrough_columns(documents(spark, DOCS), "row", "term", "score")
    index = LexicalIndex.build(docs, f"{tmp_path}/index", shard_bytes)
    query_df = with_passthrough_columns(
        items(spark, ITEMS), "term", "block", "rank", "doc_id"
    )
    actual = search_top_documents(index, query_df, 7, block_terms=block_terms).collect()
    assert Counter(map(tuple, actual)) == brute_force_search(DOCS, ITEMS, 7)


def test_saved_index_supports_custom_bm25_parameters(spark, tmp_path):
    LexicalIndex.build(documents(spark, DOCS), f"{tmp_path}/index")
    index = LexicalIndex.load(spark, f"{tmp_path}/index")
    actual = search_top_documents(
        index, items(spark, ITEMS), 1000, Bm25(12, 75)
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_search(DOCS, ITEMS, 1000, 12, 75)


def test_term_in_every_document_is_sharded_and_scores_zero(spark, tmp_path):
    docs = documents(spark, [(n, "the") for n in range(3000)]).coalesce(1)
    index = LexicalIndex.build(docs, f"{tmp_path}/index", shard_bytes=3500)
    assert [len(row.places) for row in index.postings().collect()] == [100] * 30
    assert search_top_documents(index, items(spark, [("q", "the")])).count() == 0


def test_length_normalization_is_exact_for_large_corpus():
    damping = Bm25().damping(np.array([10**7]), 10**11, 10**14)
    assert damping.tolist() == [20 * (50 + 500_000)]


def test_empty_tables_return_no_rows(spark, tmp_path):
    for name, docs, query_rows in (
        ("a", [], ITEMS),
        ("b", DOCS[:5], []),
        ("c", [(1, None)], ITEMS),
    ):
        index = LexicalIndex.build(documents(spark, docs), f"{tmp_path}/{name}")
        assert search_top_documents(index, items(spark, query_rows)).count() == 0
    with pytest.raises(InputError):
        search_top_documents(index, items(spark, ITEMS), k=0)


def test_ranked_search_matches_brute_force_and_sql(spark, sample_dir):
    result = queries.ranked_search(spark, sample_dir)
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    query_rows = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    assert Counter(map(tuple, result.collect())) == brute_force_search(
        docs, query_rows, 50
    )
    assert_same_rows(result, run_corpus_sql(sql.BEST_MATCHING_DOCUMENTS, sample_dir))
