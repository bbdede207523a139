import math
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chequered.llm import queries, sql
from chequered.llm.bloom import BloomFilter
from chequered.llm.decontamination import decontaminate
from chequered.llm.item_matcher import ItemMatcher, MatchThresholds
from chequered.llm.suffix_automaton import SuffixAutomaton
from chequered.llm.tables import read_corpus_table
from chequered.sources.tables import create_small_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    documents,
    random_text,
    run_corpus_sql,
    read_sample_rows,
    with_passthrough_columns,
)
from tests.plans import get_physical_plan

ITEMS_SCHEMA = {"item_id": "long", "text": "string"}
text_strategy = st.text("aAbé  .", max_size=40)


@given(st.lists(st.text("abc", max_size=10), max_size=5), st.text("abcd", max_size=25))
def test_suffix_automaton_tracks_longest_match(items, text):
    steps = SuffixAutomaton(item.encode() for item in items).stream(text.encode())
    assert [length for _, length in steps] == [
        max(n for n in range(end + 1) if text[end - n : end] in "|".join(items))
        for end in range(1, len(text) + 1)
    ]


@given(
    st.lists(text_strategy, max_size=5),
    st.lists(text_strategy, max_size=4),
    st.sampled_from([0.5, 1.0]),
)
@settings(deadline=None, max_examples=300)
def test_match_spans_cover_ngrams_shared_with_benchmark_items(items, docs, coverage):
    docs = [*docs, " ".join(items)]
    table = pa.table(
        {"item_id": range(len(items)), "text": pa.array(items, pa.string())}
    )
    actual, _ = ItemMatcher(table, MatchThresholds(4, coverage)).matches(pa.array(docs))
    for text, matches in zip(docs, actual, strict=True):
        words, expected = re.findall(r"\w+", text.lower()), set()
        for item_id, item_words in enumerate(
            re.findall(r"\w+", item.lower()) for item in items
        ):
            size = min(4, math.ceil(coverage * len(item_words)))
            ngrams = [
                item_words[pos : pos + size]
                for pos in range(len(item_words) - size + 1)
            ]
            starts = [
                pos for pos in range(len(words)) if words[pos : pos + size] in ngrams
            ]
            expected |= {(item_id, pos + i) for pos in starts for i in range(size)}
        assert matches.item_ids == sorted({item_id for item_id, _ in expected})
        covered = [pos for span in matches.spans for pos in range(*span)]
        assert covered == sorted({pos for _, pos in expected})


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 60])
def test_handles_edge_case_rows_for_any_automaton_size(spark, automaton_bytes):
    item = random_text(1, 12)
    filler = random_text(2, 200_000)
    items = [
        (1, item),
        (1, item),
        (10, item),
        (None, "Größe, Zwei!"),
        (3, None),
        (4, " ?"),
    ]
    short_prefix = " ".join(item.split()[:9])
    rows = [
        (1, f"Öl {item.upper()}; end"),
        (2, short_prefix),
        (3, None),
        (4, ""),
        (5, f"{filler} {item}"),
    ]
    rows += [(None, "a größe-zwei b"), (None, "a größe-zwei b"), (6, "GRÖßE zwei")]
    docs = with_passthrough_columns(
        documents(spark, rows), "digest", "item_id", "a.b", "n_words"
    )
    result = decontaminate(
        docs,
        create_small_df(spark, items, ITEMS_SCHEMA),
        MatchThresholds(),
        automaton_bytes,
    )

    assert_passthrough_columns_preserved(result, "digest", "item_id", "a.b")
    columns = ["n_words", "item_ids", "removed_spans", "kept_text"]
    trailing_span = (200_000, 200_012)
    assert result.sort("doc_id").select(columns).collect() == [
        *[(4, [""], [(1, 3)], "a  b")] * 2,
        (14, ["1", "10"], [(1, 13)], "Öl ; end"),
        (9, [], [], short_prefix),
        (0, [], [], None),
        (0, [], [], ""),
        (200_012, ["1", "10"], [trailing_span], f"{filler} "),
        (2, [], [], "GRÖßE zwei"),
    ]


@pytest.mark.parametrize(
    "limits", [MatchThresholds(), MatchThresholds(words=25, coverage=0.2)]
)
def test_multiple_automata_match_single_automaton_on_sample(
    spark, larger_sample_dir, limits
):
    docs = read_corpus_table(spark, larger_sample_dir, "documents")
    items = read_corpus_table(spark, larger_sample_dir, "benchmark")
    single_result, sharded_result = (
        decontaminate(docs, items, limits, size).sort("doc_id").toArrow().to_pylist()
        for size in (1 << 20, 1000)
    )
    assert any(row["item_ids"] for row in single_result)
    assert sharded_result == single_result


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 1])
def test_merges_matches_with_same_item_id(spark, automaton_bytes):
    items = create_small_df(spark, [(1, "a b"), (1, "b c"), (1, "c d")], ITEMS_SCHEMA)
    result = decontaminate(
        documents(spark, [(1, "x a b c d")]), items, MatchThresholds(), automaton_bytes
    )
    assert result.select("item_ids", "removed_spans").collect() == [(["1"], [(1, 5)])]


@pytest.mark.parametrize("automaton_bytes", [8 << 20, 300_000])
def test_handles_repeated_instruction_shared_by_many_items(spark, automaton_bytes):
    instruction = random_text(0, 12)
    items = create_small_df(
        spark, [(n, f"{instruction} question{n}") for n in range(10_000)], ITEMS_SCHEMA
    )
    docs = documents(spark, [(1, f"{instruction} and " * 3000)])
    row = decontaminate(docs, items, MatchThresholds(), automaton_bytes).first()
    assert row.item_ids == sorted(map(str, range(10_000)))
    assert row.removed_spans == [
        (start, start + 12) for start in range(0, 13 * 3000, 13)
    ]


def test_bloom_filter_has_fixed_size_and_no_false_negatives(spark):
    hashes = spark.range(2000).selectExpr("id", "xxhash64(id) AS cue")
    members, non_members = np.split(hashes.toArrow()["cue"].to_numpy(), 2)
    large_filter, small_filter = (
        BloomFilter.of(hashes.filter("id < 1000"), "cue", size) for size in (8000, 80)
    )
    assert small_filter.words.nbytes == 80
    assert small_filter.may_hold(members).all() and large_filter.may_hold(members).all()
    assert large_filter.may_hold(non_members).mean() < 0.01


def test_handles_empty_tables(spark):
    no_items = create_small_df(spark, [], ITEMS_SCHEMA)
    one_item = create_small_df(spark, [(1, "a")], ITEMS_SCHEMA)
    assert (
        decontaminate(documents(spark, [(1, "a b")]), no_items).first().kept_text
        == "a b"
    )
    assert decontaminate(documents(spark, []), one_item).collect() == []
    assert (
        decontaminate(documents(spark, []), one_item, automaton_bytes=1).collect() == []
    )


def test_benchmark_overlap_matches_sql_without_shuffle(spark, larger_sample_dir):
    result = queries.benchmark_overlap(spark, larger_sample_dir)
    assert "Exchange" not in get_physical_plan(result)
    assert_same_rows(result, run_corpus_sql(sql.BENCHMARK_OVERLAP, larger_sample_dir))


def test_benchmark_overlap_matches_brute_force(spark, larger_sample_dir):
    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()))

    item_ids_by_ngram, expected = defaultdict(set), []
    for item_id, text in read_sample_rows(
        larger_sample_dir, "benchmark", "item_id", "text"
    ):
        words = tokenize(text)
        for pos in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[pos : pos + 10]].add(str(item_id))
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in read_sample_rows(
        larger_sample_dir, "documents", "doc_id", "text"
    ):
        words, covered, item_ids = tokenize(text), set(), set()
        for pos, size in (
            (pos, size) for size in ngram_sizes for pos in range(len(words) - size + 1)
        ):
            if matched_ids := item_ids_by_ngram.get(words[pos : pos + size]):
                covered = covered | set(range(pos, pos + size))
                item_ids = item_ids | matched_ids
        digest = sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (doc_id, len(words), len(covered), len(item_ids), digest, bool(covered))
        )
    assert sorted(
        queries.benchmark_overlap(spark, larger_sample_dir).collect()
    ) == sorted(expected)
