import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chequered.errors import InputError
from chequered.llm import arrays, passages, queries, sql
from chequered.llm.fm_index import FMIndex
from chequered.llm.sampled_suffixes import entry_dtype
from chequered.llm.substring_dedup import remove_repeated_words
from chequered.llm.suffix_dedup import remove_indexed_bytes, remove_repeated_bytes
from chequered.llm.suffix_index import SuffixIndex
from chequered.llm.suffix_levels import SuffixLevels
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    documents,
    random_text,
    run_corpus_sql,
    read_sample_rows,
    with_passthrough_columns,
)


def brute_force_repeats(rows, window_size, of_words):
    """Return the retained words or bytes and the removal mask for each distinct row."""
    seen, results = {}, {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        tokens = tuple(data.split()) if of_words else data
        mask = [False] * len(tokens)
        for start in range(len(tokens) - window_size + 1):
            location = doc_id if of_words else (doc_id, start)
            if (
                seen.setdefault(tokens[start : start + window_size], location)
                != location
            ):
                mask[start : start + window_size] = [True] * window_size
        results[doc_id, text] = [
            t for t, drop in zip(tokens, mask, strict=True) if not drop
        ], mask
    return results


def mask_to_spans(mask):
    runs = [
        list(run)
        for removed, run in groupby(range(len(mask)), mask.__getitem__)
        if removed
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def build_edge_case_rows():
    """Build edge-case rows, using a small vocabulary so that windows repeat by chance."""
    rng = random.Random(1)
    words = ["a", "b", "é", "\0", "long" * 5]
    separators = [" ", " ", " ", "\n", " \t "]
    rows = [
        (
            3 * i - 40,
            "".join(rng.choice(words) + rng.choice(separators) for _ in range(i)),
        )
        for i in range(70)
    ]
    edge_cases = [
        (500, None),
        (501, ""),
        (502, " \n"),
        (503, "a" * 300),
        (504, "a b " * 80),
    ]
    duplicates = [
        rows[60],
        rows[60],
        (505, rows[61][1]),
        (None, rows[62][1] + " tail"),
        (None, None),
    ]
    return rng.sample(rows + edge_cases + duplicates, 80)


@pytest.mark.parametrize(
    ("size", "shard_bytes"), [(6, 1 << 20), (6, 400), (1, 1 << 20)]
)
def test_word_dedup_matches_brute_force_across_shard_sizes(spark, size, shard_bytes):
    rows = build_edge_case_rows()
    expected = brute_force_repeats(rows, size, of_words=True)
    result = remove_repeated_words(documents(spark, rows), size, shard_bytes).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        retained, mask = expected[row.doc_id, row.text]
        assert (row.n_words, row.removed_spans) == (len(mask), mask_to_spans(mask))
        assert row.kept_text.encode().split() == retained


@pytest.mark.parametrize(
    "sizes", [{"batches": 1}, {"batches": 3, "shard_bytes": 500, "batch_size": 16}]
)
def test_byte_dedup_matches_brute_force_across_shard_sizes(spark, sizes):
    rows = build_edge_case_rows()
    expected = brute_force_repeats(rows, 30, of_words=False)
    result = remove_repeated_bytes(documents(spark, rows), 30, **sizes).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        retained, mask = expected[row.doc_id, row.text]
        assert (row.n_bytes, row.removed_spans) == (len(mask), mask_to_spans(mask))
        assert row.kept_bytes == bytes(retained)


def test_removes_repeat_at_end_of_long_text_and_preserves_other_columns(spark):
    passage = random_text(1, 50)
    filler = random_text(2, 200_000)
    docs = documents(spark, [(1, passage), (2, f"{filler}\n{passage}")])
    passthrough_cols = ("place", "key", "edges", "anchors", "a.b")
    docs = with_passthrough_columns(docs, *passthrough_cols, "removed_spans")

    words_df = remove_repeated_words(docs)
    bytes_df = remove_repeated_bytes(docs)
    assert [row.kept_text for row in words_df.sort("doc_id").collect()] == [
        passage,
        f"{filler}\n",
    ]
    assert bytes_df.filter("doc_id = 2").first().kept_bytes == f"{filler}\n".encode()
    assert_passthrough_columns_preserved(words_df, *passthrough_cols)
    assert_passthrough_columns_preserved(bytes_df, *passthrough_cols)


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_texts_with_same_id_keep_one_copy_of_shared_passage(spark, remove):
    shared_passage = random_text(1, 60)
    result = remove(
        documents(spark, [(1, f"{shared_passage} A"), (1, f"{shared_passage} B")])
    )
    assert sorted(len(row.removed_spans) for row in result.collect()) == [0, 1]


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []


sequences_strategy = st.lists(
    st.lists(st.integers(1, 3), max_size=12), min_size=1, max_size=5
)


@given(sequences_strategy, st.lists(st.integers(1, 9), max_size=20), st.integers(0, 5))
@settings(deadline=None)
def test_matching_statistics_return_longest_matches_below_rank_limit(
    indexed, query, rank_limit
):
    symbols = np.array(
        [symbol for sequence in indexed for symbol in sequence], np.int32
    )
    index = FMIndex(
        symbols, arrays.sizes_to_offsets([*map(len, indexed)]), np.arange(len(indexed))
    )
    query = query + indexed[0] + indexed[-1]
    lengths = index.matching_statistics(
        np.array(query, np.int32), np.array([0, len(query)]), np.array([rank_limit])
    )
    text = b"\0".join(map(bytes, indexed[:rank_limit]))
    assert lengths.tolist() == [
        max(
            n
            for n in range(len(query) - pos + 1)
            if bytes(query[pos : pos + n]) in text
        )
        for pos in range(len(query))
    ]


def test_levels_merge_in_powers_of_two_and_stay_sorted():
    data = np.random.default_rng(0).choice(np.array([0, 32, 200], np.uint8), 330_011)
    text = data.tobytes()
    index = SuffixLevels(data, 12)
    seen = {}
    for batch in np.split(np.arange(330_000), 11):
        expected = [
            seen.setdefault(text[pos : pos + 12], pos) != pos for pos in batch.tolist()
        ]
        assert index.add(batch).tolist() == expected
    assert sorted(index.levels) == [1, 2, 8]
    for level in index.levels.values():
        windows = [text[pos : pos + 12] for pos in level]
        assert windows == sorted(set(windows))


def test_incremental_runs_match_brute_force_and_merge_levels(spark, tmp_path):
    rows = sorted(build_edge_case_rows(), key=lambda row: (row[0] is None, row[0] or 0))
    expected = brute_force_repeats(rows, 30, of_words=False)
    level_sizes = []
    rows = list(dict.fromkeys(rows))
    for batch in (rows[:25], rows[25:45], [], rows[45:66], rows[66:]):
        index = SuffixIndex(spark, str(tmp_path), 30, shard_bytes=100)
        result = remove_indexed_bytes(documents(spark, batch), index).collect()
        assert {(row.doc_id, row.text): row.removed_spans for row in result} == {
            row: mask_to_spans(expected[row][1]) for row in batch
        }
        level_sizes.append([level.batches for level in index.levels()])
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert len({path.name for path in tmp_path.glob("*/_notes/shards=*")}) > 1
    assert list(tmp_path.glob("version=1/suffixes/part=pages/*.parquet"))
    with pytest.raises(InputError, match="repeats of 100 bytes"):
        SuffixIndex(spark, str(tmp_path))


def test_stored_suffixes_are_sorted_and_failed_batch_adds_no_level(
    spark, tmp_path, monkeypatch
):
    first = random_text(1, 400)
    second = random_text(2, 400)
    index = SuffixIndex(spark, str(tmp_path))
    index.add(documents(spark, [(9, first)]))
    next_batch = documents(spark, [(1, f"{second}|{first[500:777]}|")])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(passages, "repeated_spans", None)
        index.add(next_batch)
    start = len(second) + 1
    assert remove_indexed_bytes(next_batch, index).first().removed_spans == [
        (start, start + 277)
    ]

    (level,) = index.levels()
    assert level.batches == 2 and not (tmp_path / "version=1" / "suffixes").exists()
    texts = dict(
        spark.read.parquet(f"{tmp_path}/*/texts").select("key", "text").collect()
    )
    pages = spark.read.parquet(f"{level.path}/suffixes").collect()
    dtype = entry_dtype(
        passages.WindowConfig(100, of_words=False, within_document=True)
    )
    page_entries = [np.frombuffer(page.entries, dtype).tolist() for page in pages]
    assert sum(map(len, page_entries)) > (len(first) + len(second)) / 77
    for entries in page_entries:
        suffixes = [texts[key][position:] for _, key, position, _ in entries]
        assert suffixes == sorted(suffixes)
        assert [suffix[:25] for suffix in suffixes] == [
            prefix for prefix, *_ in entries
        ]


def test_word_report_matches_brute_force_on_sample(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    result = queries.substring_dedup(spark, sample_dir)
    assert_same_rows(result, run_corpus_sql(sql.REPEATED_WORDS, sample_dir))
    assert sorted(result.collect()) == [
        (doc_id, len(mask), sum(mask), sha256(b" ".join(retained)).hexdigest())
        for (doc_id, _), (retained, mask) in brute_force_repeats(
            rows, 50, of_words=True
        ).items()
    ]


def test_byte_report_matches_brute_force_on_sample(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    result = queries.suffix_array_dedup(spark, sample_dir)
    assert_same_rows(result, run_corpus_sql(sql.REPEATED_BYTES, sample_dir))
    assert sorted(result.collect()) == [
        (
            doc_id,
            len(mask),
            sum(mask),
            len(mask_to_spans(mask)),
            sha256(bytes(retained)).hexdigest(),
        )
        for (doc_id, _), (retained, mask) in brute_force_repeats(
            rows, 100, of_words=False
        ).items()
    ]
