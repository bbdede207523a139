import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chequered.errors import InputError
from chequered.llm import arrays, queries
from chequered.llm.grammar_runs import find_runs
from chequered.llm.periodic_runs import collapse_runs
from chequered.llm.re_pair import build_re_pair_grammar
from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    documents,
    random_text,
    read_sample_rows,
    with_passthrough_columns,
)
from tests.llm.plain_runs import remove_repeated_words, reference_digest, reference_runs
from tests.plans import get_physical_plan

symbols_strategy = st.lists(st.integers(0, 2), min_size=1, max_size=6)
repeats = st.recursive(
    symbols_strategy,
    lambda children: st.builds(
        lambda parts, n_repeats: (sum(parts, []) * n_repeats)[:150],
        st.lists(children, min_size=1, max_size=3),
        st.integers(1, 4),
    ),
)


def build_grammar(*sequences):
    words = np.array(sum(sequences, []), np.int64)
    return words, build_re_pair_grammar(
        words, arrays.sizes_to_offsets([len(sequence) for sequence in sequences])
    )


def fibonacci_text(n_words):
    previous, current = ["a"], ["a", "b"]
    while len(current) < n_words:
        previous, current = current, current + previous
    return " ".join(current[:n_words])


@settings(max_examples=300, deadline=None)
@given(st.lists(repeats, min_size=1, max_size=4), st.sampled_from([2, 5, 12]))
def test_find_runs_matches_reference(sequences, min_words):
    offsets = arrays.sizes_to_offsets([len(sequence) for sequence in sequences])
    starts, ends, periods = find_runs(np.array(sum(sequences, [])), offsets, min_words)
    assert list(zip(starts, ends - starts, periods, strict=True)) == [
        (offset + start, length, period)
        for offset, sequence in zip(offsets, sequences, strict=False)
        for start, length, period in reference_runs(sequence, min_words)
    ]


@settings(deadline=None)
@given(st.lists(repeats, min_size=1, max_size=3))
def test_all_occurrences_of_rule_expand_to_same_words(sequences):
    words, grammar = build_grammar(*sequences)
    assert len(grammar.uses) == len(words) - len(sequences)
    for rule, pos in zip(grammar.uses, grammar.used_at, strict=True):
        expansion = words[grammar.starts[rule] : grammar.ends[rule]]
        assert np.array_equal(words[pos : pos + len(expansion)], expansion)


def test_replaces_all_occurrences_of_most_frequent_pair_first():
    words, grammar = build_grammar([3, 1, 2, 4, 1, 2, 3, 1, 2, 5, 1, 2])
    assert words[grammar.starts[0] : grammar.ends[0]].tolist() == [1, 2]
    assert grammar.used_at[grammar.uses == 0].tolist() == [1, 4, 7, 10]


def test_periodic_and_duplicate_sequences_compress_to_few_rules():
    periodic_sequence = list(range(7)) * 5000
    assert len(build_grammar(periodic_sequence)[1].starts) < 40
    assert len(build_grammar(*[periodic_sequence] * 5)[1].starts) < 40


def test_collapse_runs_preserves_original_whitespace(spark):
    text = " so\tla  di da\nla di da la di da la di da la end\n"
    row = collapse_runs(documents(spark, [(1, text)])).first()
    assert [tuple(run) for run in row.runs] == [(1, 13, 3)]
    assert (row.n_words, row.kept_text) == (15, " so\tla  di da end\n")


def test_edge_case_rows_match_reference(spark):
    thue_morse = " ".join(str(n.bit_count() % 2) for n in range(4200))
    texts = [None, "", " \n", "a " * 11, "a " * 12, "a " * 12, "A a " * 6, "é é x " * 7]
    texts += [
        "a " * 12 + "b " * 12,
        ("x " * 13 + "y ") * 3,
        fibonacci_text(700),
        thue_morse,
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[6])]
    actual = collapse_runs(documents(spark, rows)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        words = (row.text or "").encode().split()
        expected_runs = reference_runs(words)
        assert (row.n_words, [tuple(run) for run in row.runs]) == (
            len(words),
            expected_runs,
        )
        assert (row.kept_text or "").encode().split() == remove_repeated_words(
            words, expected_runs
        )
        assert expected_runs or row.kept_text == row.text


def test_long_text_is_not_truncated(spark):
    unit = random_text(1, 100_000)
    row = collapse_runs(
        documents(spark, [(1, f"go {unit} {unit} {unit} " + "z " * 12)])
    ).first()
    assert [tuple(run) for run in row.runs] == [(1, 300_000, 100_000), (300_001, 12, 1)]
    assert row.kept_text == f"go {unit} z "


def test_preserves_passthrough_columns_without_shuffle(spark):
    docs = with_passthrough_columns(
        documents(spark, [(1, "a " * 20)]), "start", "period", "runs"
    )
    result = collapse_runs(docs)
    assert_passthrough_columns_preserved(result, "start", "period")
    assert len(result.first().runs) == 1
    assert "Exchange" not in get_physical_plan(result)
    assert queries.run_digests(docs).first().period == 1
    assert collapse_runs(documents(spark, [])).count() == 0
    with pytest.raises(InputError):
        collapse_runs(docs, min_words=1)


def test_run_digests_match_reference(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    rows += [(-1, None), (-2, "a " * 12 + "b c " * 6), (-3, fibonacci_text(100))]
    actual = queries.run_digests(documents(spark, rows)).collect()
    expected = [
        reference_digest(doc_id, (text or "").encode().split()) for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)
