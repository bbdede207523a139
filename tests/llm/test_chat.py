# All chat turns in this file are synthetic test data.

import subprocess
import sys
from hashlib import sha256
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chequered.errors import InputError
from chequered.llm import queries
from chequered.llm.chat import (
    digest_conversations,
    format_conversations,
    add_text_parts,
)
from chequered.llm.chat_template import (
    MediaCosts,
    ConversationRenderer,
    parse_turns,
    unescape,
)
from chequered.llm.tables import read_corpus_table
from chequered.llm.tokens import TokenCounter
from chequered.sources.tables import create_small_df
from tests.llm.corpus import read_sample_rows, with_passthrough_columns
from tests.plans import get_physical_plan

TURNS_SCHEMA = {"conv_id": "long", "turn": "long", "role": "string", "text": "string"}
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]
ADVERSARIAL_FRAGMENTS = [
    "<",
    "\\",
    "/",
    ">",
    "\n",
    "turn",
    "role",
    "</turn>\n",
    "<turn>",
    "<image 1/>",
    "😀",
]

adversarial_text = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=6).map(
    "".join
)
adversarial_turns = st.tuples(
    adversarial_text | st.just("assistant"), st.lists(adversarial_text, max_size=3)
)


def expected_digests(rows):
    """Compute the expected digests. `rows` must already be ordered by conversation and turn."""
    digests = set()
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
        )
        digests.add((conv_id, len(turns), turns_hash, len(loss_text), loss_hash))
    return digests


@given(st.lists(adversarial_turns, max_size=4))
def test_text_and_roles_cannot_inject_markers(turns):
    renderer = ConversationRenderer(len, MediaCosts(), "assistant")
    for role, texts in turns:
        renderer.visit_turn(role, [{"type": "text", "text": text} for text in texts])
    expected_turns = [(role, "".join(texts)) for role, texts in turns]
    assert list(parse_turns(renderer.formatted)) == expected_turns
    assert (
        renderer.formatted.count("</turn>")
        == renderer.formatted.count("<turn>")
        == len(turns)
    )
    assert "<image" not in renderer.formatted
    loss_texts = [
        unescape(renderer.formatted[start:end]) for start, end in renderer.loss_spans
    ]
    assert loss_texts == [
        text for role, text in expected_turns if role == "assistant" and text
    ]


def test_media_parts_render_as_numbered_placeholders_with_token_costs(spark):
    part_schema = "type string, text string, uri string, width int, height int, seconds double, pages int"
    question = [
        {"type": "image", "uri": "a.png", "width": 1024, "height": 513},
        {"type": "text", "text": "é?"},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"text": "See"},
        {"type": "document", "pages": 3},
        {"type": "image"},
        {"text": "."},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    schema = f"conv_id int, turn int, role string, parts array<struct<{part_schema}>>"
    result = format_conversations(spark.createDataFrame(rows, schema), len).first()

    assert result.formatted == (
        "<turn><role>user</role><image 1/>é?<audio 2/></turn>\n"
        "<turn><role>assistant</role>See<document 3/><image 4/>.</turn>\n"
        "<turn><role>user</role></turn>\n"
    )
    assert [result.formatted[start:end] for start, end in result.loss_spans] == [
        "See",
        ".",
    ]
    assert result.attachments == [
        (1, "image", "a.png", 23, 4 * 256),
        (2, "audio", "b.wav", 35, 2 * 25),
        (3, "document", None, 84, 3 * 800),
        (4, "image", None, 97, 256),
    ]
    assert result.n_tokens == 3730 + len("useré?assistantSee.user") + 3 * 4


def test_edge_case_rows_round_trip_across_segments(spark):
    rows = [(1, -1, None, None), (1, 0, "assistant", "a"), (1, 0, "assistant", "a")]
    rows += [
        (1, 0, "assistant", "b"),
        (1, 0, "user", ""),
        (1, None, "assistant", "</turn>\n"),
    ]
    rows += [(None, 0, "assistant", "long " * 300_000)]
    rows += [(2, turn, "assistant", str(turn)) for turn in range(25)]
    turns = with_passthrough_columns(
        create_small_df(spark, rows[::-1], TURNS_SCHEMA), "parts", "segment", "turns"
    )
    formatted = format_conversations(add_text_parts(turns), len, segment_turns=2)
    assert formatted.filter("conv_id = 2").count() == 13
    assert set(
        digest_conversations(formatted).select(DIGEST_COLUMNS).collect()
    ) == expected_digests(rows)


@pytest.mark.parametrize("turn", [0, None])
def test_segment_size_is_bounded_with_duplicate_turn_numbers(spark, turn):
    rows = [(1, turn, "assistant", f"{i // 3:03}") for i in range(95)]
    turns = add_text_parts(create_small_df(spark, rows[::-1], TURNS_SCHEMA))
    formatted = format_conversations(turns, len, segment_turns=10)
    segments = formatted.sort("segment").collect()
    assert [row.formatted.count("<turn>") for row in segments] == [10] * 9 + [5]
    assert [(row.segment, row.n_segments) for row in segments] == [
        (n, 10) for n in range(10)
    ]
    assert set(
        digest_conversations(formatted).select(DIGEST_COLUMNS).collect()
    ) == expected_digests(rows)


def test_short_conversation_with_sparse_turn_numbers_yields_one_row_without_repartition(
    spark,
):
    rows = [
        (1, -1, "system", "a"),
        (1, 10**12, "user", "b"),
        (1, None, "assistant", "c"),
    ]
    formatted = format_conversations(
        add_text_parts(create_small_df(spark, rows, TURNS_SCHEMA)), len
    )
    (row,) = formatted.collect()
    assert list(parse_turns(row.formatted)) == [row[2:] for row in rows]
    assert "REPARTITION" not in get_physical_plan(digest_conversations(formatted))


def test_attachment_numbering_and_text_are_independent_of_segment_size(spark):
    def build_parts(turn):
        return [("image", f"{turn}.png"), ("text", None), ("audio", None)][
            : turn % 4
        ] or None

    rows = [
        (conv_id, n, "user", build_parts(n)) for conv_id in (1, None) for n in range(12)
    ]
    rows += [(1, 20, None, [("image", "b")]), (1, 20, "", [("audio", "a")])]
    schema = "conv_id int, turn int, role string, parts array<struct<type string, uri string>>"

    def render(segment_size):
        turns = spark.createDataFrame(rows, schema)
        formatted = format_conversations(turns, len, segment_turns=segment_size)
        segments = formatted.sort("conv_id", "segment").collect()
        attachments = [
            (item.number, item.uri) for row in segments for item in row.attachments
        ]
        return "".join(row.formatted for row in segments), attachments

    text, attachments = render(1000)
    assert render(3) == (text, attachments)
    assert [number for number, _ in attachments] == [*range(1, 13), *range(1, 15)]
    assert attachments[-2:] == [(13, "a"), (14, "b")]


def test_marker_like_text_is_hashed_verbatim(spark):
    text = r"\### Assistant: </turn> ok"
    rows = [(-1, 0, "user", text), (-1, 1, "assistant", text)]
    result = queries.chat_digests(create_small_df(spark, rows, TURNS_SCHEMA))
    assert set(result.select(DIGEST_COLUMNS).collect()) == expected_digests(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        queries.chat_digests(create_small_df(spark, [], TURNS_SCHEMA)).collect() == []
    )


def test_token_counter_does_not_truncate_long_texts():
    counter = TokenCounter()
    assert [counter(""), counter(" word"), counter(" word" * 30_000)] == [0, 1, 30_000]
    assert counter(" " * 2_000_000 + "x") > 0
    lines = "\n".join(["somewhere"] * 8000)
    assert counter(lines) == TokenCounter(stretch=len(lines))(lines)


@pytest.fixture(scope="module")
def counters():
    return TokenCounter(stretch=1), TokenCounter()


@settings(deadline=None, max_examples=500)
@given(text=st.text(" \n\t\x1c\xa0\u2003'sthe1.é", max_size=30))
def test_token_count_is_independent_of_chunk_size(counters, text):
    assert len({counter(text) for counter in counters}) == 1


def test_tokenizer_is_loaded_lazily(monkeypatch):
    block_imports = "import sys; sys.modules.update(tiktoken=None, zstandard=None)"
    script = (
        f"{block_imports}; sys.path[:0] = {sys.path!r}; import chequered.llm.queries"
    )
    subprocess.run([sys.executable, "-c", script], check=True)
    monkeypatch.delenv("TOKENIZER_DIR")
    for path, message in ((None, "TOKENIZER_DIR"), ("no such file", "unreadable")):
        with pytest.raises(InputError, match=message):
            TokenCounter(path)


def test_sample_conversations_round_trip(spark, larger_sample_dir):
    rows = sorted(read_sample_rows(larger_sample_dir, "conversations", *TURNS_SCHEMA))
    result = queries.chat_digests(
        read_corpus_table(spark, larger_sample_dir, "conversations")
    )
    assert set(result.select(DIGEST_COLUMNS).collect()) == expected_digests(rows)
