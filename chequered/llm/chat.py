"""Format conversations with text, image, audio and document parts for training."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from chequered.llm.chat_template import (
    ATTACHMENT_TYPES,
    MediaCosts,
    ConversationRenderer,
    parse_turns,
    unescape,
)
from chequered.llm.frames import SPANS_TYPE, add_struct_fields
from chequered.operators.joins import attach, anti_join
from chequered.operators.ranking import add_global_row_number
from chequered.sources.scratch import stage

_ATTACHMENTS_TYPE = (
    "array<struct<number: int, type: string, uri: string, offset: int, tokens: long>>"
)
_RENDERED_SCHEMA = f"formatted string, loss_spans {SPANS_TYPE}, attachments {_ATTACHMENTS_TYPE}, n_tokens long"
_DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_attachments long, n_tokens long"
)
_OUTPUT_BATCH_ROWS = 10_000


def add_text_parts(turns_df: DataFrame) -> DataFrame:
    """Add or replace `parts` for text-only turns, wrapping `text` as a single part."""
    return turns_df.withColumn(
        "parts", F.array(F.struct(F.lit("text").alias("type"), "text"))
    )


def format_conversations(
    turns_df: DataFrame,
    count_tokens: Callable[[str], int],
    costs: MediaCosts = MediaCosts(),
    loss_role: str = "assistant",
    segment_turns: int = 1000,
) -> DataFrame:
    """Render `turns_df` (`conv_id`, `turn`, `role`, `parts`) using `chat_template`.

    A part is a struct with a `type`, and any of `text`, `uri`, `width`, `height`, `seconds` and
    `pages`. An `image`, `audio` or `document` becomes a numbered placeholder; any other part is
    rendered as text. Conversations are split into segments of up to `segment_turns` turns,
    regardless of turn numbering, to distribute very long ones across tasks. The result has one row
    per segment, with `conv_id` and:

    - `segment`: the zero-based index, along with the conversation's `n_segments`;
    - `formatted`: the rendered text;
    - `loss_spans`: end-exclusive code point ranges of the text from `loss_role`;
    - `attachments`: each placeholder's `number` within the whole conversation, `type`, `uri`,
      `offset` and expanded `tokens`;
    - `n_tokens`: the total of attachment tokens, text tokens and one token per template tag.

    Turns are ordered by `turn` (nulls last), then by role and parts. Duplicate rows are kept. A
    null role, text or parts list is treated as empty, and text is never truncated. Rows with a null
    `conv_id` form one conversation. Other columns are ignored; empty input gives an empty result.
    """
    arrow_type = to_arrow_type(StructType.fromDDL(_RENDERED_SCHEMA))

    def render_segment(turns: pa.ListScalar, prior_attachments: pa.Scalar) -> tuple:
        renderer = ConversationRenderer(
            count_tokens, costs, loss_role, prior_attachments.as_py()
        )
        for turn in turns.as_py():
            renderer.visit_turn(turn["role"], turn["parts"])
        return (
            renderer.formatted,
            renderer.loss_spans,
            renderer.attachments,
            renderer.n_tokens,
        )

    def render_batch(segments: pa.Array, prior_attachments: pa.Array) -> pa.Array:
        return pa.array(map(render_segment, segments, prior_attachments), arrow_type)

    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "parts"))
    )
    turns_df = turns_df.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "parts"
    )
    segments_df = (
        _assign_segments(turns_df, segment_turns)
        .groupBy("conv_id", "segment", "n_segments", "earlier")
        .agg(sorted_turns.alias("turns"))
    )
    rendered = F.arrow_udf(render_batch, _RENDERED_SCHEMA)("turns", "earlier")
    return add_struct_fields(segments_df, rendered).drop("turns", "earlier")


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and checksums of `format_conversations` output for round-trip validation.

    For each `conv_id`: `n_turns`; `turns_sha256` over role, newline, content, newline of each turn;
    `loss_chars` and `loss_sha256` of the unescaped text under the loss mask; `formatted_chars`,
    `n_attachments` and `n_tokens`. Only multi-segment conversations are shuffled, and their
    segments are streamed in order rather than collected in memory.
    """
    schema = StructType(
        [formatted_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (row for batch in batches for row in batch.to_pylist())
        rows = (
            _digest(*conversation)
            for conversation in groupby(segments, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(rows, _OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    unsplit_df = formatted_df.where("n_segments = 1")
    split_df = formatted_df.where("n_segments > 1")
    split_df = split_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return unsplit_df.mapInArrow(digest_partition, schema).union(
        split_df.mapInArrow(digest_partition, schema)
    )


def _assign_segments(turns_df: DataFrame, segment_size: int) -> DataFrame:
    """Add `segment`, `n_segments` and `earlier` (the attachment count of preceding segments).

    Turns in long conversations are numbered with a distributed sort.
    """
    defaults = {
        "segment": F.expr("0L"),
        "n_segments": F.expr("1L"),
        "earlier": F.expr("0L"),
    }
    counts_df = turns_df.groupBy("conv_id").agg(
        F.ceil(F.count("*") / segment_size).alias("n_segments")
    )
    long_convs_df = stage(counts_df.where("n_segments > 1"))
    if long_convs_df.isEmpty():
        return turns_df.withColumns(defaults)

    sort_keys = ["conv_id", F.asc_nulls_last("turn"), "role", "parts"]
    numbered_df, _ = add_global_row_number(
        attach(turns_df, long_convs_df, ["conv_id"], "inner"), sort_keys, "number"
    )
    starts_df = numbered_df.groupBy("conv_id").agg(F.min("number").alias("first"))
    segment = F.floor((F.col("number") - F.col("first")) / segment_size).alias(
        "segment"
    )
    split_df = attach(numbered_df, starts_df, ["conv_id"]).select(
        *turns_df.columns, segment, "n_segments"
    )
    split_df = attach(
        split_df, _count_prior_attachments(split_df), ["conv_id", "segment"]
    )
    return (
        anti_join(turns_df, long_convs_df, ["conv_id"])
        .withColumns(defaults)
        .unionByName(split_df)
    )


def _count_prior_attachments(turns_df: DataFrame) -> DataFrame:
    attachments = F.filter("parts", lambda part: part["type"].isin(*ATTACHMENT_TYPES))
    attachment_count = F.sum(F.coalesce(F.array_size(attachments), F.lit(0))).alias(
        "own"
    )
    running_total = F.sum("own").over(Window.partitionBy("conv_id").orderBy("segment"))
    segments_df = turns_df.groupBy("conv_id", "segment").agg(attachment_count)
    return segments_df.select(
        "conv_id", "segment", (running_total - F.col("own")).alias("earlier")
    )


def _digest(conv_id: object, segments: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    totals = Counter(n_turns=0, loss_chars=0)
    for segment in segments:
        formatted = segment["formatted"]
        for role, content in parse_turns(formatted):
            turns_hash.update(f"{role}\n{content}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            totals["loss_chars"] += len(text)
        totals["formatted_chars"] += len(formatted)
        totals["n_attachments"] += len(segment["attachments"])
        totals["n_tokens"] += segment["n_tokens"]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **digests, **totals}
