"""Remove passages that match benchmark items from training documents, using a suffix automaton."""

import math
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.llm import arrays
from chequered.llm.frames import (
    add_struct_fields,
    join_lookup,
    merge_spans,
    split_around_spans,
    spans_to_pylist,
    text_digest,
    make_text_udf,
    text_or_empty,
)
from chequered.llm.item_matcher import (
    MATCH_SCHEMA,
    WORD_BYTE_TABLE,
    ItemMatcher,
    MatchThresholds,
    Match,
)
from chequered.llm.item_shards import find_matches_by_text

_RESULT_SCHEMA = f"n_words long, {MATCH_SCHEMA}, kept_text string"


def decontaminate(
    docs_df: DataFrame,
    items_df: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    automaton_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove passages of `docs_df` (`text`) that match `items_df` (`item_id`, `text`).

    Matches must meet `thresholds`. A-Z is lowercased, and a word is a run of digits, letters and
    non-ASCII characters. If the items total at most `automaton_bytes`, one automaton is built in a
    task and broadcast, so no document text is shuffled. Otherwise the items are sharded across
    automata and each text is routed to its candidate shards (`item_shards`). Both paths give the
    same result. All rows and other columns are preserved, with these columns added or replaced:

    - `n_words`: the word count of the original text;
    - `item_ids`: the distinct ids of the matching items, as sorted strings;
    - `removed_spans`: the maximal runs of matched words, as end-exclusive word positions;
    - `kept_text`: the text with those spans removed, or null if the text is null.

    Null or empty documents and items have no words, and text is never truncated. Duplicate rows get
    identical results. Items sharing an id count as one, and a null id becomes the empty string.
    With no items nothing is removed, and with no documents the result is empty.
    """
    items_df = items_df.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        text_or_empty().alias("text"),
    ).distinct()
    total_bytes = (
        items_df.agg(F.sum(F.octet_length(F.concat("item_id", "text")))).first()[0] or 0
    )
    if total_bytes <= automaton_bytes:
        return add_struct_fields(
            docs_df,
            make_text_udf(_BroadcastMatcher(items_df, thresholds).cut, _RESULT_SCHEMA)(
                "text"
            ),
        )

    matches_df = find_matches_by_text(
        docs_df,
        items_df,
        thresholds,
        math.ceil(total_bytes / automaton_bytes),
        automaton_bytes,
    )
    docs_df = join_lookup(docs_df, matches_df, digest=text_digest())
    return add_struct_fields(
        docs_df,
        make_text_udf(_remove_precomputed_matches, _RESULT_SCHEMA)(
            "text", "item_ids", "removed_spans"
        ),
    )


class _BroadcastMatcher:
    """An automaton shared by all tasks. The driver only relays its pickle, once per executor."""

    def __init__(self, items_df: DataFrame, thresholds: MatchThresholds):
        def build_matcher(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matcher = ItemMatcher(pa.Table.from_batches(batches), thresholds)
            yield pa.record_batch({"matcher": [cloudpickle.dumps(matcher)]})

        # Add a blank item, which matches nothing, so the task runs even for an empty benchmark.
        items_df = items_df.union(items_df.sparkSession.sql("SELECT '', ''"))
        ((serialized,),) = (
            items_df.coalesce(1).mapInArrow(build_matcher, "matcher binary").collect()
        )
        self._shared = items_df.sparkSession.sparkContext.broadcast(serialized)

    @cached_property
    def _matcher(self) -> ItemMatcher:
        return cloudpickle.loads(self._shared.value)

    def cut(self, column: pa.Array) -> list[tuple]:
        return _remove_matches(column, *self._matcher.matches(column))


def _remove_precomputed_matches(
    column: pa.Array, item_ids: pa.Array, spans: pa.Array
) -> list[tuple]:
    rows = zip(item_ids.to_pylist(), spans_to_pylist(spans), strict=True)
    matches = [
        Match(sorted(set(ids or ())), merge_spans(row_spans)) for ids, row_spans in rows
    ]
    return _remove_matches(
        column, matches, arrays.find_words(arrays.pack_texts(column), WORD_BYTE_TABLE)
    )


def _remove_matches(
    column: pa.Array, matches: list[Match], words: arrays.WordSpans
) -> list[tuple]:
    starts, ends, word_offsets = words
    byte_offsets = arrays.pack_texts(column).bounds
    texts = column.cast(pa.large_binary()).to_pylist()
    results = []
    for row, (text, (item_ids, spans)) in enumerate(zip(texts, matches, strict=True)):
        first_byte, first_word = byte_offsets[row], word_offsets[row]
        byte_spans = [
            (
                starts[first_word + start] - first_byte,
                ends[first_word + end - 1] - first_byte,
            )
            for start, end in spans
        ]
        cleaned_text = (
            b"".join(split_around_spans(text, byte_spans)) if byte_spans else text
        )
        results.append(
            (word_offsets[row + 1] - first_word, item_ids, spans, cleaned_text)
        )
    return results
