"""Detect and collapse consecutively repeated text, such as a generator's repetition loops.

This takes a single pass with no shuffle. Each task compresses a few hundred kilobytes of text at a
time into one Re-Pair grammar and derives the periodic runs from its rules.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chequered.errors import InputError
from chequered.llm import arrays
from chequered.llm.frames import add_struct_fields, make_text_udf
from chequered.llm.grammar_runs import PeriodicRuns, find_runs

_RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"
_RESULT_SCHEMA = f"n_words long, runs {_RUNS_TYPE}, kept_text string"


def collapse_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Add or replace `n_words`, `runs` and `kept_text`, computed from each row's full `text`.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a maximal
    periodic span of at least `min_words` words and at least twice its smallest `period`. `runs`
    lists all runs, including nested and overlapping ones, ordered by `start` and then `period`.
    `kept_text` omits every word of a run after its first period, with the preceding whitespace.

    Null text stays null and, like empty text, has no words. A text of n words uses O(n log n)
    memory in the worst case. Rows are independent, so duplicate rows get identical results. Other
    columns pass through, including nulls, and an empty table gives an empty result.
    """
    if min_words < 2:
        raise InputError("a run has at least two words")
    return add_struct_fields(
        docs, make_text_udf(partial(_collapse_batch, min_words), _RESULT_SCHEMA)("text")
    )


def _collapse_batch(min_words: int, column: pa.Array) -> pa.Array:
    texts = arrays.pack_texts(column)
    words = arrays.find_words(texts)
    runs = _find_word_runs(
        arrays.dictionary_encode_words(texts.data, words)[0], words.bounds, min_words
    )

    run_offsets = np.searchsorted(runs.starts, words.bounds)
    starts = runs.starts - words.bounds[arrays.offsets_to_row_indices(run_offsets)]
    run_structs = pa.StructArray.from_arrays(
        [starts, runs.ends - runs.starts, runs.periods], ["start", "length", "period"]
    )
    collapsed_texts = _remove_spans(
        texts, words.ends[runs.starts + runs.periods - 1], words.ends[runs.ends - 1]
    )
    fields = {
        "n_words": np.diff(words.bounds),
        "runs": pa.ListArray.from_arrays(run_offsets.astype(np.int32), run_structs),
        "kept_text": pc.if_else(
            column.is_valid(), collapsed_texts.cast(pa.string()), None
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), fields)


def _find_word_runs(
    word_ids: np.ndarray, offsets: np.ndarray, min_words: int
) -> PeriodicRuns:
    """Find periodic runs, skipping words that occur once in their text and so cannot be in one."""
    _, inverse, counts = np.unique(
        arrays.offsets_to_row_indices(offsets) << 32 | word_ids,
        return_inverse=True,
        return_counts=True,
    )
    rows, starts, ends = arrays.find_true_runs(counts[inverse] > 1, offsets)
    meets_min_length = ends - starts >= min_words
    sizes = (ends - starts)[meets_min_length]
    positions = arrays.concat_ranges((offsets[rows] + starts)[meets_min_length], sizes)
    runs = find_runs(word_ids[positions], arrays.sizes_to_offsets(sizes), min_words)
    return PeriodicRuns(
        positions[runs.starts], positions[runs.ends - 1] + 1, runs.periods
    )


def _remove_spans(
    texts: arrays.PackedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove the given byte spans from the texts. Spans may overlap."""
    order = np.argsort(starts)
    max_ends = np.maximum.accumulate(ends[order])
    starts = np.maximum(starts[order], np.append(0, max_ends)[:-1])
    removed_indices = arrays.concat_ranges(starts, max_ends - starts)
    offsets = texts.bounds - np.searchsorted(removed_indices, texts.bounds)
    return arrays.unpack_texts(
        arrays.PackedTexts(np.delete(texts.data, removed_indices), offsets)
    )
