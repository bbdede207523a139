"""Word-level substring deduplication across documents, using one FM-index per shard."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chequered.llm import arrays
from chequered.llm.fm_index import FMIndex
from chequered.llm.frames import (
    add_struct_fields,
    split_around_spans,
    spans_to_pylist,
    make_text_udf,
    text_or_empty,
)
from chequered.llm.passages import WindowConfig, add_repeated_spans


def remove_repeated_words(
    docs: DataFrame, min_words: int = 50, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Remove spans of at least `min_words` words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected
    on the original input, and repeats within a single document are kept. `shard_bytes` controls the
    index size and does not affect the result. Returns every row of `docs` (`doc_id`, `text`), with
    these columns added or replaced:

    - `n_words`: the word count of the original text;
    - `removed_spans`: the maximal removed spans, as end-exclusive word offsets;
    - `kept_text`: the text without those spans, with all other whitespace preserved.

    Null text is treated as empty, and texts are never truncated. Duplicate rows count as one
    document and get identical results; different texts with the same id are ordered by hash. Null
    ids sort last. Empty input produces empty output.
    """
    window_config = WindowConfig(min_words, of_words=True, within_document=False)
    docs_with_spans = add_repeated_spans(
        docs, window_config, partial(_search_shard, min_words), shard_bytes
    )
    remove_udf = make_text_udf(_remove_word_spans, "n_words long, kept_text string")
    return add_struct_fields(
        docs_with_spans, remove_udf(text_or_empty(), "removed_spans")
    )


def _search_shard(min_words: int, passages: pa.Array, ranks: np.ndarray) -> np.ndarray:
    """Flag each passage window that occurs in an earlier document, using the shard's FM-index."""
    words = pc.split_pattern(passages, " ")
    symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
    bounds = words.offsets.to_numpy().astype(np.int64)
    lengths = FMIndex(symbols, bounds, ranks).matching_statistics(
        symbols, bounds, ranks, min_words
    )
    return (
        lengths[arrays.concat_ranges(bounds[:-1], np.diff(bounds) - min_words + 1)]
        >= min_words
    )


def _remove_word_spans(column: pa.Array, removed: pa.Array) -> list[tuple[int, bytes]]:
    texts = arrays.pack_texts(column)
    starts, ends, bounds = arrays.find_words(texts)
    results = []
    for row, spans in enumerate(spans_to_pylist(removed)):
        text_start, first_word = texts.bounds[row], bounds[row]
        byte_spans = [
            (starts[first_word + a] - text_start, ends[first_word + b - 1] - text_start)
            for a, b in spans
        ]
        text = texts.data[text_start : texts.bounds[row + 1]].tobytes()
        results.append(
            (
                bounds[row + 1] - first_word,
                b"".join(split_around_spans(text, byte_spans)),
            )
        )
    return results
