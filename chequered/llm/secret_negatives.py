"""Hard negative mining: benign URLs, paths, identifiers and decimal fractions from a corpus.

These cause scanner false positives, and synthetic data cannot cover them all. A candidate is
labelled benign only on clear evidence: it is the fractional part of a number or consists of words,
and no credential keyword appears nearby. All other candidates remain unlabelled.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.llm import arrays
from chequered.llm.frames import bounded_sample
from chequered.llm.secret_patterns import FINDINGS_SCHEMA, find_candidates, make_finding
from chequered.sources.scratch import stage

_CREDENTIAL_KEYWORD_PATTERN = re.compile(
    r"pass|pwd|secret|token|key|auth|credential|bearer", re.IGNORECASE
)
_SUBWORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
_WORD_PATTERN = re.compile(
    r"(?=.{3})[^aeiouy\d]{0,4}(?:[aeiouy]{1,3}+[^aeiouy\d]{0,4}+)++", re.IGNORECASE
)
_MIN_WORDS, _MIN_WORD_SHARE = 3, 0.75


def mine_negatives(
    docs: DataFrame, n_mined_docs: int = 50_000, max_findings: int = 4000
) -> DataFrame:
    """Mine up to `max_findings` negatives from about `n_mined_docs` docs, sampling both by hash."""
    sample_fraction = n_mined_docs / max(docs.count(), 1)
    texts = docs.filter(
        F.xxhash64("doc_id") / 2.0**64 + 0.5 <= sample_fraction
    ).select("text")
    findings = stage(texts.mapInArrow(_mine_batches, FINDINGS_SCHEMA).distinct())
    return bounded_sample(findings, findings.columns, max_findings)


def is_decimal_fraction(before: str, value: str) -> bool:
    """Check that `value` is the digits after a decimal point, with no credential keyword before."""
    return (
        value.isdigit()
        and bool(re.search(r"\d\.\Z", before))
        and not _CREDENTIAL_KEYWORD_PATTERN.search(before)
    )


def is_clearly_benign(before: str, value: str) -> bool:
    if value.isdigit():
        return is_decimal_fraction(before, value)
    if _CREDENTIAL_KEYWORD_PATTERN.search(before + value):
        return False
    subwords = _SUBWORD_PATTERN.findall(value)
    words = list(filter(_WORD_PATTERN.fullmatch, subwords))
    word_chars, total_chars = (sum(map(len, tokens)) for tokens in (words, subwords))
    return len(words) >= _MIN_WORDS and word_chars >= _MIN_WORD_SHARE * total_chars


def _mine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch["text"][rows]
        for batch in batches
        for rows in arrays.iter_text_chunks(batch["text"])
    ):
        findings = (
            make_finding(text, candidate, is_secret=False)
            for text, candidates in find_candidates(texts).values()
            for candidate in candidates
            if candidate.kind in ("opaque", "hex")
        )
        if negatives := [
            row for row in findings if is_clearly_benign(row["before"], row["value"])
        ]:
            yield pa.RecordBatch.from_pylist(negatives)
