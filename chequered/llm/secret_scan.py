"""Detect credentials in documents with fixed rules, plus a character CNN for those they miss."""

import math
from collections.abc import Collection
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.llm import char_cnn
from chequered.llm.frames import (
    add_struct_fields,
    merge_spans,
    split_around_spans,
    make_text_udf,
)
from chequered.llm.secret_negatives import is_decimal_fraction
from chequered.llm.secret_patterns import (
    RULE_PATTERNS,
    CANDIDATE_PATTERNS,
    Candidate,
    find_candidates,
)

_SECRETS_TYPE = "array<struct<kind: string, start: int, end: int, probability: double>>"
_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector with CNN weights, Platt scaling parameters and a threshold per kind.

    Without `weights`, only the fixed rules apply.
    """

    weights: char_cnn.Weights | None = None
    calibration: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str, float] = field(default_factory=dict)

    def scan(
        self,
        docs: DataFrame,
        mask: str = "[SECRET]",
        always_mask: Collection[str] = tuple(RULE_PATTERNS),
    ) -> DataFrame:
        """Detect and redact secrets in the `text` column of `docs`.

        Returns every input row and column, with these columns added or replaced:

        - `secrets`: structs of `kind`, `start`, `end` and `probability`, sorted by start. Includes
          every rule match, and each candidate that meets its threshold and is not contained in a
          masked match. Ties are ordered by kind: assign, access, hex, value, login, opaque.
        - `redacted_text`: the text with `mask` replacing secrets that meet their threshold or whose
          kind is in `always_mask`. The fractional part of a decimal number is masked only through
          `always_mask`, since the model may mistake its digits for a card number.

        Texts are never truncated. Null or empty text has no secrets and is returned unchanged.
        Duplicate rows get identical results, and empty input produces empty output.
        """
        result_schema = f"secrets {_SECRETS_TYPE}, redacted_text string"
        scan_udf = make_text_udf(
            lambda texts: self._scan(texts, mask, always_mask), result_schema
        )
        return add_struct_fields(docs, scan_udf("text"))

    def probabilities(self, examples: list[char_cnn.Example]) -> np.ndarray:
        """Return the calibrated probability that each (before, value, after) is a secret."""
        slope, intercept = self.calibration
        return char_cnn.sigmoid(
            slope * char_cnn.logits(self.weights, examples) + intercept
        )

    def _scan(
        self, texts: pa.Array, mask: str, always_mask: Collection[str]
    ) -> list[tuple]:
        results = [([], text) for text in texts.cast(pa.large_binary()).to_pylist()]
        for row, (text, candidates) in find_candidates(texts).items():
            secrets, masked_spans, masked_end = [], [], 0
            for kind, start, end, prob in self._judged(text, candidates):
                is_likely = (
                    kind in RULE_PATTERNS
                    if prob is None
                    else prob >= self.thresholds[kind]
                )
                if kind in RULE_PATTERNS or (is_likely and end > masked_end):
                    secrets.append((kind, start, end, prob))
                    before, value, _ = Candidate(kind, start, end).in_context(text)
                    if kind in always_mask or (
                        is_likely and not is_decimal_fraction(before, value)
                    ):
                        masked_spans.append((start, end))
                        masked_end = max(masked_end, end)
            results[row] = secrets, mask.join(
                split_around_spans(text, merge_spans(masked_spans))
            )
        return results

    def _judged(self, text: str, candidates: list[Candidate]) -> list[tuple]:
        """Return each candidate's kind, start, end and probability (None without a model)."""
        if self.weights is None:
            return [(*candidate, None) for candidate in candidates]
        probs = self.probabilities(
            [candidate.in_context(text) for candidate in candidates]
        )
        return [
            (*candidate, prob)
            for candidate, prob in zip(candidates, probs.tolist(), strict=True)
        ]


def fit_secret_scanner(
    findings: DataFrame,
    recall: float = 0.98,
    max_findings: int = 20_000,
    steps: int = 500,
) -> SecretScanner:
    """Train on up to `max_findings` rows of `kind`, `before`, `value`, `after` and `is_secret`.

    A quarter of the rows is held out to calibrate the model and to lower each kind's threshold from
    0.5 until it reaches the target `recall`. Null strings are treated as empty, and unlabelled and
    duplicate rows are dropped. Unless both splits contain both labels, training is skipped and a
    rules-only scanner is returned.
    """
    text_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("before", "value", "after")
    ]
    labelled = findings.select(*text_cols, "kind", F.col("is_secret").cast("int"))
    labelled = labelled.dropna(subset="is_secret").distinct()
    rows = labelled.orderBy(F.xxhash64(*labelled.columns)).limit(max_findings).collect()
    held_out = rows[::_CALIBRATION_STRIDE]
    del rows[::_CALIBRATION_STRIDE]
    if any({row.is_secret for row in split} != {0, 1} for split in (rows, held_out)):
        return SecretScanner()

    weights = char_cnn.train(
        [row[:3] for row in rows], np.array([row[-1] for row in rows]), steps
    )
    logits = char_cnn.logits(weights, [row[:3] for row in held_out])
    labels, kinds = (
        np.array([row[name] for row in held_out]) for name in ("is_secret", "kind")
    )
    slope, intercept = _fit_platt_scaling(logits, labels)
    probs = char_cnn.sigmoid(slope * logits + intercept)
    thresholds = {
        kind: recall_threshold(probs[(labels == 1) & (kinds == kind)], recall)
        for kind in RULE_PATTERNS | CANDIDATE_PATTERNS
    }
    return SecretScanner(weights, (slope, intercept), thresholds)


def recall_threshold(positive_probs: np.ndarray, recall: float) -> float:
    """Return the highest threshold, capped at 0.5, that achieves `recall` on known secrets."""
    min_true_positives = math.ceil(recall * len(positive_probs))
    return float(np.sort(positive_probs)[::-1][:min_true_positives].min(initial=0.5))


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on the logits, with labels smoothed as in Platt (1999)."""
    n_pos = labels.sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2))
    inputs = np.column_stack([logits, np.ones(len(logits))])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = char_cnn.sigmoid(inputs @ coefs)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        coefs -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
    return tuple(coefs.tolist())
