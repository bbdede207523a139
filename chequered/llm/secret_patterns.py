"""Regex detection of candidate secrets. Offsets are in code points, with the end exclusive."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FINDINGS_SCHEMA = (
    "kind string, before string, value string, after string, is_secret boolean"
)

_BEFORE, _AFTER = 32, 12


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int

    def in_context(self, text: str) -> tuple[str, str, str]:
        before = text[max(self.start - _BEFORE, 0) : self.start]
        return before, text[self.start : self.end], text[self.end : self.end + _AFTER]


@dataclass(frozen=True)
class Pattern:
    """A leftmost, non-overlapping matcher. Matches rejected by `accepts` still consume input."""

    expression: str
    accepts: Callable[[re.Match], object] = bool
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        matches = re.finditer(self.expression, text, re.ASCII)
        return (match.span(self.group) for match in matches if self.accepts(match))


# Matches of these rules are always reported.
RULE_PATTERNS = {
    "assign": Pattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": Pattern(r"AKIA[A-Z0-9]{14,}"),
    "hex": Pattern(r"[0-9a-f]{16,}"),
}

# Higher-recall patterns, filtered by the neural network: values assigned to credential-like names,
# passwords in URLs, and long tokens that are not plain words or numbers.
CANDIDATE_PATTERNS = {
    "value": Pattern(
        r"""(?i)(?:pass|pwd|secret|token|key|auth|credential)[\w.-]{0,24}["']? *[:=] *["']?"""
        r"""([^\s"',;]{8,})""",
        group=1,
    ),
    "login": Pattern(r"://[^\s/:@]+:([^\s/@]{3,})@", group=1),
    "opaque": Pattern(
        r"[A-Za-z0-9][A-Za-z0-9+/_.-]{18,}[A-Za-z0-9]=*",
        lambda match: re.search(r"[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]", match[0]),
    ),
}


def find_candidates(texts: pa.Array) -> dict[int, tuple[str, list[Candidate]]]:
    """Map each matching row index to its text and candidates, sorted by start then pattern order."""
    candidates_by_row: dict[int, tuple[str, list[Candidate]]] = {}
    for kind, pattern in (RULE_PATTERNS | CANDIDATE_PATTERNS).items():
        # Prefilter with Arrow: it is much faster than `re`, but only reports which texts match.
        has_match = pc.match_substring_regex(texts, pattern.expression).fill_null(False)
        for row_index in np.flatnonzero(has_match).tolist():
            text, candidates = candidates_by_row.setdefault(
                row_index, (texts[row_index].as_py(), [])
            )
            candidates += [Candidate(kind, *span) for span in pattern.spans(text)]
    for _, candidates in candidates_by_row.values():
        candidates.sort(key=lambda candidate: candidate.start)
    return candidates_by_row


def make_finding(text: str, candidate: Candidate, is_secret: bool) -> dict:
    """Build a labelled `FINDINGS_SCHEMA` row from a candidate."""
    context_fields = zip(
        ("before", "value", "after"), candidate.in_context(text), strict=True
    )
    return {"kind": candidate.kind, **dict(context_fields), "is_secret": is_secret}
