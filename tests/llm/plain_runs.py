"""Brute-force reference implementation of periodic run detection, used by the tests."""

from hashlib import sha256

import numpy as np


def reference_runs(words, min_words=12):
    """Return each run's (start, length, period) by checking every period at every position."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        matches = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        starts, ends = np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2).T
        lengths = ends - starts + period
        for i in np.flatnonzero(lengths >= max(min_words, 2 * period)):
            min_periods.setdefault((int(starts[i]), int(lengths[i])), period)
    runs = [(start, length, period) for (start, length), period in min_periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeated_words(words, runs):
    drop_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in drop_indices]


def reference_digest(doc_id, words):
    """Return a document's expected row in the runs report. `words` must be byte strings."""
    runs = reference_runs(words)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    return (
        doc_id,
        len(runs),
        *((*longest, 1000 * longest[1] // longest[2]) if runs else [None] * 4),
        sha256("".join("{},{},{}\n".format(*run) for run in runs).encode()).hexdigest(),
        sha256(b" ".join(remove_repeated_words(words, runs))).hexdigest(),
    )
