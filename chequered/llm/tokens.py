"""Count tokens with a byte-level BPE vocabulary in tiktoken's file format."""

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

from chequered.errors import InputError

# Pre-tokenization pattern applied before BPE merges. Trailing whitespace has its own branch, which
# produces the same match without backtracking.
_PRETOKENIZE_REGEX = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

# The pre-tokenizer always splits before the last whitespace character of a run. Unlike Python, it
# does not treat U+001C to U+001F as whitespace.
_WHITESPACE_REGEX = r"[^\S\x1c-\x1f]"
_SAFE_SPLIT_PATTERN = re.compile(rf"{_WHITESPACE_REGEX}(?!{_WHITESPACE_REGEX}|\Z)")
_DEFAULT_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"


class TokenCounter:
    """Counts tokens with a vocabulary that is loaded on the driver and shipped to the executors.

    `path` defaults to the multilingual vocabulary in `TOKENIZER_DIR`. Long texts are encoded in
    chunks of about `stretch` characters, which does not affect the count.
    """

    def __init__(self, path: str | None = None, stretch: int = 20_000):
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise InputError(
                "give a vocabulary file, or set TOKENIZER_DIR to a folder with one"
            )
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCAB_FILE)
        try:
            self._vocabulary = Path(path).read_bytes()
        except OSError as error:
            raise InputError(f"{path} is missing or unreadable") from error
        self._stretch, self._encoding = stretch, None

    def __getstate__(self) -> dict:
        return {**vars(self), "_encoding": None}

    def __call__(self, text: str) -> int:
        if self._encoding is None:
            import tiktoken

            lines = map(bytes.split, self._vocabulary.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            self._encoding = tiktoken.Encoding(
                "counter",
                pat_str=_PRETOKENIZE_REGEX,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        return sum(
            len(self._encoding.encode_ordinary(chunk))
            for chunk in self._stretches(text)
        )

    def _stretches(self, text: str) -> Iterator[str]:
        start = 0
        while split := _SAFE_SPLIT_PATTERN.search(text, start + self._stretch):
            yield text[start : split.start()]
            start = split.start()
        yield text[start:]
