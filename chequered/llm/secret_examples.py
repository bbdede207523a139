"""Seed training data for the secret scanner, for teams with no reviewed findings yet.

Random credentials and hard negatives are injected into snippets of corpus text, and the resulting
pattern matches are labelled. All credentials are synthetic. Benign findings mined from the corpus
are added as further negatives.
"""

import math
import random
import string
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.llm.frames import bounded_sample
from chequered.llm.secret_negatives import mine_negatives
from chequered.llm.secret_patterns import FINDINGS_SCHEMA, find_candidates, make_finding

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits

# Prefixes of well-known token formats, and names and phrases that typically accompany credentials.
_TOKEN_PREFIXES = [
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
    "eyJ",
]
_SECRET_NAMES = [
    *["password", "passwd", "pwd", "db_pass", "passphrase", "secret", "client_secret"],
    *[
        "SECRET_KEY",
        "token",
        "auth_token",
        "api_key",
        "apiKey",
        "access_key",
        "credentials",
    ],
]
_SECRET_TEMPLATES = [
    "{}",
    "{}",
    "{}",
    '"{}"',
    "Authorization: Bearer {}",
    "use the key {}",
]
_ASSIGNMENT_TEMPLATES = ["{}={}", '{} = "{}"', "{}: {}", '"{}": "{}"', "export {}='{}'"]

# Templates and names for hard negatives: benign strings that resemble credentials.
_DIGEST_TEMPLATES = [
    "commit {}",
    "sha256: {}",
    "md5 {}",
    "checksum={}",
    "revision {}",
    'etag "{}"',
]
_ID_TEMPLATES = ["{}", "id={}", "request {}", '"uuid": "{}"']
_NUMBER_TEMPLATES = [
    "0.{}",
    "3.{}",
    "x = 12.{}",
    "[-1.{}e-08,",
    "timestamp {}",
    "size: {}",
]
_CODE_TEMPLATES = [
    "{}",
    "{}",
    "{}(",
    '"{}"',
    "x = {}(y)",
    "import {}",
    "`{}`",
    "return {};",
    "<{}>",
]
_NON_SECRET_NAMES = ["keyword", "author", "sort_key", "passage", "tokenizer", "key"]
_PLACEHOLDERS = [
    *["your_{}_here", "<{}_value>", "xxxxxxxxxxxxxxxx", "********"],
    *["${{{}}}", "os.environ[{}]", "settings.{}", "get_{}()"],
]

# Words common in URLs and identifiers, regardless of the corpus language.
_TECHNICAL_WORDS = (
    "api app array base blob buffer build class client com config context core data default docs "
    "error event file format frame get group handler html http index input io issues java json lib "
    "list main manager master model module name net object org page parser path python query read "
    "release request result schema self server service set source sql src static stream string "
    "table test text type user utf util value version wiki www xml"
).split()


def build_seed_findings(
    docs: DataFrame,
    max_sample_docs: int = 500,
    n_examples: int = 8000,
    n_mined_docs: int = 50_000,
) -> DataFrame:
    """Build findings from about `n_examples` synthetic lines based on up to `max_sample_docs` docs.

    Up to half as many negatives are mined from the real text of about `n_mined_docs` documents. The
    output is deterministic for given `docs` (`doc_id`, `text`), and empty if `docs` is empty.
    """
    texts = bounded_sample(
        docs.select("doc_id", "text"), ["doc_id", "text"], max_sample_docs
    )
    texts = texts.select(F.xxhash64("*").alias("seed"), "text")
    examples_per_doc = math.ceil(n_examples / min(max_sample_docs, docs.count() or 1))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            if findings := _generate_findings(
                random.Random(row["seed"]), row["text"] or "", examples_per_doc
            ):
                yield pa.RecordBatch.from_pylist(findings)

    return texts.mapInArrow(generate_batches, FINDINGS_SCHEMA).union(
        mine_negatives(docs, n_mined_docs, n_examples // 2)
    )


def _generate_findings(draw: random.Random, text: str, n_examples: int) -> list[dict]:
    tokens = text.split() or ["text"]
    doc_words = [word.lower() for word in tokens if word.isascii() and word.isalpha()]
    lines, injected_spans = [], []
    for _ in range(n_examples):
        is_secret = draw.random() < 0.5
        words = draw.choice([doc_words, _TECHNICAL_WORDS]) or _TECHNICAL_WORDS
        phrase, value = (
            _generate_credential if is_secret else _generate_hard_negative
        )(draw, words)
        position = draw.randrange(len(tokens))
        # Add numeric noise so the model does not mistake nearby digits for the start of a decimal.
        noise = [_random_string(draw, string.digits, 1, 18)] * (draw.random() < 0.2)
        before = " ".join(
            tokens[max(position - draw.randrange(12), 0) : position] + noise
        ) + draw.choice("  \n")
        lines.append(
            before
            + phrase
            + draw.choice("  \n")
            + " ".join(tokens[position : position + 4])
        )
        start = len(before) + phrase.rindex(value)
        injected_spans.append((start, start + len(value), is_secret))

    findings = []
    for row_index, (line, candidates) in find_candidates(pa.array(lines)).items():
        start, end, is_secret = injected_spans[row_index]
        overlapping = [
            span for span in candidates if span.start < end and start < span.end
        ]
        findings += [
            make_finding(line, candidate, is_secret) for candidate in overlapping
        ]
    return findings


def _generate_credential(draw: random.Random, words: list[str]) -> tuple[str, str]:
    """Return a phrase and the synthetic secret it contains."""
    token = draw.choice(
        [
            draw.choice(_TOKEN_PREFIXES) + _random_string(draw, _BASE62, 20, 48),
            draw.choice(_TOKEN_PREFIXES)
            + _random_string(draw, _BASE62 + "-_.", 30, 90),
            _random_string(draw, _BASE62[:26], 2, 6)
            + draw.choice("_-")
            + _random_string(draw, _HEX, 32, 64),
            draw.choice(["AKIA", "ASIA"]) + _random_string(draw, _BASE62[26:], 16, 16),
            _random_string(draw, _BASE62 + "+/", 24, 64) + "=" * draw.randrange(3),
        ]
    )
    password = draw.choice(
        [
            _random_string(draw, _HEX, 16, 64),
            _random_string(draw, _BASE62 + "!#$%&*", 8, 24),
            draw.choice(words).title()
            + _random_string(draw, _BASE62[26:] + "!#", 4, 8),
        ]
    )
    name = draw.choice(_SECRET_NAMES)
    assignment = draw.choice(_ASSIGNMENT_TEMPLATES)
    card_number = _random_string(draw, string.digits, 16, 16)
    return draw.choice(
        [
            *[(draw.choice(_SECRET_TEMPLATES + _CODE_TEMPLATES).format(token), token)]
            * 2,
            *[(assignment.format(name, value), value) for value in (token, password)],
            (_generate_credential_url(draw, words, password), password),
            (
                f"https://{draw.choice(words)}.example/{draw.choice(words)}/{token}",
                token,
            ),
            (card_number, card_number),
        ]
    )


def _generate_hard_negative(draw: random.Random, words: list[str]) -> tuple[str, str]:
    """Return a phrase and the benign, credential-like string it contains."""
    parts = draw.choices(words, k=draw.randint(4, 7))
    parts.insert(
        draw.randint(1, len(parts)),
        draw.choice(["v", "x", ""]) + str(draw.randrange(99)),
    )
    identifier = draw.choice(
        [
            "".join(map(str.title, parts)),
            draw.choice("/_-.").join(parts),
            draw.choice("/_-.").join(map(str.title, parts)),
            "_".join(parts).upper(),
            *["".join(_format_name_part(draw, part) for part in parts).strip("/_-.")]
            * 4,
        ]
    )
    url = (
        f"{draw.choice(words)}.{draw.choice(['com', 'org', 'net', 'io'])}/{identifier}"
    )
    number = _random_string(draw, string.digits, 16, 24)
    name = draw.choice(_SECRET_NAMES)
    assignment = draw.choice(_ASSIGNMENT_TEMPLATES)
    placeholder = draw.choice(_PLACEHOLDERS).format(draw.choice([name, name.upper()]))
    digest = _random_string(draw, _HEX, 32, 64)
    uuid_str = str(uuid.UUID(int=draw.getrandbits(128)))
    plain_value = "".join(parts[:3])
    return draw.choice(
        [
            *[(draw.choice(_CODE_TEMPLATES).format(identifier), identifier)] * 3,
            *[(draw.choice(["https://", "http://", "<https://www."]) + url, url)] * 2,
            (draw.choice(_NUMBER_TEMPLATES).format(number), number),
            (assignment.format(name, placeholder), placeholder),
            (
                assignment.format(draw.choice(_NON_SECRET_NAMES), plain_value),
                plain_value,
            ),
            (_generate_credential_url(draw, words, placeholder), placeholder),
            (draw.choice(_DIGEST_TEMPLATES).format(digest), digest),
            (draw.choice(_ID_TEMPLATES).format(uuid_str), uuid_str),
        ]
    )


def _format_name_part(draw: random.Random, part: str) -> str:
    """Format an identifier or path segment in camel case or with a leading separator."""
    return draw.choice(
        [part.title(), draw.choice("//.._-") + draw.choice([part, part.title()])]
    )


def _generate_credential_url(
    draw: random.Random, words: list[str], password: str
) -> str:
    scheme = draw.choice(["https", "postgres", "redis", "ftp"])
    return f"{scheme}://{draw.choice(words)}:{password}@{draw.choice(words)}.example"


def _random_string(
    draw: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(draw.choices(alphabet, k=draw.randint(min_length, max_length)))
