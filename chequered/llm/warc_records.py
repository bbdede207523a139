"""Serialize pages to WARC 1.1 records (ISO 28500) and parse them back."""

import re
import string
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chequered.operators.joins import attach
from chequered.sources.scratch import Stage

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured_at string, "
    "payload_digest string, refers_to_record string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_HEADER_FIELD_PATTERN = re.compile(r"([^:\r\n]+): ([^\r\n]*)")


def plan_records(
    pages: DataFrame, min_revisit_bytes: int, materialize: Stage
) -> DataFrame:
    """Compute the record fields for each page. `original` is null unless the record is a revisit.

    Deduplication groups by digest rather than payload, and joins back only the duplicate digests.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    records = records.withColumns(
        {"digest": F.sha2("payload", 256), "size": F.length("payload")}
    )
    records = records.withColumn("record_id", _record_id("page_id", "url", "digest"))

    first_record = F.min(
        F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "record_id", "url")
    )
    originals = materialize(
        records.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_record.alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    is_revisit = F.col("original.record_id") != F.col("record_id")
    return attach(records, originals, ["digest"]).withColumns(
        {
            "original": F.when(is_revisit, F.col("original")),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )


def serialize_record(page: dict, captured_at: datetime) -> bytes:
    """Serialize one row of `plan_records`. A revisit's block contains only the HTTP headers."""
    original = page["original"]
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    block = _HTTP_HEADER_TEMPLATE % page["size"] + _BLANK_LINE + page["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{original['record_id']}>"
        fields["WARC-Refers-To-Target-URI"] = _escape_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([_VERSION, header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> dict:
    """Parse a record into a `RECORD_SCHEMA` row. Raise `ValueError` if it is not a full record."""
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(_HEADER_FIELD_PATTERN.findall(header.decode(errors="replace")))
    length = int(fields.get("Content-Length", 0))
    if not header.startswith(_VERSION) or body[length:] != _BLANK_LINE:
        raise ValueError(f"not a whole WARC record: {record[:40]!r}")
    original_id = fields.get("WARC-Refers-To")
    url = fields["WARC-Target-URI"]
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": None if url == _PLACEHOLDER_URL else url,
        "captured_at": fields["WARC-Date"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to_record": original_id and original_id.strip("<>"),
        "payload": (
            None
            if original_id
            else body[body.index(_BLANK_LINE) + len(_BLANK_LINE) : length]
        ),
    }


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces, control and non-ASCII characters to prevent header injection."""
    return quote(url, safe=string.punctuation) if url else _PLACEHOLDER_URL


def _record_id(*columns: str) -> Column:
    """Build a name-based UUID, so that record IDs are stable across task retries and reruns."""
    digest = F.md5(F.to_json(F.struct(*columns)))
    groups = [
        F.substring(digest, *span)
        for span in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    ]
    return F.format_string("urn:uuid:%s-%s-3%s-8%s-%s", *groups)
