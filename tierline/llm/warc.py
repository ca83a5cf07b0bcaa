"""Read and write WARC 1.1 records."""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tierline.llm.storage import list_files, open_unzipped, read_files, read_up_to

RECORDS_SCHEMA = """
    file string, record_id string, record_type string, target_uri string, date string, content_type string,
    refers_to string, payload_digest string, headers map<string, string>, http_head string, payload binary,
    is_intact boolean
"""

HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")

# Maps columns of ``RECORDS_SCHEMA`` to the header fields they are copied from.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}


def compute_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head, including the terminating blank line, and its raw payload."""
    head_end = (
        separator.end() if (separator := _BLANK_LINE.search(message)) else len(message)
    )
    return message[:head_end], message[head_end:]


def build_gzip_record(
    headers: Mapping[str, str | None], block: bytes, compression_level: int = 1
) -> bytes:
    """Serialise a record as a standalone gzip member, adding its length and digest. ``None`` headers are omitted."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": str(len(block)),
    }
    lines = [
        f"{name}: {_CONTROL_CHARACTER.sub(lambda match: quote(match[0]), value)}\r\n"
        for name, value in fields.items()
        if value is not None
    ]
    return gzip.compress(
        f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + b"\r\n\r\n",
        compression_level,
        mtime=0,
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in an uncompressed stream. Header names are lower-cased."""
    for line in stream:
        if not line.startswith(b"WARC/"):
            continue
        headers, name = {}, ""
        while field := stream.readline().decode(errors="replace").rstrip():
            if field[0] in " \t" and name:
                headers[name] += f" {field.lstrip()}"
            else:
                name, _, value = field.partition(":")
                headers[name := name.lower()] = value.lstrip()
        length = headers.get("content-length", "")
        yield headers, read_up_to(stream, int(length) if length.isdecimal() else 0)


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``input_dir`` as one row per record. Tasks stream each file.

    An HTTP block is split into ``http_head`` and ``payload``; any other block goes entirely into ``payload``.
    ``is_intact`` is true if the block matches its declared length and, if one is given in hex, its SHA-256 digest.
    """
    return read_files(
        list_files(spark, input_dir, "*.{warc,warc.gz}"),
        _read_warc_rows,
        RECORDS_SCHEMA,
    )


def _read_warc_rows(file: str) -> Iterator[dict]:
    with open_unzipped(file) as stream:
        for headers, block in parse_records(stream):
            is_http = headers.get("content-type", "").startswith("application/http")
            head, payload = split_http(block) if is_http else (b"", block)
            declared_digest = headers.get("warc-block-digest", "").lower()
            digest_ok = not re.fullmatch(
                "sha256:[0-9a-f]{64}", declared_digest
            ) or declared_digest == compute_digest(block)
            yield {
                column: headers.get(name) for column, name in _HEADER_COLUMNS.items()
            } | {
                "file": file,
                "headers": headers,
                "http_head": head.decode("latin-1"),
                "payload": payload,
                "is_intact": digest_ok
                and headers.get("content-length") == str(len(block)),
            }
