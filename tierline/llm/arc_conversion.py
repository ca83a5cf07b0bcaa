"""Convert a collection of ARC files to WARC, deduplicating payloads.

Files are read twice to avoid shuffling payloads. The first pass computes payload digests, which
Spark uses to find duplicate records. The second streams each ARC file into one WARC file and
needs only that file's list of duplicates.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tierline.llm.arc import ArcReader, ArcRecord
from tierline.llm.storage import (
    list_files,
    create_output_dir,
    open_unzipped,
    published,
    read_files,
)
from tierline.llm.warc import (
    HTTP_RESPONSE_CONTENT_TYPE,
    compute_digest,
    split_http,
    build_gzip_record,
)
from tierline.runtime import materialize
from tierline.sources.files import HadoopFileSystem, escape_glob

REPORT_SCHEMA = "source string, target string, records long, revisits long, truncated long, skipped_bytes long, damage string"

_RESPONSES_SCHEMA = "path string, offset long, record_id string, url string, date string, http_head string, digest string"

# The WARC 1.1 revisit profile for identical payloads.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# WARC requires a target URI and a date, so use placeholders for missing URLs and invalid dates.
_NO_URL = "about:blank"
_NO_DATE = datetime(1970, 1, 1)

# ARC version 2 header fields with no WARC equivalent.
_EXTENSION_HEADERS = {
    "result_code": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}


def convert_arc_files(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 100,
    precedence: Column | str = "date",
) -> DataFrame:
    """Convert the ``.arc`` and ``.arc.gz`` files under ``source`` to ``.warc.gz`` files in a new or empty ``target``.

    File description records become ``warcinfo`` records, HTTP and DNS responses become ``response``
    records, and all others become ``resource`` records. Record IDs are derived from the file path relative
    to ``source`` and the record's header and offset, so task retries and reruns write identical bytes.

    Untruncated HTTP responses with payloads of at least ``min_revisit_bytes`` are deduplicated by payload.
    The response with the lowest ``precedence`` is kept, and the others become ``revisit`` records that
    reference it. ``precedence`` is an expression over ``url``, ``date`` and ``http_head``. Nulls sort
    first, and ties are broken by file path and offset.

    Corruption affects only the damaged data. The returned report, also written to ``target/report``, has
    one row per file with the counts of records, truncated records and skipped bytes, and any
    decompression error. The report is empty if the directory contains no archives.
    """
    source, target = HadoopFileSystem(spark, source).address(source), create_output_dir(
        spark, target
    )
    files_df = list_files(spark, source, "*.{arc,arc.gz}")
    responses_df = materialize(
        read_files(
            files_df,
            lambda path: _read_dedup_candidates(source, path, min_revisit_bytes),
            _RESPONSES_SCHEMA,
        )
    )
    revisits_df = _find_revisits(responses_df, precedence)

    def convert_group(group_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        originals_by_offset = {row["offset"]: row for row in rows.to_pylist()}
        return _convert_file(source, group_key[0].as_py(), target, originals_by_offset)

    # These small rows represent whole files, so set the partition count explicitly instead of relying on AQE.
    tasks_df = files_df.unionByName(revisits_df, allowMissingColumns=True).repartition(
        max(len(files_df.inputFiles()), 1), "path"
    )
    tasks_df.groupBy("path").applyInArrow(convert_group, REPORT_SCHEMA).write.parquet(
        f"{target}/report"
    )
    return spark.read.parquet(f"{escape_glob(target)}/report")


def _find_revisits(responses_df: DataFrame, precedence: Column | str) -> DataFrame:
    """Return each duplicate's ``path`` and ``offset`` with the ``record_id``, ``url`` and ``date`` of its original."""
    ranked_df = responses_df.withColumn(
        "precedence", col(precedence) if isinstance(precedence, str) else precedence
    )
    original = F.min(
        struct("precedence", "path", "offset", "record_id", "url", "date")
    ).alias("original")
    duplicate_digests_df = (
        ranked_df.groupBy("digest")
        .agg(original, count("*").alias("copies"))
        .filter("copies > 1")
    )
    # Materialize first so that AQE can split skewed digest partitions in the join.
    duplicates_df = responses_df.join(
        materialize(duplicate_digests_df), "digest"
    ).filter("record_id != original.record_id")
    return duplicates_df.select(
        "path", "offset", "original.record_id", "original.url", "original.date"
    )


@dataclass(frozen=True)
class _ConvertedRecord:
    """An ARC record converted to WARC headers, with its block split into an optional HTTP ``head`` and a ``payload``."""

    headers: dict[str, str | None]
    head: bytes
    payload: bytes

    @classmethod
    def of(cls, record: ArcRecord, file_name: str) -> _ConvertedRecord:
        fields = record.fields
        record_key = f"{file_name}#{record.offset} {record.url} {fields['date']}"
        headers = {
            "WARC-Type": "resource",
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
            "WARC-Date": f"{(record.captured_at or _NO_DATE).isoformat()}Z",
            "ARC-Archive-Date": None if record.captured_at else fields["date"],
            "WARC-Truncated": "unspecified" if record.is_truncated else None,
        }
        if record.describes_file:
            headers |= {
                "WARC-Type": "warcinfo",
                "WARC-Filename": _build_target_name(file_name),
                "Content-Type": "text/plain",
            }
            return cls(headers, b"", record.body)

        url = record.url or _NO_URL
        media_type = fields.get("content_type", "")
        ip_address = fields.get("ip", "")
        head, payload = (
            split_http(record.body)
            if record.body.startswith(b"HTTP/")
            else (b"", record.body)
        )
        headers |= {
            "WARC-Type": "response" if head or url.startswith("dns:") else "resource",
            "WARC-Target-URI": url.replace(" ", "%20"),
            "WARC-IP-Address": ip_address if ip_address.strip("0.") else None,
            "WARC-Payload-Digest": compute_digest(payload),
            "Content-Type": (
                HTTP_RESPONSE_CONTENT_TYPE
                if head
                else media_type if "/" in media_type else "application/octet-stream"
            ),
        }
        return cls(
            headers
            | {name: fields.get(field) for field, name in _EXTENSION_HEADERS.items()},
            head,
            payload,
        )

    def as_revisit(self, original: dict) -> _ConvertedRecord:
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
        return _ConvertedRecord(self.headers | revisit_headers, self.head, b"")


def _read_dedup_candidates(source: str, path: str, min_bytes: int) -> Iterator[dict]:
    """Yield metadata for each record in the file that is eligible for deduplication."""
    with open_unzipped(path) as stream:
        for record in ArcReader(stream):
            converted = _ConvertedRecord.of(record, _get_relative_path(source, path))
            if (
                converted.head
                and len(converted.payload) >= min_bytes
                and not record.is_truncated
            ):
                yield {
                    "path": path,
                    "offset": record.offset,
                    "record_id": converted.headers["WARC-Record-ID"],
                    "url": converted.headers["WARC-Target-URI"],
                    "date": converted.headers["WARC-Date"],
                    "http_head": converted.head.decode("latin-1"),
                    "digest": converted.headers["WARC-Payload-Digest"],
                }


def _convert_file(
    source: str, path: str, output_dir: str, originals_by_offset: dict[int, dict]
) -> pa.Table:
    relative_path = _get_relative_path(source, path)
    target = f"{output_dir}/{_build_target_name(relative_path)}"
    warcinfo_id = None
    counts = dict.fromkeys(("records", "revisits", "truncated"), 0)
    with open_unzipped(path) as stream, published(target) as output:
        reader = ArcReader(stream)
        for record in reader:
            converted = _ConvertedRecord.of(record, relative_path)
            if record.offset in originals_by_offset:
                converted = converted.as_revisit(originals_by_offset[record.offset])
                counts["revisits"] += 1
            warcinfo_header = {
                "WARC-Warcinfo-ID": None if record.describes_file else warcinfo_id
            }
            output.write(
                build_gzip_record(
                    converted.headers | warcinfo_header,
                    converted.head + converted.payload,
                )
            )
            if record.describes_file:
                warcinfo_id = converted.headers["WARC-Record-ID"]
            counts["records"] += 1
            counts["truncated"] += record.is_truncated
        report = {
            "source": path,
            "target": target,
            **counts,
            "skipped_bytes": reader.skipped_bytes,
        }
        return pa.Table.from_pylist([report]).append_column(
            "damage", pa.array([stream.raw.damage], pa.string())
        )


def _get_relative_path(source: str, path: str) -> str:
    return path.removeprefix(source).lstrip("/") or posixpath.basename(path)


def _build_target_name(relative_path: str) -> str:
    """Build a flat file name. The hash prevents collisions between files that differ only in directory or compression."""
    stem = re.sub(r"\.arc(\.gz)?$", "", posixpath.basename(relative_path))
    return f"{stem}-{hashlib.sha256(relative_path.encode()).hexdigest()[:12]}.warc.gz"
