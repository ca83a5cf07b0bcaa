"""Tests for ARC to WARC conversion. The archives are synthetic, and some are deliberately corrupted."""

from __future__ import annotations

import gzip
import hashlib
import io
from datetime import datetime

import pytest
from pyspark.sql.functions import length

from tests.support import to_multiset
from tierline.llm.arc import ArcReader
from tierline.llm.arc_conversion import convert_arc_files
from tierline.llm.warc import parse_records, read_warc, build_gzip_record

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
HTML_PAYLOAD = (
    "<p>é</p>\r\n\r\nWARC/1.1\r\nhttp://example.org/fake 192.0.2.9 19990101000000 text/html 5\n".encode()
    * 3
)


def record(
    version: int,
    url: str,
    body: bytes,
    date: str = "19961104142103",
    media_type: str = "text/html",
) -> bytes:
    v2_fields = (
        "200 fac069150613fe55599cc7fa88aa089d - 209 old.arc " if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.1 {date} {media_type} {v2_fields}{len(body)}\n".encode()
        + body
        + b"\n"
    )


def make_filedesc_record(version: int) -> bytes:
    return record(
        version,
        "filedesc://old.arc",
        f"{version} 0 Example\nfields\n".encode(),
        media_type="text/plain",
    )


def test_parses_concatenated_arc_files_with_different_versions():
    edge_case_record = record(
        1,
        "http://example.org/a b",
        HTML_PAYLOAD,
        "199611041421",
        "text/html; charset=x",
    )
    stream = (
        make_filedesc_record(1)
        + edge_case_record
        + make_filedesc_record(2)
        + record(2, "http://example.org/", b"")
    )
    _, v1_record, _, v2_record = records = list(ArcReader(io.BytesIO(stream)))
    assert (v1_record.url, v1_record.fields["content_type"]) == (
        "http://example.org/a b",
        "text/html; charset=x",
    )
    assert (v1_record.captured_at, v1_record.body) == (
        datetime(1996, 11, 4, 14, 21),
        HTML_PAYLOAD,
    )
    assert (
        v2_record.fields["result_code"],
        v2_record.fields["content_type"],
        v2_record.body,
    ) == ("200", "text/html", b"")
    assert all(
        stream[arc_record.offset :].startswith(arc_record.url.encode())
        for arc_record in records
    )


def test_parsing_resumes_after_corrupt_data():
    truncated_bytes = (
        b"http://example.org/c 192.0.2.1 19961104142103 text/html 999999999999999\nend"
    )
    stream = (
        make_filedesc_record(1)
        + b"rubbish\n"
        + record(1, "dns:b", b"x", "19961399000000")
        + truncated_bytes
    )
    reader = ArcReader(io.BytesIO(stream))
    _, invalid_date_record, truncated_record = reader
    assert (invalid_date_record.captured_at, invalid_date_record.is_truncated) == (
        None,
        False,
    )
    assert (
        truncated_record.body,
        truncated_record.is_truncated,
        reader.skipped_bytes,
    ) == (b"end", True, 8)


def test_prevents_header_injection():
    record_bytes = gzip.decompress(
        build_gzip_record(
            {"WARC-Target-URI": "a\r\nWARC-Type: b", "Unset": None}, HTML_PAYLOAD
        )
    )
    ((headers, block),) = parse_records(io.BytesIO(record_bytes))
    assert (set(headers), block) == (
        {"warc-target-uri", "warc-block-digest", "content-length"},
        HTML_PAYLOAD,
    )


@pytest.fixture(scope="module")
def legacy(tmp_path_factory):
    arc_dir = tmp_path_factory.mktemp("legacy")
    v1_records = [
        make_filedesc_record(1),
        record(
            1, "http://example.org/later", HTTP_HEADERS + HTML_PAYLOAD, "20010101000000"
        ),
        record(1, "http://example.org/small", HTTP_HEADERS + b"x" * 99),
        record(
            1, "http://example.org/large", HTTP_HEADERS + bytes(range(256)) * 20_000
        ),
        record(1, "dns:example.org", b"192.0.2.1", media_type="text/dns"),
        record(1, "-", b"", "00000000000000", "no-type"),
    ]
    v2_records = [
        make_filedesc_record(2),
        *[record(2, "http://example.org/earlier", HTTP_HEADERS + HTML_PAYLOAD)] * 2,
        record(2, "http://example.org/small", HTTP_HEADERS + b"x" * 99),
    ]
    (arc_dir / "crawl.arc").write_bytes(b"".join(v1_records))
    (arc_dir / "more [1]").mkdir()
    (arc_dir / "more [1]" / "crawl.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    return str(arc_dir)


def test_conversion_preserves_and_deduplicates_payloads(spark, legacy, tmp_path):
    report_df = convert_arc_files(spark, legacy, str(tmp_path))
    assert to_multiset(report_df, "records", "revisits", "skipped_bytes", "damage") == {
        (6, 1, 0, None): 1,
        (4, 1, 0, None): 1,
    }
    records = read_warc(spark, str(tmp_path)).collect()
    assert len({row.record_id for row in records if row.is_intact}) == 10
    assert sorted(
        (row.record_type, row.target_uri, row.date) for row in records if row.target_uri
    ) == [
        ("resource", "about:blank", "1970-01-01T00:00:00Z"),
        ("response", "dns:example.org", "1996-11-04T14:21:03Z"),
        ("response", "http://example.org/earlier", "1996-11-04T14:21:03Z"),
        ("response", "http://example.org/large", "1996-11-04T14:21:03Z"),
        ("response", "http://example.org/small", "1996-11-04T14:21:03Z"),
        ("response", "http://example.org/small", "1996-11-04T14:21:03Z"),
        ("revisit", "http://example.org/earlier", "1996-11-04T14:21:03Z"),
        ("revisit", "http://example.org/later", "2001-01-01T00:00:00Z"),
    ]
    records_by_id = {row.record_id: row for row in records}
    for row in (row for row in records if row.record_type != "warcinfo"):
        payload = records_by_id[row.refers_to or row.record_id].payload
        assert row.payload_digest == f"sha256:{hashlib.sha256(payload).hexdigest()}"
        assert records_by_id[row.headers["warc-warcinfo-id"]].file == row.file
        if row.record_type == "revisit":
            assert (row.http_head, row.payload, payload) == (
                HTTP_HEADERS.decode(),
                b"",
                HTML_PAYLOAD,
            )


def test_conversion_is_deterministic_respects_precedence_and_never_overwrites(
    spark, legacy, tmp_path
):
    for name in ("one", "two"):
        convert_arc_files(spark, legacy, str(tmp_path / name), precedence=length("url"))
    first_output, second_output = (
        {path.name: path.read_bytes() for path in (tmp_path / name).glob("*.gz")}
        for name in ("one", "two")
    )
    assert first_output == second_output
    revisits_df = read_warc(spark, str(tmp_path / "one")).filter(
        "record_type = 'revisit'"
    )
    assert to_multiset(revisits_df, "headers['warc-refers-to-target-uri']") == {
        ("http://example.org/later",): 2
    }
    with pytest.raises(FileExistsError):
        convert_arc_files(spark, legacy, str(tmp_path / "one"))


def test_conversion_recovers_records_from_truncated_file(spark, tmp_path):
    members = [
        make_filedesc_record(1),
        record(1, "http://a/", HTTP_HEADERS + HTML_PAYLOAD),
        record(1, "http://b/", HTTP_HEADERS + bytes(range(256))),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "cut.arc.gz").write_bytes(
        b"".join(map(gzip.compress, members))[:-60]
    )
    report = convert_arc_files(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).first()
    assert (report.records, report.truncated) == (3, 1) and report.damage
    assert (
        read_warc(spark, str(tmp_path / "out"))
        .filter("target_uri = 'http://a/'")
        .first()
        .payload
        == HTML_PAYLOAD
    )


def test_handles_empty_input_directory(spark, tmp_path):
    assert convert_arc_files(spark, str(tmp_path), str(tmp_path / "out")).isEmpty()
    assert read_warc(spark, str(tmp_path / "out")).isEmpty()
