"""Parse ARC files, the web archive format that preceded WARC.

Each record is a header line followed by a body of the declared length. The first record, whose URL
starts with ``filedesc:``, specifies the version, which determines the fields of all later headers:

    1: URL IP-address Archive-date Content-type Archive-length
    2: URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

from tierline.llm.storage import read_up_to

_MAX_LINE_BYTES = 1 << 22

# Old crawlers left spaces in URLs and content types, so those two groups match whatever the other fields do not.
_HEADER_PREFIX_PATTERN = r"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:]+|-) (?P<date>[0-9]{8,17}) (?P<content_type>\S.*?) "
_V2_FIELDS_PATTERN = (
    r"(?P<result_code>[0-9]+|-) (?P<checksum>\S+) (?P<location>\S+) (?:[0-9]+|-) \S+ "
)
_HEADER_SUFFIX_PATTERN = r"(?P<length>[0-9]{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX_PATTERN + _HEADER_SUFFIX_PATTERN),
    2: re.compile(_HEADER_PREFIX_PATTERN + _V2_FIELDS_PATTERN + _HEADER_SUFFIX_PATTERN),
}


@dataclass(frozen=True)
class ArcRecord:
    """A parsed ARC record. ``fields`` omits header fields set to ``-``, and ``offset`` is in uncompressed bytes."""

    offset: int
    fields: dict[str, str]
    body: bytes

    @property
    def url(self) -> str | None:
        return self.fields.get("url")

    @property
    def describes_file(self) -> bool:
        return (self.url or "").startswith("filedesc:")

    @property
    def is_truncated(self) -> bool:
        return len(self.body) < int(self.fields["length"])

    @property
    def captured_at(self) -> datetime | None:
        """The UTC capture time with missing digits zero-padded, or None if the date is invalid."""
        digits = self.fields["date"].ljust(14, "0")
        try:
            return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}")
        except ValueError:
            return None


class ArcReader:
    """Iterate over the records of an uncompressed stream, which may contain concatenated ARC files.

    If an expected header is malformed, lines are skipped until the next valid header and counted
    in ``skipped_bytes``. A record truncated by the end of the stream is still returned.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.skipped_bytes = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        offset, version = 0, None
        while line := self._stream.readline(_MAX_LINE_BYTES):
            if fields := _parse_header_fields(
                line, None if line.startswith(b"filedesc:") else version
            ):
                record = ArcRecord(
                    offset, fields, read_up_to(self._stream, int(fields["length"]))
                )
                if record.describes_file:
                    version = {b"1 ": 1, b"2 ": 2}.get(record.body[:2])
                offset += len(record.body)
                yield record
            elif line.strip():
                self.skipped_bytes += len(line)
            offset += len(line)


def _parse_header_fields(line: bytes, version: int | None) -> dict[str, str]:
    """Parse a header line, trying both versions if ``version`` is unknown. Return an empty dict if it does not match."""
    text = line.decode(errors="backslashreplace")
    for candidate in (version,) if version else (2, 1):
        if match := _HEADER_PATTERNS[candidate].fullmatch(text):
            return {
                name: value for name, value in match.groupdict().items() if value != "-"
            }
    return {}
