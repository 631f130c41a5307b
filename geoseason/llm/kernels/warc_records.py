"""Serialise, parse and validate individual WARC records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Mapping
from typing import NamedTuple

# Constants defined by the WARC standard.
VERSIONS = (b"WARC/1.0", b"WARC/1.1")
MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
BLANK_LINE = b"\r\n\r\n"
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class InvalidRecord(ValueError):
    """Raised when a frame does not contain exactly one valid record."""


class Record(NamedTuple):
    """A parsed record with lower-case header names. A non-HTTP payload is the entire block."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes
    payload_digest: str | None


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, setting Content-Length and omitting headers whose value is None."""
    header_items = {**headers, "Content-Length": len(block)}.items()
    lines = [
        f"{name}: {value}".encode() for name, value in header_items if value is not None
    ]
    return b"\r\n".join([VERSIONS[-1], *lines]) + BLANK_LINE + block + BLANK_LINE


def parse_record(content: bytes) -> Record:
    """Parse a record and validate its version, mandatory headers, length and digests."""
    head, _, body = content.partition(BLANK_LINE)
    version, _, fields = head.partition(b"\r\n")
    if version not in VERSIONS:
        raise InvalidRecord("the record does not begin with a known WARC version")
    headers = _parse_fields(fields, strict=True)
    if missing := [name for name in MANDATORY_HEADERS if not headers.get(name)]:
        raise InvalidRecord(f"the record has no {missing[0]} header")
    if not re.fullmatch("[0-9]{1,18}", length := headers["content-length"]):
        raise InvalidRecord("the content-length is not a number")
    if body[int(length) :] != BLANK_LINE:
        raise InvalidRecord(f"the block does not have its content-length of {length}")

    block = payload = body[: int(length)]
    _verify_digest(headers.get("warc-block-digest"), block, "block")
    http_headers = {}
    if headers.get("content-type", "").startswith("application/http"):
        http_head, payload, *_ = [*re.split(rb"\r?\n\r?\n", block, maxsplit=1), b""]
        http_headers = _parse_fields(http_head.partition(b"\n")[2], strict=False)
    digest_header = headers.get("warc-payload-digest")
    is_truncated_or_segmented = (
        "warc-truncated" in headers or "warc-segment-number" in headers
    )
    has_partial_payload = is_truncated_or_segmented or headers["warc-type"] == "revisit"
    if not has_partial_payload:
        _verify_digest(digest_header, payload, "payload")
    return Record(headers, http_headers, payload, _parse_digest(digest_header)[1])


def _parse_fields(fields: bytes, strict: bool) -> dict[str, str]:
    """Parse header lines into a dict, unfolding continuations and comma-joining repeated fields."""
    headers = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", fields.decode(errors="replace")).split(
        "\n"
    ):
        name, colon, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        if name and colon:
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
        elif strict:
            raise InvalidRecord("a header line has no name")
    return headers


def _parse_digest(digest_header: str | None) -> tuple[str | None, str | None]:
    """Parse a base16 or base32 digest into (algorithm, hex value), or (None, None) if unknown."""
    algorithm, _, value = (digest_header or "").partition(":")
    if (algorithm := algorithm.lower().replace("-", "")) not in DIGEST_ALGORITHMS:
        return None, None
    try:
        if len(value := value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value).hex()
        return (
            algorithm,
            base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex(),
        )
    except ValueError as error:
        raise InvalidRecord("a digest is neither base 16 nor base 32") from error


def _verify_digest(digest_header: str | None, content: bytes, part_name: str) -> None:
    algorithm, expected_digest = _parse_digest(digest_header)
    if algorithm and hashlib.new(algorithm, content).hexdigest() != expected_digest:
        raise InvalidRecord(f"the {part_name} does not match its digest")
