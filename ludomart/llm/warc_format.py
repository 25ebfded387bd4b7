"""Parse and serialize WARC records (ISO 28500) and the HTTP responses inside them."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

RECORD_END = "\r\n\r\n"
MAX_DECODED_BYTES = 1 << 28

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_LINE_END = re.compile(r"\r?\n")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[^\n]*\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    b"\xef\xbb\xbf": "utf-8-sig",
    b"\xff\xfe": "utf-16",
    b"\xfe\xff": "utf-16",
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class MalformedRecordError(ValueError):
    """Raised when a record or its payload cannot be parsed. The message gives the reason."""


class Message(NamedTuple):
    """A WARC record or an HTTP response. Header order, case and duplicates are preserved."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the first value of a header, or None if absent. `name` must be lowercase."""
        for header_name, value in self.headers:
            if header_name.lower() == name:
                return value
        return None

    def to_bytes(self) -> bytes:
        """Serialize the message, without the blank lines that terminate a record in a file."""
        lines = [
            self.first_line,
            *(f"{name}: {value}" for name, value in self.headers),
            "",
            "",
        ]
        return "\r\n".join(lines).encode() + self.body


def parse_message(content: bytes, protocol: str) -> Message:
    """Parse a message into its first line, headers and body. It must start with `protocol`."""
    if not content.startswith(f"{protocol}/".encode()):
        raise MalformedRecordError(f"not {protocol}")
    header_bytes, *body = _BLANK_LINE.split(content, maxsplit=1)
    try:
        header_text = header_bytes.decode()
    except UnicodeDecodeError:
        header_text = header_bytes.decode("latin-1")
    first_line, *lines = _LINE_END.split(_HEADER_CONTINUATION.sub(" ", header_text))
    fields = (line.partition(":") for line in lines)
    headers = [(name.strip(), value.strip()) for name, colon, value in fields if colon]
    return Message(first_line, headers, b"".join(body))


def get_content_length(record: Message) -> int:
    """Return the length of a record's block from its Content-Length header."""
    length = record.get("content-length") or ""
    if not (length.isascii() and length.isdigit() and len(length) < 16):
        raise MalformedRecordError("no content length")
    return int(length)


class _ChunkStream(io.RawIOBase):
    """File-like reader over an iterable of byte chunks that buffers only the current chunk."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        unread = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(unread))
        buffer[:size], self._rest = unread[:size], unread[size:]
        return size


def split_archive(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the records of a plain or gzipped file from arbitrary chunks. Raises if malformed."""
    stream = io.BufferedReader(_ChunkStream(chunks))
    if stream.peek().startswith(b"\x1f"):
        stream = gzip.GzipFile(fileobj=stream)
    header = b""
    while line := stream.readline():
        if line.strip():
            header += line
        elif header:
            yield header + line + stream.read(
                get_content_length(parse_message(header, "WARC"))
            )
            header = b""
    if header:
        raise MalformedRecordError("the file ends within a header")


def digest(content: bytes) -> str:
    """Compute the conventional WARC digest: Base32-encoded SHA-1 with a `sha1:` prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(declared: str | None, content: bytes) -> bool | None:
    """Verify a Base32 or hex digest. Return None if it is missing or its algorithm is unknown."""
    algorithm, _, value = (declared or "").partition(":")
    if (algorithm := algorithm.lower().replace("-", "")) not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, content).digest()
    encoded_digests = (
        base64.b32encode(actual).decode().rstrip("="),
        actual.hex().upper(),
    )
    return value.upper().rstrip("=") in encoded_digests


def dechunk_body(response: Message) -> bytes:
    """Return the body with chunked transfer encoding removed.

    Some crawlers dechunk the body but keep the Transfer-Encoding header.
    """
    is_chunked = "chunked" in (response.get("transfer-encoding") or "").lower()
    if not is_chunked or not _CHUNK_SIZE.match(response.body):
        return response.body
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE.match(response.body, offset)) and (
        size := int(size_match[1], 16)
    ):
        offset = size_match.end() + size
        chunks.append(response.body[size_match.end() : offset])
    return b"".join(chunks)


def _decompress(content: bytes) -> bytes:
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(content, MAX_DECODED_BYTES)
        except zlib.error:
            continue
        if decompressor.unconsumed_tail:
            raise MalformedRecordError("payload inflates beyond the limit")
        return decompressed
    raise MalformedRecordError("broken content encoding")


def decode_text(response: Message, entity: bytes) -> str:
    """An entity as text, by its byte order mark, header or meta tag, or else as UTF-8."""
    content_encoding = (response.get("content-encoding") or "identity").lower()
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        entity = _decompress(entity)
    elif content_encoding != "identity":
        raise MalformedRecordError("unsupported content encoding")
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if entity.startswith(bom)
    ]
    content_type = (response.get("content-type") or "").encode()
    declared_charsets = _CHARSET.findall(content_type) + _CHARSET.findall(entity[:1024])
    for charset in bom_charsets + [name.decode() for name in declared_charsets]:
        try:
            # The round trip removes the lone surrogates that a few codecs let through.
            return entity.decode(charset, "replace").encode(errors="replace").decode()
        except (LookupError, UnicodeError):
            continue
    return entity.decode(errors="replace")
