"""Split a streamed WARC archive into hashed Merkle leaves, tolerating corrupt input."""

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

RECORD = "record"
STORED_RANGE = "stored_range"
UNREADABLE = "unreadable"

VERSION_MARK = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
STORED_RANGE_BYTES = 128 << 10
CHUNK_BYTES = 16 << 10
MAX_HEADER_BYTES = 1 << 20
# Content-Length is validated up to this size. Larger values are trusted if at least this much data remains.
LOOK_AHEAD = 64 << 20
# Decompression may read this far into subsequent gzip members before it detects corruption.
LOOK_BACK = 1 << 20

_CONTENT_LENGTH_RE = re.compile(rb"(?i)\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r")
_RECORD_ID_RE = re.compile(rb"(?i)\nWARC-Record-ID:[ \t]*([^\r\n]+)")
_TARGET_URI_RE = re.compile(rb"(?i)\nWARC-Target-URI:[ \t]*([^\r\n]+)")


class MerkleLeaf(NamedTuple):
    """A WARC record (offset into the uncompressed content), or a stored or unreadable range (offset into the file)."""

    kind: str
    offset: int
    length: int
    digest: bytes | None = None
    record_id: str | None = None
    target_uri: str | None = None


class _StreamBuffer:
    """Sliding buffer that provides random access to the unreleased part of a byte stream."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = iter(chunks)
        self._held = bytearray()
        self.start = 0

    def read(self, offset: int, size: int) -> bytes:
        while (
            self.start + len(self._held) < offset + size
            and (chunk := next(self._chunks, None)) is not None
        ):
            self._held += chunk
        return bytes(self._held[offset - self.start : offset + size - self.start])

    def release(self, offset: int) -> None:
        if offset > self.start:
            del self._held[: offset - self.start]
            self.start = offset


def record_leaves(content: Iterable[bytes], base: int = 0) -> Iterator[MerkleLeaf]:
    """Yield record leaves covering every byte of ``content``, with offsets starting at ``base``.

    Record boundaries come from ``Content-Length``, regardless of the payload. If that header is missing or does not
    point to a valid record end, the leaf extends to the next WARC version marker instead.
    """
    buffer, start = _StreamBuffer(content), 0
    while header := _read_header(buffer, start):
        end = _declared_record_end(buffer, start, header)
        position = start
        hasher = hashlib.sha256()
        while end is None or position < end:
            if (
                end is None
                and (
                    index := buffer.read(
                        position + 1, CHUNK_BYTES + len(VERSION_MARK)
                    ).find(VERSION_MARK)
                )
                >= 0
            ):
                end = position + 1 + index
            if not (
                data := buffer.read(
                    position,
                    CHUNK_BYTES if end is None else min(CHUNK_BYTES, end - position),
                )
            ):
                break
            hasher.update(data)
            position += len(data)
            buffer.release(position)
        matches = [
            pattern.search(header) for pattern in (_RECORD_ID_RE, _TARGET_URI_RE)
        ]
        header_values = [
            match and match[1].decode(errors="replace") for match in matches
        ]
        yield MerkleLeaf(
            RECORD, base + start, position - start, hasher.digest(), *header_values
        )
        start = position


def _read_header(buffer: _StreamBuffer, start: int) -> bytes:
    prefix = buffer.read(start, CHUNK_BYTES)
    header, sep, _ = (
        prefix if BLANK_LINE in prefix else buffer.read(start, MAX_HEADER_BYTES)
    ).partition(BLANK_LINE)
    # Stop at the version marker so that garbage bytes before a record are not parsed with that record's header.
    return (
        header + sep
        if header.startswith(VERSION_MARK)
        else (header + sep).partition(VERSION_MARK)[0]
    )


def _declared_record_end(
    buffer: _StreamBuffer, start: int, header: bytes
) -> int | None:
    if not (length_match := _CONTENT_LENGTH_RE.search(header)) or not header.endswith(
        BLANK_LINE
    ):
        return None
    body_end = start + len(header) + int(length_match[1])
    if body_end - start > LOOK_AHEAD:
        is_plausible = bool(buffer.read(start + LOOK_AHEAD, 1))
    else:
        trailer = buffer.read(body_end, len(BLANK_LINE + VERSION_MARK))
        is_plausible = (
            trailer.startswith(BLANK_LINE)
            or trailer.endswith(VERSION_MARK)
            or len(trailer) == len(BLANK_LINE)
        )
    return body_end + len(BLANK_LINE) if is_plausible else None


def gzip_leaves(chunks: Iterable[bytes]) -> Iterator[MerkleLeaf]:
    """Yield leaves for the records in each gzip member, the compressed byte ranges, and any corrupt members.

    A corrupt member is decompressed as far as possible, then reading resumes at the next member that starts a record.
    The uncompressed size is taken from the corrupt member's trailer, so subsequent records keep their offsets.
    """
    range_leaves: list[MerkleLeaf] = []

    def read_and_hash_ranges() -> Iterator[bytes]:
        source = _StreamBuffer(chunks)
        while data := source.read(source.start, STORED_RANGE_BYTES):
            range_leaves.append(
                MerkleLeaf(
                    STORED_RANGE, source.start, len(data), hashlib.sha256(data).digest()
                )
            )
            source.release(source.start + len(data))
            yield data

    stored = _StreamBuffer(read_and_hash_ranges())
    start = 0
    base = 0
    while stored.read(start, 1):
        member = _GzipMember(stored, start)
        yield from record_leaves(member.inflate(), base)
        if not member.sound:
            yield MerkleLeaf(UNREADABLE, start, member.end - start)
        start, base = member.end, base + member.n_content
        yield from range_leaves
        range_leaves.clear()


class _GzipMember:
    """A single gzip member.

    ``end``, ``n_content`` (uncompressed size) and ``sound`` (not corrupt) are final only once ``inflate`` is exhausted.
    """

    def __init__(self, stored: _StreamBuffer, start: int):
        self._stored, self._start = stored, start
        self.end = start
        self.n_content = 0
        self.sound = True

    def inflate(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        read_size = CHUNK_BYTES
        error_message = ""
        while not decompressor.eof and (data := self._stored.read(self.end, read_size)):
            snapshot = decompressor.copy()
            try:
                content = decompressor.decompress(data)
            except zlib.error as error:
                if error_message:
                    break
                # A failed call discards its output, so restore the snapshot and retry one byte at a time.
                decompressor, read_size, error_message = snapshot, 1, str(error)
                continue
            self.end += len(data) - len(decompressor.unused_data)
            self.n_content += len(content)
            self._stored.release(self.end - LOOK_BACK)
            yield content
        if not decompressor.eof:
            self.sound, self.end = False, self._next_start()
            if "length check" not in error_message:
                self.n_content = int.from_bytes(
                    self._stored.read(max(self.end - 4, self._start), 4), "little"
                )

    def _next_start(self) -> int:
        position = max(
            self._start + 1, self._stored.start + 4 if self._stored.start else 0
        )
        while data := self._stored.read(position, CHUNK_BYTES + len(GZIP_MAGIC) - 1):
            index = data.find(GZIP_MAGIC)
            if index >= 0 and _is_record_start(
                self._stored.read(position + index, CHUNK_BYTES)
            ):
                return position + index
            position += index + 1 if index >= 0 else min(len(data), CHUNK_BYTES)
            self._stored.release(position - LOOK_BACK)
        return position


def _is_record_start(data: bytes) -> bool:
    try:
        return (
            zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(data, len(VERSION_MARK))
            == VERSION_MARK
        )
    except zlib.error:
        return False
