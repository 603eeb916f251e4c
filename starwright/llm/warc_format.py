"""Zstandard WARC files: a dictionary in a leading skippable frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
_READ_BYTES = 2**14
_DICTIONARY_BYTES = 2**15
_TRAINING_BYTES = 2**19


class ArchiveError(ValueError):
    """Raised when an archive or record is malformed."""


class WarcRecord(NamedTuple):
    """A record's header ``fields``, keyed by lowercase name, and its block minus HTTP headers."""

    fields: dict[str, str]
    payload: bytes


def compute_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``fields`` set to None. Values must not contain line breaks."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def parse_record(content: bytes) -> WarcRecord:
    """Parse a record and validate its version, required fields, length and any SHA-1 digests."""
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ArchiveError(f"unknown version line {version[:20]!r}")
    matches = [_HEADER_FIELD_PATTERN.fullmatch(line) for line in lines]
    if not all(matches):
        raise ArchiveError("a header line is not a named field")
    fields = {match[1].lower(): match[2].strip(" \t") for match in matches}
    if missing := [name for name in REQUIRED_FIELDS if not fields.get(name)]:
        raise ArchiveError(f"missing fields: {', '.join(missing)}")

    block = body[: -len(_BLANK_LINE)]
    length = fields["content-length"]
    if not body.endswith(_BLANK_LINE) or length != str(len(block)).zfill(len(length)):
        raise ArchiveError(f"the block does not have the stated length {length}")
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block

    digest_inputs = {"warc-block-digest": block}
    if fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        digest_inputs["warc-payload-digest"] = payload
    for name, data in digest_inputs.items():
        expected = fields.get(name, "")
        if re.fullmatch("sha1:[A-Z2-7]{32}", expected) and expected != compute_digest(
            data
        ):
            raise ArchiveError(f"wrong {name}")
    return WarcRecord(fields, payload)


def write_frames(stream: BinaryIO, records: Iterable[bytes]) -> int:
    """Write an archive to ``stream`` and return the record count.

    The compression dictionary is trained on the first records. If there is too little training
    data, the dictionary is omitted, which the format allows.
    """
    records = iter(records)
    samples = []
    sample_bytes = 0
    while (
        sample_bytes < _TRAINING_BYTES and (record := next(records, None)) is not None
    ):
        samples.append(record)
        sample_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        stream.write(struct.pack("<II", DICTIONARY_MAGIC, len(compressed)) + compressed)

    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    count = 0
    for record in chain(samples, records):
        stream.write(compressor.compress(record))
        count += 1
    return count


class FrameReader:
    """Decompress an archive frame by frame. ``offset`` is the current frame's byte offset."""

    def __init__(self, stream: BinaryIO, max_bytes: int) -> None:
        self.offset = 0
        self._stream, self._max_bytes = stream, max_bytes
        self._ahead, self._bytes_read = b"", 0

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor()
        try:
            while header := self._peek(8):
                self.offset = self._bytes_read - len(self._ahead)
                magic, size = struct.unpack("<II", header.ljust(8, b"\0"))
                if magic not in _SKIPPABLE_MAGICS:
                    yield self._decode(decompressor)
                    continue
                body = self._take(8 + self._bounded(size))[8:]
                if magic == DICTIONARY_MAGIC:
                    decompressor = self._with_dictionary(body)
        except zstandard.ZstdError as error:
            raise ArchiveError(f"a frame cannot be decoded: {error}") from error

    def _with_dictionary(self, body: bytes) -> zstandard.ZstdDecompressor:
        if self.offset:
            raise ArchiveError("a dictionary frame is not the first")
        if body.startswith(zstandard.FRAME_HEADER):
            self._bounded(zstandard.frame_content_size(body))
            body = zstandard.decompress(body, self._max_bytes)
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(body))

    def _decode(self, decompressor: zstandard.ZstdDecompressor) -> bytes:
        self._bounded(zstandard.frame_content_size(self._peek(18)))
        decoder = decompressor.decompressobj()
        content = bytearray()
        while not decoder.eof:
            if not self._peek(1):
                raise ArchiveError("the archive ends within a frame")
            content += decoder.decompress(self._ahead)
            self._ahead = decoder.unused_data
            self._bounded(len(content))
        return bytes(content)

    def _peek(self, size: int) -> bytes:
        while len(self._ahead) < size and (
            chunk := self._stream.read(max(size, _READ_BYTES))
        ):
            self._ahead += chunk
            self._bytes_read += len(chunk)
        return self._ahead[:size]

    def _take(self, size: int) -> bytes:
        data, self._ahead = self._peek(size), self._ahead[size:]
        if len(data) < size:
            raise ArchiveError("the archive ends within a frame")
        return data

    def _bounded(self, size: int) -> int:
        if size > self._max_bytes:
            raise ArchiveError(f"a frame holds more than {self._max_bytes} bytes")
        return size
