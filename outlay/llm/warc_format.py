"""Read and write WARC records following the IIPC's "Zstandard Compression for WARC Files 1.0".

An archive may begin with a skippable frame containing its dictionary, which may itself be compressed. Each record is
stored in a separate frame to allow random access by offset.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers of the Zstandard format and of the dictionary's skippable frame.
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_DICTIONARY_MAGIC = struct.pack("<I", 0xEC30A437)
_DICTIONARY_FRAME = 0x184D2A5D
_SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)

# Versions and mandatory fields of ISO 28500.
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)

DICTIONARY_BYTES = 2**15
TRAINING_BYTES = 2**20
MAX_RECORD_BYTES = 2**30
MAX_DICTIONARY_BYTES = 2**25

_READ_BYTES = 2**12
_MIN_TRAINING_RECORDS = 16
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FIELD = re.compile(r"\r\n([!#-'*+.0-9A-Z^-z|~-]+):[ \t]*([^\r\n]*)")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class Record(NamedTuple):
    """A validated record. Field names are lowercase; ``payload`` is the content block without any HTTP header."""

    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


def format_sha1_digest(payload: bytes) -> str:
    """Return the payload digest in the WARC ``sha1:<base32>`` format."""
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields that are None and adding Content-Length."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            _BLANK_LINE,
        ]
    )


def _check_digest(name: str, digest_header: str | None, content: bytes) -> None:
    algorithm, _, expected = (digest_header or "").partition(":")
    if (algorithm := algorithm.lower().replace("-", "")) in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        digest = hashlib.new(algorithm, content).digest()
        if expected.upper().rstrip("=") not in (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        ):
            raise ArchiveError(f"the {name} does not have its stated digest")


def parse_record(frame: bytes) -> Record:
    """Parse a record and validate its version, fields, length, terminator and digests."""
    raw_header, separator, body = frame.partition(_BLANK_LINE)
    header = _HEADER_CONTINUATION.sub(" ", raw_header.decode(errors="replace"))
    if header.partition("\r\n")[0] not in _VERSIONS or not separator:
        raise ArchiveError("the frame does not begin with a WARC header")
    field_pairs = _HEADER_FIELD.findall(header)
    if not len(field_pairs) == header.count("\n") == header.count("\r"):
        raise ArchiveError("a header line is not a named field")
    fields = {name.lower(): value.rstrip() for name, value in field_pairs}
    required = _MANDATORY_FIELDS + ("warc-target-uri",) * (
        fields.get("warc-type") in _TYPES_WITH_TARGET
    )
    if missing := [name for name in required if not fields.get(name)]:
        raise ArchiveError(f"the header lacks {', '.join(missing)}")
    block = body[: -len(_BLANK_LINE)]
    if fields["content-length"].lstrip("0") != str(len(block)).lstrip(
        "0"
    ) or not body.endswith(_BLANK_LINE):
        raise ArchiveError(
            f"the block does not end after its Content-Length of {fields['content-length']}"
        )

    http_fields, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
        http_fields = {
            name.lower(): value.rstrip()
            for name, value in _HEADER_FIELD.findall(http_header.decode("latin-1"))
        }
    _check_digest("block", fields.get("warc-block-digest"), block)
    if fields["warc-type"] != "revisit" and fields.keys().isdisjoint(
        ("warc-truncated", "warc-segment-number")
    ):
        _check_digest("payload", fields.get("warc-payload-digest"), payload)
    return Record(fields, http_fields, payload)


def _train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return None if the samples are too few or too uniform."""
    if len(samples) < _MIN_TRAINING_RECORDS:
        return None
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8, f=16)
    except zstandard.ZstdError:
        return None


def write_archive(sink: BinaryIO, records: Iterable[bytes], level: int) -> int:
    """Write a dictionary trained on the first records, then one frame per record. Return the record count."""
    records = iter(records)
    samples = []
    sampled_bytes = 0
    while (
        sampled_bytes < TRAINING_BYTES and (record := next(records, None)) is not None
    ):
        samples.append(record)
        sampled_bytes += len(record)
    dictionary = _train_dictionary(samples)
    if dictionary is not None:
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        sink.write(
            struct.pack("<II", _DICTIONARY_FRAME, len(compressed_dict))
            + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(
        level, dictionary, write_checksum=True, write_content_size=True
    )
    record_count = 0
    for record in chain(samples, records):
        sink.write(compressor.compress(record))
        record_count += 1
    return record_count


class FrameReader:
    """Iterate over an archive's frames as (offset, content), keeping one frame in memory at a time.

    ``offset`` is the start of the current frame and remains valid after an error.
    """

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._ahead = b""
        self._position = 0
        self.offset = 0

    def __iter__(self) -> Iterator[tuple[int, bytes]]:
        decompressor = zstandard.ZstdDecompressor()
        while magic := self._read(4):
            self.offset = self._position - len(magic)
            try:
                if magic == _FRAME_MAGIC:
                    yield self.offset, self._decode(decompressor, MAX_RECORD_BYTES)
                elif (
                    frame_type := int.from_bytes(magic, "little")
                ) in _SKIPPABLE_FRAMES:
                    content = self._skippable_content()
                    if frame_type == _DICTIONARY_FRAME and not self.offset:
                        decompressor = zstandard.ZstdDecompressor(
                            self._dictionary(content)
                        )
                else:
                    raise ArchiveError("no Zstandard frame begins here")
            except zstandard.ZstdError as error:
                raise ArchiveError(f"the frame cannot be decoded: {error}") from error

    def _read(self, size: int) -> bytes:
        data, self._ahead = self._ahead[:size], self._ahead[size:]
        if len(data) < size:
            data += self._source.read(size - len(data))
        self._position += len(data)
        return data

    def _skippable_content(self) -> bytes:
        size_field = self._read(4)
        size = int.from_bytes(size_field, "little")
        if (
            len(size_field) < 4
            or size > MAX_RECORD_BYTES
            or len(content := self._read(size)) < size
        ):
            raise ArchiveError("the archive ends inside a skippable frame")
        return content

    @staticmethod
    def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
        if content.startswith(_FRAME_MAGIC):
            reader = FrameReader(io.BytesIO(content.removeprefix(_FRAME_MAGIC)))
            content = reader._decode(zstandard.ZstdDecompressor(), MAX_DICTIONARY_BYTES)
        if not content.startswith(_DICTIONARY_MAGIC):
            raise ArchiveError("the leading skippable frame holds no dictionary")
        return zstandard.ZstdCompressionDict(content)

    def _decode(
        self, decompressor: zstandard.ZstdDecompressor, max_bytes: int
    ) -> bytes:
        """Decompress the frame whose magic number was just read."""
        decoder = decompressor.decompressobj()
        chunks = []
        size = 0
        decoder.decompress(_FRAME_MAGIC)
        while not decoder.eof:
            if not (data := self._read(len(self._ahead) or _READ_BYTES)):
                raise ArchiveError("the archive ends inside a frame")
            chunks.append(decoder.decompress(data))
            if (size := size + len(chunks[-1])) > max_bytes:
                raise ArchiveError(f"the frame holds more than {max_bytes} bytes")
        self._ahead = decoder.unused_data
        self._position -= len(self._ahead)
        return b"".join(chunks)
