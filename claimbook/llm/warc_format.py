"""Serialize and parse Zstandard WARC files, following the IIPC's "Zstandard Compression for WARC Files".

A file may start with a skippable frame containing a dictionary. Each record follows in its own frame.
Other skippable frames may appear between records and are ignored.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping

import zstandard

# Magic numbers for a data frame, the first of the 16 skippable frame types, and the dictionary frame.
DATA_FRAME = 0xFD2FB528
SKIPPABLE_FRAME = 0x184D2A50
DICTIONARY_FRAME = 0x184D2A5D
# A record missing any of these headers is invalid.
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_SKIPPABLE_HEADER_BYTES = 8
_BLANK_LINE = b"\r\n\r\n"
_RUN_LENGTH_BLOCK = 1


class CorruptArchiveError(ValueError):
    """Raised when the input violates the archive format. The message describes the violation."""


class TruncatedFrameError(CorruptArchiveError):
    """Raised when the input ends in the middle of a frame."""


def build_skippable_frame(content: bytes = b"", magic: int = SKIPPABLE_FRAME) -> bytes:
    """Build a frame that standard Zstandard decoders skip."""
    return struct.pack("<II", magic, len(content)) + content


def serialize_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize one WARC record, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join((header_text.encode(), _BLANK_LINE, block, _BLANK_LINE))


def read_records(archive: memoryview, max_record_bytes: int) -> Iterator[dict]:
    """Yield each record's ``offset`` with either its ``headers`` and ``payload`` or an ``error``.

    A corrupt record does not affect the others. Invalid framing or a corrupt dictionary yields one
    error and skips the rest of the file.
    """
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    try:
        while offset < len(archive):
            magic, frame = _next_frame(archive[offset:])
            if magic == DICTIONARY_FRAME and offset == 0:
                decompressor = _create_decompressor(
                    frame[_SKIPPABLE_HEADER_BYTES:], max_record_bytes
                )
            elif magic == DATA_FRAME:
                try:
                    yield {
                        "offset": offset,
                        **_parse_record(
                            _decompress(decompressor, frame, max_record_bytes)
                        ),
                    }
                except (CorruptArchiveError, zstandard.ZstdError) as exc:
                    yield {"offset": offset, "error": str(exc)}
            offset += len(frame)
    except (CorruptArchiveError, zstandard.ZstdError) as exc:
        yield {"offset": offset, "error": f"{exc}; the rest of the file is unreadable"}


def split_on_frame_boundaries(chunks: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Regroup a file's consecutive chunks into parts of complete frames, each prefixed with the file's dictionary.

    Yields (origin, part) pairs. Adding the origin to an offset in the part gives the file offset.
    Stops after the first part with a framing error.
    """
    start, dictionary_frame, buffer = 0, b"", b""
    for chunk in chunks:
        buffer += chunk
        data = memoryview(buffer)
        size = 0
        prefix = dictionary_frame
        try:
            while True:
                magic, frame = _next_frame(data[size:])
                if magic == DICTIONARY_FRAME and start + size == 0:
                    dictionary_frame = bytes(frame)
                size += len(frame)
        except TruncatedFrameError:
            if size:
                yield start - len(prefix), prefix + buffer[:size]
                start, buffer = start + size, buffer[size:]
        except (CorruptArchiveError, zstandard.ZstdError):
            break
    if buffer:
        prefix = dictionary_frame if start else b""
        yield start - len(prefix), prefix + buffer


def _read_uint_le(data: memoryview, start: int, size: int) -> int:
    if start + size > len(data):
        raise TruncatedFrameError("truncated frame")
    return int.from_bytes(data[start : start + size], "little")


def _next_frame(data: memoryview) -> tuple[int, memoryview]:
    """Return the first frame's magic number and bytes, scanning its block headers without decompressing."""
    magic = _read_uint_le(data, 0, 4)
    if magic & ~0xF == SKIPPABLE_FRAME:
        size = _SKIPPABLE_HEADER_BYTES + _read_uint_le(data, 4, 4)
    elif magic == DATA_FRAME:
        # Check that the descriptor byte after the magic number is present, as it determines the header size.
        _read_uint_le(data, 4, 1)
        size = zstandard.frame_header_size(data)
        is_last = False
        while not is_last:
            block_header = _read_uint_le(data, size, 3)
            is_last = block_header & 1
            block_type = block_header >> 1 & 3
            block_size = block_header >> 3
            size += 3 + (1 if block_type == _RUN_LENGTH_BLOCK else block_size)
        size += 4 * zstandard.get_frame_parameters(data).has_checksum
    else:
        raise CorruptArchiveError("not a Zstandard frame")
    if size > len(data):
        raise TruncatedFrameError("truncated frame")
    return magic, data[:size]


def _create_decompressor(
    dictionary: memoryview, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if _read_uint_le(dictionary, 0, 4) == DATA_FRAME:
        dictionary = _decompress(zstandard.ZstdDecompressor(), dictionary, max_bytes)
    return zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(bytes(dictionary), zstandard.DICT_TYPE_FULLDICT)
    )


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: memoryview, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise CorruptArchiveError(f"frame of over {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _parse_record(record: bytes) -> dict:
    header_bytes, _, body = record.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise CorruptArchiveError("no WARC version line")
    headers = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if not name or not colon:
            raise CorruptArchiveError("malformed header line")
        headers.setdefault(name.lower(), value.strip(" \t"))
    if missing := [name for name in REQUIRED_HEADERS if name not in headers]:
        raise CorruptArchiveError(f"missing {', '.join(missing)}")

    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body):
        raise CorruptArchiveError("no blank lines after the block")
    if not re.fullmatch("[0-9]{1,20}", headers["content-length"]) or int(
        headers["content-length"]
    ) != len(block):
        raise CorruptArchiveError("wrong Content-Length")
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _verify_digest(headers, "warc-block-digest", block)
    if (
        headers["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    ):
        _verify_digest(headers, "warc-payload-digest", payload)
    return {"headers": headers, "payload": payload}


def _verify_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    """Verify the content against a hex or base32 digest, if the header is present and its algorithm is supported."""
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptArchiveError(f"wrong {header_name}")
