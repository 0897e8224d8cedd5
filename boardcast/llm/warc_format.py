"""Read and write WARC 1.1 records in files compressed with a Zstandard dictionary.

A ``.warc.zst`` file may start with a skippable frame that holds the dictionary. Each record is
compressed as a separate frame, so it can be read from its offset using only the dictionary.
"""

import base64
import hashlib
import io
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard

# Frame magic numbers and the revisit profile, as defined by the WARC and Zstandard specifications.
DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
COMPRESSED_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
PLACEHOLDER_URL = "about:blank"
RECORD_ID_PREFIX = "<urn:boardcast:page:"


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: Mapping[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"{RECORD_ID_PREFIX}{'' if page_id is None else page_id}:{digest}>"


def parse_page_id(record_id: str | None) -> int | None:
    """Extract the page ID from a record ID. Return ``None`` for IDs from other WARC writers."""
    if not record_id or not record_id.startswith(RECORD_ID_PREFIX):
        return None
    page_id = record_id.removeprefix(RECORD_ID_PREFIX).partition(":")[0]
    return int(page_id) if page_id else None


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=URI_SAFE_CHARS) if url else PLACEHOLDER_URL


def serialize_record(page: Mapping, date: str) -> bytes:
    """Serialize a page with ``page_id``, ``url`` and ``payload`` keys as a WARC record.

    If the page has an ``original``, the result is a revisit record that refers to that page and
    contains only the HTTP headers.
    """
    payload = page["payload"]
    original = page.get("original")
    digest = payload_digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (len(payload), b"" if original else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(original["page_id"], digest),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def train_dictionary(samples: Sequence[bytes], dict_size: int, level: int) -> bytes:
    """Train a Zstandard dictionary on sample records. Return empty bytes if there are too few."""
    try:
        return zstandard.train_dictionary(
            dict_size, list(samples), k=256, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the dictionary at the start of a file."""
    if not dictionary:
        return b""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(compressed)) + compressed


def create_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames include the content size, checksum and dictionary ID."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level, compression_dict, write_checksum=True)


def create_decompressor(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Create a decompressor for a file's records, leaving the file positioned at the first one."""
    if file.read(4) != DICTIONARY_FRAME_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = file.read(struct.unpack("<I", file.read(4))[0])
    if dictionary.startswith(COMPRESSED_FRAME_MAGIC):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse ``name: value`` lines up to the next blank line into a dict keyed by lowercase name."""
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and fields:
            fields[name] += " " + line.strip()
        else:
            name = line.partition(":")[0].lower()
            fields[name] = line.partition(":")[2].strip()
    return fields


def _iter_frames(file: BinaryIO, read_size: int = 2**14) -> Iterator[bytes]:
    """Yield the decompressed content of each frame."""
    decompressor = create_decompressor(file)
    pending = file.read(read_size)
    while pending:
        frame = decompressor.decompressobj()
        chunks = [frame.decompress(pending)]
        while not frame.eof:
            if not (pending := file.read(read_size)):
                raise ValueError("the archive ends within a frame")
            chunks.append(frame.decompress(pending))
        yield b"".join(chunks)
        pending = frame.unused_data or file.read(read_size)


def read_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records in a file. A record's block may span multiple frames."""
    frames = filter(None, _iter_frames(file))
    for stream in map(io.BytesIO, frames):
        if not stream.readline().startswith(b"WARC/"):
            raise ValueError("a frame does not begin with a WARC record")
        fields = read_header_fields(stream)
        body = bytearray(stream.read())
        length = int(fields["content-length"])
        while len(body) < length + 4 and (next_frame := next(frames, None)):
            body += next_frame
        if body[length:] != b"\r\n\r\n":
            raise ValueError("a record is not as long as it says")
        yield WarcRecord(fields, bytes(body[:length]))
