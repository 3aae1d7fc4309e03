"""Serialise and parse WARC 1.1 records and the Zstandard frames that contain them."""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import zstandard

# Magic numbers of the skippable frames used for the archive's dictionary and for padding.
DICTIONARY_MAGIC = 0x184D2A5D
PADDING_MAGIC = 0x184D2A50

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_FRAME_HEADER_FORMAT = "<II"


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _format_target_uri(page_id: int, url: str | None) -> str:
    """Percent-encode the URL for use in a header, or return a page id URN if it is missing."""
    return quote(url, safe="%:/?#[]@!$&'()*+,;=") if url else f"urn:page:{page_id}"


def _make_record_id(page_id: int, digest: str, date: str) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{digest}:{date}').urn}>"
    )


def format_record(page: dict, date: str) -> bytes:
    """Return a page's response record, or its revisit record if it has an ``original_id``."""
    payload = page["payload"]
    original_id = page.get("original_id")
    digest = sha1_base32(payload)
    is_revisit = original_id is not None
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _BLANK_LINE
        + (b"" if is_revisit else payload)
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["page_id"], page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(original_id, digest, date)
        fields["WARC-Refers-To-Target-URI"] = _format_target_uri(
            original_id, page["original_url"]
        )
        fields["WARC-Refers-To-Date"] = date
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(record: bytes) -> dict:
    """Parse a WARC record. Raise ``ValueError`` on a length or payload digest mismatch."""
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    block = body[: int(fields["Content-Length"])]
    payload = (
        block.partition(_BLANK_LINE)[2] if fields["WARC-Type"] == "response" else None
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if (
        body[len(block) :] != _BLANK_LINE
        or payload is not None
        and sha1_base32(payload) != digest
    ):
        raise ValueError(f"The record {fields['WARC-Record-ID']} is damaged.")
    return {
        "page_id": int(fields["WARC-Page-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "original_record_id": fields.get("WARC-Refers-To"),
        "payload_digest": digest,
        "payload": payload,
    }


def make_skippable_frame(magic: int, content: bytes = b"") -> bytes:
    """Wrap bytes in a skippable frame, which Zstandard decoders ignore."""
    return struct.pack(_FRAME_HEADER_FORMAT, magic, len(content)) + content


def _find_frame_end(archive: memoryview, start: int) -> int:
    """Return a compressed frame's end offset by scanning its block headers (RFC 8878)."""
    frame_header = bytes(archive[start : start + 18])
    offset = start + zstandard.frame_header_size(frame_header)
    is_last = False
    while not is_last:
        if offset + 3 > len(archive):
            raise ValueError("The archive is cut short.")
        block_header = int.from_bytes(archive[offset : offset + 3], "little")
        is_last = block_header & 1
        is_rle = block_header >> 1 & 3 == 1
        offset += 3 + (1 if is_rle else block_header >> 3)
    return offset + 4 * zstandard.get_frame_parameters(frame_header).has_checksum


def read_frames(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed size and decompressed content of every compressed frame."""
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    while start < len(archive):
        magic, length = struct.unpack_from(_FRAME_HEADER_FORMAT, archive, start)
        if magic & ~0xF == PADDING_MAGIC:
            end = start + struct.calcsize(_FRAME_HEADER_FORMAT) + length
            if magic == DICTIONARY_MAGIC:
                dictionary = zstandard.ZstdCompressionDict(
                    bytes(archive[end - length : end])
                )
                decompressor = zstandard.ZstdDecompressor(dictionary)
        else:
            end = _find_frame_end(archive, start)
            yield start, end - start, decompressor.decompress(archive[start:end])
        start = end
