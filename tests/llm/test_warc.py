"""WARC archives must round-trip every payload, including through an independent reader."""

import base64
import hashlib
import random
import struct
from pathlib import Path

import pytest
import zstandard

from shelfrank.llm import queries, warc, warc_format
from tests.comparison import make_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    read_rows,
    with_conflicting_columns,
)


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "page_id bigint, url string, html string")
    )


def expected_index(rows: list[tuple], min_bytes: int = 0) -> list[tuple]:
    first_id_by_payload, index = {}, []
    for page_id, payload in sorted((row[0], (row[2] or "").encode()) for row in rows):
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        index.append((page_id, len(payload), digest, *type_and_ref))
    return sorted(index)


def test_pages_round_trip(spark, corpus):
    rows = [
        (row["page_id"], row["url"], row["html"]) for row in read_rows(corpus, "pages")
    ]
    index_df = queries.archived_pages(spark, corpus).drop("stored_bytes")
    assert collect_sorted(index_df) == expected_index(rows)


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_edge_case_large_and_duplicate_pages_round_trip(spark, tmp_path, min_bytes):
    # The URLs and the page body that mimics a WARC record are synthetic.
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        "x" * 2_000_000,
    ]
    bodies.append(random_text(random.Random(0), 200_000))
    urls = [None, "", "http://example.org/é \r\nWARC-Type: revisit"]
    rows = [(n, urls[n % 3], bodies[n % len(bodies)]) for n in range(40)]
    rows += [rows[6], rows[39], (38, None, "same id")]
    path = str(tmp_path / "out")
    settings = warc.ArchiveSettings(min_revisit_bytes=min_bytes)
    warc.write_archives(
        make_pages_df(spark, [*rows, (None, None, "no id")]), path, settings
    )

    records_df = warc.read_archives(spark, path)
    index_df = warc.index_records(records_df).drop("stored_bytes")
    assert collect_sorted(index_df) == expected_index(rows, min_bytes)
    stored_payloads = {
        row.payload.decode()
        for row in records_df.filter("payload IS NOT NULL").collect()
    }
    assert stored_payloads == {html or "" for *_, html in rows}
    assert records_df.filter("page_id = 0").first().url == "urn:page:0"


def test_each_record_is_a_separate_zstd_frame_after_the_dictionary(
    spark, corpus, tmp_path
):
    path = tmp_path / "out"
    settings = warc.ArchiveSettings(archive_bytes=40_000)
    warc.write_archives(queries.read_table(spark, corpus, "pages"), str(path), settings)
    files = {file.name: file.read_bytes() for file in path.glob("*.warc.zst")}
    assert len(files) > 3
    bytes_with_dict = bytes_without_dict = 0
    for row in warc.read_archives(spark, str(path)).collect():
        content = files[Path(row.archive).name]
        magic, dict_size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
        frame = content[row.offset : row.offset + row.stored_bytes]
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            row.payload + b"\r\n\r\n"
        )
        bytes_with_dict += len(frame)
        bytes_without_dict += len(zstandard.compress(record))
    assert bytes_with_dict < 0.75 * bytes_without_dict
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        content, read_across_frames=True
    )
    assert record in reader.read()


def test_parse_record_rejects_corrupted_payload():
    # Simulate corruption by modifying the payload of a valid record.
    record = warc_format.format_record(
        {"page_id": 1, "url": None, "payload": b"good"}, ""
    )
    with pytest.raises(ValueError, match="damaged"):
        warc_format.parse_record(record.replace(b"good", b"evil"))


def test_empty_input_writes_no_records_and_output_is_not_overwritten(spark, tmp_path):
    path = str(tmp_path / "out")
    warc.write_archives(make_pages_df(spark, []), path)
    assert warc.index_records(warc.read_archives(spark, path)).isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_archives(make_pages_df(spark, [(1, None, None)]), path)
