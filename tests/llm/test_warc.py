"""Tests for writing, normalising and reading WARC files."""

import base64
import gzip
import hashlib
import json
from datetime import UTC, datetime

import pytest

from tests.llm.support import (
    collect_by_id,
    add_edge_cases,
    generate_text,
    sample_data_dir,
    load_sample_rows,
)
from tidemark.llm import queries, warc
from tidemark.llm.warc_format import format_record

PAGES = "page_id long, url string, html string"
RECORDS = [
    format_record({"WARC-Type": "warcinfo"}, b""),
    format_record({"WARC-Target-URI": "a:\r\n b"}, b"\r\n\r\nWARC/1.1\r\n"),
    format_record({"warc-type": "metadata"}, generate_text("long", 400_000).encode()),
]


def expected_captures(pages):
    payloads = {page_id: (html or "").encode() for page_id, html in sorted(pages)}
    response_ids = {payload: page_id for page_id, payload in payloads.items()}
    return {
        page_id: {
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": (
                "response" if response_ids[payload] == page_id else "revisit"
            ),
            "refers_to": (
                None if response_ids[payload] == page_id else response_ids[payload]
            ),
        }
        for page_id, payload in payloads.items()
    }


def normalise(spark, tmp_path, files):
    input_dir = tmp_path / "in put"
    output_dir = tmp_path / "out put"
    input_dir.mkdir()
    for name, content in files.items():
        (input_dir / name).write_bytes(content)
    return (
        collect_by_id(
            warc.normalise_archives(spark, str(input_dir), str(output_dir)), "archive"
        ),
        output_dir,
    )


def read_gzip_members(archive):
    content = archive.read_bytes()
    index_path = archive.with_name(archive.name + warc.INDEX_SUFFIX)
    entries = map(json.loads, index_path.read_text().splitlines())
    return [
        gzip.decompress(content[entry["offset"] :][: entry["length"]])
        for entry in entries
    ]


def test_writes_each_record_unchanged_as_separate_gzip_member(spark, tmp_path):
    files = {
        "who le.warc.gz": gzip.compress(b"".join(RECORDS)),
        "same.warc.gz": b"".join(map(gzip.compress, RECORDS)),
        "same.warc": b"".join(RECORDS),
        "notes.txt": b"not an archive",
    }
    report, output_dir = normalise(spark, tmp_path, files)
    assert report.keys() == {"who le.warc.gz", "same.warc.gz", "same.plain.warc.gz"}
    for name, row in report.items():
        assert row == {
            "records": 3,
            "bytes": (output_dir / name).stat().st_size,
            "damage": None,
        }
        assert read_gzip_members(output_dir / name) == RECORDS
        assert gzip.decompress((output_dir / name).read_bytes()) == b"".join(RECORDS)

    records = warc.read_records(spark, str(output_dir), "url = 'a: b'").collect()
    assert [row.payload for row in records] == [b"\r\n\r\nWARC/1.1\r\n"] * 3


def test_recovers_complete_records_from_corrupt_archives(spark, tmp_path):
    # These synthetic archives are intentionally corrupted.
    files = {
        "cut.warc.gz": gzip.compress(b"".join(RECORDS))[:-5000],
        "junk.warc.gz": gzip.compress(RECORDS[0] + b"junk\r\n" + RECORDS[1]),
        "unsized.warc.gz": gzip.compress(b"WARC/1.0\r\nContent-Length: -1\r\n\r\n"),
        "void.warc.gz": gzip.compress(b""),
    }
    report, output_dir = normalise(spark, tmp_path, files)
    assert [bool(report[name]["damage"]) for name in files] == [True, True, True, False]
    assert [read_gzip_members(output_dir / name) for name in files] == [
        RECORDS[:2],
        RECORDS[:1],
        [],
        [],
    ]


def test_does_not_overwrite_existing_archives(spark, tmp_path):
    (tmp_path / "earlier.warc.gz").touch()
    with pytest.raises(FileExistsError):
        warc.write_archives(
            spark.createDataFrame([], PAGES), str(tmp_path), datetime.now(UTC)
        )


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_text = generate_text("long", 300_000)
    htmls = [
        None,
        "",
        "é😀\0",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        long_text,
        long_text,
        "A",
        *["a"] * 300,
    ]
    urls = [None, "", "http://x.example/a b\r\nContent-Length: 0", "http://x.example/é"]
    rows = [(n - 2, urls[n % 4], html) for n, html in enumerate(htmls)]
    pages_df = add_edge_cases(spark.createDataFrame(rows, PAGES), "page_id")
    pages_df.coalesce(3).write.parquet(str(tmp_path / "pages.parquet"))
    actual = collect_by_id(queries.archived_pages(spark, str(tmp_path)), "page_id")
    assert actual == expected_captures((page_id, html) for page_id, _, html in rows)


def test_empty_input(spark, tmp_path):
    spark.createDataFrame([], PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).count() == 0


def test_archived_pages_on_sample_data(spark):
    pages = [(row["page_id"], row["html"]) for row in load_sample_rows("pages")]
    assert collect_by_id(
        queries.archived_pages(spark, sample_data_dir()), "page_id"
    ) == expected_captures(pages)
