"""Round-trip tests for WARC archives. All pages and archive corruption are synthetic."""

import base64
import gzip
import hashlib
import json
import random

import pytest

from quizmill.llm import warc
from tests.llm.corpus import generate_prose, table
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def record(number, block):
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:{number}>\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_normalise_writes_each_record_as_indexed_gzip_member(spark, tmp_path):
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.0\r\n",
        random.Random(0).randbytes(3 << 20),
        b"last",
    ]
    records = [record(number, block) for number, block in enumerate(blocks)]
    uncompressed = b"".join(records)
    archives = {
        "whole.warc.gz": (gzip.compress(uncompressed), 4),
        "thư mục/_two.warc.gz": (
            gzip.compress(uncompressed[:99]) + gzip.compress(uncompressed[99:]),
            4,
        ),
        "empty.warc.gz": (b"", 0),
        "bad/cut.warc.gz": (gzip.compress(uncompressed)[: 2 << 20], 2),
        "bad/junk.warc.gz": (gzip.compress(records[0] + b"no record"), 1),
        "bad/plain.warc.gz": (uncompressed, 0),
    }
    source = tmp_path / "in 100%"
    target = tmp_path / "out 100%"
    for name, (content, _) in archives.items():
        (source / name).parent.mkdir(parents=True, exist_ok=True)
        (source / name).write_bytes(content)

    for _ in range(2):
        report_df = warc.normalise_archives(spark, str(source), str(target))
        assert_same_rows(
            report_df.selectExpr("archive", "n_records", "error IS NOT NULL"),
            [
                (name, count, name.startswith("bad"))
                for name, (_, count) in archives.items()
            ],
        )
    for name, (_, count) in archives.items():
        content = (target / name).read_bytes()
        index = map(
            json.loads, (target / f"{name}{warc.INDEX_SUFFIX}").read_text().splitlines()
        )
        members = [content[entry["offset"] :][: entry["length"]] for entry in index]
        assert [gzip.decompress(member) for member in members] == records[:count]
        assert b"".join(members) == content

    entries_df = warc.read_index(spark, str(target)).filter(
        "record_id = '<urn:test:3>'"
    )
    assert_same_rows(
        warc.fetch_records(entries_df, str(target)).select("payload"), [(b"last",)] * 2
    )
    with pytest.raises(ValueError, match="separate"):
        warc.normalise_archives(spark, str(source), str(source / "inside"))


def round_trip(pages_df, base_dir, **options):
    monolithic_dir = str(base_dir / "monolithic")
    seekable_dir = str(base_dir / "seekable")
    warc.write_archives(pages_df, monolithic_dir, **options)
    warc.normalise_archives(pages_df.sparkSession, monolithic_dir, seekable_dir)
    records_df = warc.fetch_records(
        warc.read_index(pages_df.sparkSession, seekable_dir), seekable_dir
    )
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return warc.resolve_revisits(records_df).select(*columns)


@pytest.mark.parametrize("min_bytes", [0, 6])
def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path, min_bytes):
    htmls = [
        None,
        "",
        "short",
        "short",
        "é\r\n\r\nWARC/1.1\r\n",
        generate_prose(0, 400_000),
    ]
    htmls += ["<p>é</p>"] * 600
    rows = [(i, f"http://example.org/{i}", html) for i, html in enumerate(htmls)]
    rows += [
        (900, None, "twice"),
        (900, None, "twice"),
        (None, "a\r\nPage-ID: 1", "<p>é</p>"),
    ]
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        max_page_id = max(
            other_id or 0
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "")
        )
        is_revisit = max_page_id != page_id and len(payload) >= min_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = ("revisit", max_page_id) if is_revisit else ("response", None)
        expected.append((page_id, len(payload), digest, *record_fields))
    pages_df = table(spark, rows, PAGES_SCHEMA, ["text", "original", "sha1"])
    assert_same_rows(
        round_trip(pages_df, tmp_path, min_revisit_bytes=min_bytes), expected
    )


def test_empty_input_yields_no_records_and_existing_output_raises(spark, tmp_path):
    assert round_trip(table(spark, [], PAGES_SCHEMA), tmp_path).count() == 0
    with pytest.raises(FileExistsError):
        round_trip(table(spark, [], PAGES_SCHEMA), tmp_path)
