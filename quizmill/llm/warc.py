"""Write pages as WARC files, make archives seekable, and read records by offset.

An archive gzipped as a single stream is not splittable: one task must read it from the start.
Normalisation decompresses it once, rewrites each record as a separate gzip member, and writes a
sidecar offset index. Any number of tasks can then fetch its records by random access.
"""

import gzip
import hashlib
import io
import json
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import chain, groupby
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quizmill.llm import warc_format
from quizmill.llm.frames import limit_arrow_batch_size, materialize, text_bytes
from quizmill.llm.sieve import join_with_prefilter
from quizmill.llm.warc_format import (
    CHUNK_BYTES,
    encode_base32,
    compress_gzip_member,
    read_records,
    make_record_id,
)
from quizmill.llm.words import split_text_batches
from quizmill.operators.skew import salted_join
from quizmill.sources.folders import Folder
from quizmill.sources.trees import list_files, open_tree

ARCHIVE_NAME_PATTERN = r".*\.warc\.gz"
INDEX_SUFFIX = ".index.jsonl"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_BATCH_BYTES = 8 << 20

_REPORT_SCHEMA = (
    "archive string, n_records long, source_bytes long, target_bytes long, error string"
)
_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
_RECORD_SCHEMA = (
    f"{_INDEX_SCHEMA}, page_id long, refers_to_record string, payload binary, payload_bytes long,"
    " payload_digest string"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 1,
) -> DataFrame:
    """Write one record per page (page_id, url, html) to a new folder and return the archive names.

    Each task writes one archive as a single gzip stream. Pages with identical html of at least
    ``min_revisit_bytes`` are deduplicated: the one with the largest id becomes a response record
    and the others become revisit records that refer to it.

    Null html is written as an empty payload and a null URL as ``about:blank``. Duplicate rows each
    get a record, and null ids sort lowest. A page is always a single record, which must fit in task
    memory. Extra columns are ignored, and empty input produces no archives.
    """
    root = Folder(pages.sparkSession, folder)
    if root.has("."):
        raise FileExistsError(f"{folder} exists already")
    uri = root.create().uri()
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            page for batch in split_text_batches(batches) for page in batch.to_pylist()
        )
        records = (_serialize_page_record(page, warc_date) for page in rows)
        if first_record := next(records, None):
            filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
            with _atomic_write(open_tree(uri), filename) as file:
                file.writelines(
                    compress_gzip_member(chain([first_record], records), level)
                )
            yield pa.record_batch({"archive": [filename]})

    records_df = _mark_revisits(limit_arrow_batch_size(pages), min_revisit_bytes)
    return materialize(
        records_df.mapInArrow(write_partition, "archive string"), "archives"
    )


def _mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages with their payload as ``text``, or for revisits the ``original`` page's id."""
    payloads_df = pages.select(
        F.col("page_id").cast("long"), "url", text_bytes("html").alias("text")
    )
    payloads_df = payloads_df.withColumns(
        {"sha1": F.sha1("text"), "n_bytes": F.length("text")}
    )
    payloads_df = payloads_df.withColumn(
        "page_key", F.concat_ws(":", "page_id", F.xxhash64("text"))
    )
    digests_df = payloads_df.where(F.col("n_bytes") >= min_bytes).select(
        "page_id", "page_key", "sha1"
    )
    digests_df = materialize(digests_df, "payloads")
    digest_counts_df = digests_df.groupBy("sha1").agg(
        F.count("*").alias("n_pages"), F.max("page_id").alias("original")
    )
    revisits_df = materialize(
        salted_join(
            digests_df,
            digest_counts_df.where("n_pages > 1"),
            "sha1",
            "n_pages",
            "page_key",
        )
        .where("NOT page_id <=> original")
        .select("page_key", "original")
        .distinct(),
        "revisits",
    )
    marked_df = join_with_prefilter(payloads_df, revisits_df, "page_key", "left")
    return marked_df.withColumn("text", F.expr("if(original IS NULL, text, X'')")).drop(
        "page_key"
    )


def _serialize_page_record(page: dict, warc_date: str) -> bytes:
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", page["url"] or ""
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(f"page:{page['page_id']}:{page['sha1']}"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": f"sha1:{encode_base32(bytes.fromhex(page['sha1']))}",
        "Page-ID": page["page_id"],
    }
    if page["original"] is not None:
        fields["WARC-Type"] = "revisit"
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(
            f"page:{page['original']}:{page['sha1']}"
        )
    return warc_format.build_http_record(fields, page["text"], page["n_bytes"])


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 3
) -> DataFrame:
    """Rewrite each ``*.warc.gz`` under ``source`` with one gzip member per record; return a report.

    The output has the same relative path under ``target``, with a sidecar JSON Lines index holding
    archive, offset, length, record_type, record_id and url for each record. Record bytes and order
    are preserved. Archives are streamed with one compressed record in memory at a time, regardless
    of the source's gzip member boundaries.

    The report has archive, n_records, source_bytes, target_bytes and error. For a corrupt archive,
    error is set and the complete records before the corruption are indexed. An empty archive gets
    an empty index.
    """
    source_uri = Folder(spark, source).uri()
    target_uri = Folder(spark, target).uri()
    if f"{target_uri}/".startswith(f"{source_uri}/") or source_uri.startswith(
        f"{target_uri}/"
    ):
        raise ValueError("source and target must be separate folders")
    Folder(spark, target).create()
    schema = to_arrow_schema(StructType.fromDDL(_REPORT_SCHEMA))

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            report = _normalise_archive(
                open_tree(source_uri), open_tree(target_uri), file["path"], level
            )
            yield pa.RecordBatch.from_pylist(
                [{**report, "source_bytes": file["length"]}], schema
            )

    archives_df = _distribute_files(spark, source, ARCHIVE_NAME_PATTERN)
    return materialize(
        archives_df.mapInArrow(normalise_partition, _REPORT_SCHEMA), "normalised"
    )


def _normalise_archive(
    source_fs: fs.FileSystem, target_fs: fs.FileSystem, path: str, level: int
) -> dict:
    n_records, offset, error = 0, 0, None
    with (
        source_fs.open_input_stream(path, compression=None) as compressed,
        _atomic_write(target_fs, path + INDEX_SUFFIX) as index,
        _atomic_write(target_fs, path) as archive,
    ):
        try:
            for record in read_records(gzip.GzipFile(fileobj=compressed, mode="rb")):
                # Buffer each member before writing, so corrupt input cannot leave a partial member.
                length = archive.write(
                    b"".join(compress_gzip_member(record.pieces(), level))
                )
                entry = {
                    "archive": path,
                    "offset": offset,
                    "length": length,
                    "record_type": record.fields.get("warc-type"),
                    "record_id": record.fields.get("warc-record-id"),
                    "url": record.fields.get("warc-target-uri"),
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                n_records, offset = n_records + 1, offset + length
        except warc_format.CORRUPTION_ERRORS as exc:
            error = str(exc)
    return {
        "archive": path,
        "n_records": n_records,
        "target_bytes": offset,
        "error": error,
    }


@contextmanager
def _atomic_write(tree: fs.FileSystem, path: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and move it into place on success, so task retries are safe."""
    folder = posixpath.dirname(path)
    if folder:
        tree.create_dir(folder)
    temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.draft")
    with io.BufferedWriter(
        tree.open_output_stream(temp_path, compression=None), CHUNK_BYTES
    ) as file:
        yield file
    tree.move(temp_path, path)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index entries of all normalised archives under a folder.

    Duplicate records have one entry per occurrence, and missing headers are null. A folder with no
    archives returns an empty DataFrame.
    """
    uri = Folder(spark, folder).uri()
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with io.BufferedReader(open_tree(uri).open_input_stream(path)) as index:
                while lines := index.readlines(CHUNK_BYTES):
                    yield pa.RecordBatch.from_pylist(
                        list(map(json.loads, lines)), schema
                    )

    return _distribute_files(spark, folder, f".*{re.escape(INDEX_SUFFIX)}").mapInArrow(
        read_partition, _INDEX_SCHEMA
    )


def _distribute_files(spark: SparkSession, folder: str, name_pattern: str) -> DataFrame:
    files_df = list_files(spark, folder, name_pattern)
    return files_df.repartition(max(files_df.count(), 1))


def fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by the given index entries, seeking to each offset.

    Adds page_id, refers_to_record, and the stored payload with its size and base32 SHA-1. Duplicate
    entries are each read, and missing headers are null. Records are read in full regardless of
    size. Extra columns are ignored, and empty input gives empty output.
    """
    uri = Folder(entries.sparkSession, folder).uri()
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_entries = (entry for batch in batches for entry in batch.to_pylist())
        buffer, buffered_bytes = [], 0
        for path, archive_entries in groupby(
            index_entries, lambda entry: entry["archive"]
        ):
            with open_tree(uri).open_input_file(path) as archive:
                for entry in archive_entries:
                    member = archive.read_at(entry["length"], entry["offset"])
                    buffer.append(entry | _parse_gzip_member(member))
                    buffered_bytes += entry["length"] + buffer[-1]["payload_bytes"]
                    if buffered_bytes >= _MAX_BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return entries.select(StructType.fromDDL(_INDEX_SCHEMA).names).mapInArrow(
        fetch_partition, _RECORD_SCHEMA
    )


def _parse_gzip_member(member: bytes) -> dict:
    record = next(read_records(io.BytesIO(gzip.decompress(member))))
    payload = warc_format.extract_payload(record)
    page_id = record.fields.get("page-id", "")
    return {
        "page_id": int(page_id) if re.fullmatch("-?[0-9]{1,19}", page_id) else None,
        "refers_to_record": record.fields.get("warc-refers-to"),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": encode_base32(hashlib.sha1(payload).digest()),
    }


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Enrich revisits with their response's payload_bytes, payload_digest and page_id (refers_to).

    All three are null if the response is not in ``records``. The payload column is dropped.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    join_key = F.when(is_revisit, F.col("refers_to_record")).otherwise(
        F.col("record_id")
    )
    records = materialize(
        records.drop("payload").withColumn("holder", join_key), "records"
    )
    original = F.when(
        ~is_revisit, F.struct("page_id", "payload_bytes", "payload_digest")
    )
    responses_df = records.groupBy("holder").agg(
        F.count_if(is_revisit).alias("n_revisits"), F.max(original).alias("original")
    )
    revisited_df = responses_df.where("n_revisits > 0")
    revisits_df = salted_join(
        records.where(is_revisit),
        revisited_df,
        "holder",
        "n_revisits",
        "offset",
        "left",
    ).withColumns(
        {
            "payload_bytes": F.col("original.payload_bytes"),
            "payload_digest": F.col("original.payload_digest"),
            "refers_to": F.col("original.page_id"),
        }
    )
    non_revisits_df = records.where(~is_revisit).withColumn(
        "refers_to", F.lit(None).cast("long")
    )
    return non_revisits_df.unionByName(revisits_df.drop("n_revisits", "original")).drop(
        "holder"
    )
