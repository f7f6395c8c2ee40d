"""Write WARC archives, normalise their compression, and read records by index.

An archive compressed as a single gzip stream is not splittable. `normalise_archives` decompresses
it once, rewrites every record as its own gzip member and stores the member offsets in a sidecar
index. Any task can then fetch any record with one ranged read.

Tasks stream these files through Arrow, so folders must be on storage that Arrow can access from
every executor: a shared mount, HDFS, S3 or GCS.
"""

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    struct,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.llm import arrays, warc_format
from tidemark.llm.frames import deduplicate_by_id, salted_join, sha256, materialise
from tidemark.storage import Folder

INDEX_SUFFIX = ".index.jsonl"

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_WBITS = 31

_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
_REPORT_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "damage": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of the payload, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(
    pages: DataFrame, target: str, captured_at: datetime, level: int = 1
) -> None:
    """Write one record per page (`page_id`, `url`, `html`), as one whole-file gzip stream per task.

    Pages are deduplicated by payload: the largest id is written as a response and the others as
    revisits of it. The id is stored in the `Page-ID` header. Null HTML becomes an empty payload, a
    null URL becomes `about:blank`, and spaces and control characters in URLs are percent-encoded.
    Rows with a null id are dropped, duplicate ids are written once, other columns are ignored, and
    empty input produces an empty folder. `target` must be new or empty.
    """
    folder = _prepare_output_folder(pages.sparkSession, target)
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    pages = deduplicate_by_id(pages.select("page_id", "url", payload), "page_id")
    digests = materialise(
        pages.select("page_id", "url", sha256("payload").alias("digest"))
    )
    responses = (
        digests.groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("response"), count("*").alias("pages")
        )
        .where("pages > 1")
    )
    revisits = materialise(
        salted_join(digests.drop("url"), responses, "digest", ["page_id"])
        .where("page_id <> response.page_id")
        .select("page_id", "response")
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(_write_archive, folder=folder, date=date, level=level)
    archives = pages.join(revisits, "page_id", "left").mapInArrow(
        write_partition, "archive string"
    )
    archives.write.format("noop").mode("append").save()


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite each `.warc` and `.warc.gz` file in a folder with one gzip member per record.

    Headers and blocks are preserved byte for byte. `target` must be new or empty. Each archive gets
    a sidecar index with one JSON line per record, including its `offset` and `length`. A task holds
    one compressed record in memory at a time, and task retries are idempotent.

    Returns `records`, `bytes` and `damage` per `archive`. For a truncated or corrupt file, complete
    records before the error are kept and `damage` holds the error message; otherwise it is null.
    An empty file produces an empty archive, and an empty folder produces no rows.
    """
    source = Folder(spark, source).qualified_path
    target = _prepare_output_folder(spark, target)
    files = spark.read.load(source, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    filenames = files.select(substring_index("path", "/", -1).alias("name"))
    normalise_partition = partial(
        _normalise_files, source=source, target=target, level=level
    )
    return materialise(
        filenames.mapInArrow(normalise_partition, from_arrow_schema(_REPORT_SCHEMA))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's record index: `archive`, `offset`, `length`, type, id, `url`."""
    return spark.read.json(
        folder, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_records(
    spark: SparkSession, folder: str, predicate: Column | str = "true"
) -> DataFrame:
    """Read only the records whose index entries match `predicate`.

    Returns each record's location, `record_type`, `headers` keyed by lower-case name, `payload`
    (the block without its HTTP headers) and the `payload_digest` computed from that payload.
    Revisit records have an empty payload.
    """
    entries = (
        read_index(spark, folder).where(predicate).select("archive", "offset", "length")
    )
    fetch_partition = partial(
        _fetch_records, folder=Folder(spark, folder).qualified_path
    )
    return entries.mapInArrow(fetch_partition, from_arrow_schema(_RECORD_SCHEMA))


def list_captures(records: DataFrame) -> DataFrame:
    """Return payload metadata for each response and revisit, resolving revisits to their response.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` (the page id
    of a revisit's response). If that response is missing from `records`, `payload_bytes`,
    `payload_digest` and `refers_to` are null.
    """
    headers = col("headers")
    captures = materialise(
        records.select(
            headers["page-id"].try_cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            "payload_digest",
            "record_type",
            coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response_id"
            ),
        )
    )
    responses = captures.where("record_type = 'response'")
    revisits = salted_join(
        captures.where("record_type = 'revisit'").select(
            "page_id", "record_type", "response_id"
        ),
        responses.drop("record_type").withColumnRenamed("page_id", "refers_to"),
        "response_id",
        ["page_id"],
        "left",
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("response_id")


def _prepare_output_folder(spark: SparkSession, path: str) -> str:
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder.qualified_path


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in arrays.slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    with warc_format.create_file(f"{folder}/{name}") as archive:
        for page in chain([first_page], pages):
            archive.write(compressor.compress(_format_page_record(page, date)))
        archive.write(compressor.flush())
    yield pa.record_batch({"archive": [name]})


def _format_page_record(page: dict, date: str) -> bytes:
    def encode_uri(row: dict) -> str:
        return re.sub(
            r"[\x00-\x20\x7f]", lambda m: quote(m[0]), row["url"] or "about:blank"
        )

    def make_record_id(row: dict) -> str:
        name = f"{encode_uri(row)} {row['page_id']} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    payload = page["payload"]
    response = page["response"]
    fields = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": response and _REVISIT_PROFILE,
        "WARC-Refers-To": response and make_record_id(response),
        "WARC-Refers-To-Target-URI": response and encode_uri(response),
        "WARC-Refers-To-Date": response and date,
        "Page-ID": str(page["page_id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    return warc_format.format_record(
        fields, http_header if response else http_header + payload
    )


def _normalise_files(
    batches: Iterator[pa.RecordBatch], source: str, target: str, level: int
) -> Iterator[pa.RecordBatch]:
    for name in (name for batch in batches for name in batch["name"].to_pylist()):
        # Add `.plain` so an uncompressed file cannot collide with a `.warc.gz` of the same name.
        new_name = (
            name
            if name.endswith(".gz")
            else f"{name.removesuffix('.warc')}.plain.warc.gz"
        )
        report = {"archive": new_name, "records": 0, "bytes": 0, "damage": None}
        with (
            warc_format.create_file(f"{target}/{new_name}{INDEX_SUFFIX}") as index,
            warc_format.create_file(f"{target}/{new_name}") as archive,
        ):
            try:
                for fields, member in _iter_gzip_members(f"{source}/{name}", level):
                    entry = {
                        "archive": new_name,
                        "offset": report["bytes"],
                        "length": len(member),
                        "record_type": fields.get("warc-type"),
                        "record_id": fields.get("warc-record-id"),
                        "url": fields.get("warc-target-uri"),
                    }
                    archive.write(member)
                    index.write(json.dumps(entry).encode() + b"\n")
                    report["records"] += 1
                    report["bytes"] += len(member)
            except (
                warc_format.CorruptArchiveError,
                gzip.BadGzipFile,
                zlib.error,
                EOFError,
            ) as error:
                report["damage"] = str(error)
        yield pa.RecordBatch.from_pylist([report], _REPORT_SCHEMA)


def _iter_gzip_members(uri: str, level: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Decompress a file once and yield each record's header fields and recompressed gzip member."""
    with warc_format.inflate(uri) as stream:
        while header := warc_format.read_header(stream):
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            block = warc_format.read_block(stream, header.length)
            parts = chain([header.raw], block, [warc_format.END_OF_RECORD])
            yield header.fields, b"".join(
                [*map(compressor.compress, parts), compressor.flush()]
            )


def _fetch_records(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    records, buffered_bytes = [], 0
    for name, archive_entries in groupby(entries, itemgetter("archive")):
        with warc_format.open_file(f"{folder}/{name}") as archive:
            for entry in archive_entries:
                member = archive.read_at(entry["length"], entry["offset"])
                record = zlib.decompress(member, _GZIP_WBITS)
                records.append(entry | _parse_record(record))
                if (
                    buffered_bytes := buffered_bytes + len(record)
                ) >= 8 * arrays.SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    header = warc_format.read_header(stream)
    payload = stream.read(header.length)
    if header.fields.get("content-type", "").startswith("application/http"):
        http_header_end = re.search(rb"\r?\n\r?\n", payload)
        payload = payload[http_header_end.end() :] if http_header_end else b""
    return {
        "record_type": header.fields.get("warc-type"),
        "headers": header.fields,
        "payload": payload,
        "payload_digest": payload_digest(payload),
    }
