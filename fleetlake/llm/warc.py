"""Web archives (WARC): writing pages as records and reading archives as a data source.

Writing goes through Spark's own text writer, so it works on any file system
that Spark can write to and a failed task leaves nothing behind. Reading is a
Python data source named ``warc``: each archive file is a partition, headers
are parsed first, and the payload of a record that isn't wanted is skipped
without decoding it.
"""

from __future__ import annotations

import gzip
import io
import posixpath
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from fleetlake.sources.workspace import materialize

#: Columns of the data source and the record header that each one holds.
HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "captured_at": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "content_type": "content-type",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_length long, payload binary"
_ARROW = pa.schema([*((name, pa.string()) for name in HEADERS), ("payload_length", pa.int64()), ("payload", pa.binary())])
BATCH_BYTES = 8 << 20


def read_records(stream: io.BufferedIOBase, wanted: Mapping[str, frozenset[str]], payloads: bool) -> Iterator[dict]:
    """Records of an uncompressed archive whose headers have one of the wanted values.

    For HTTP records the payload is what follows the HTTP headers. A record
    without its payload (a revisit) gives the length that its HTTP headers state.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        headers = _headers(stream)[0]
        left = int(headers["content-length"])
        if any(headers.get(HEADERS[name]) not in values for name, values in wanted.items()):
            _skip(stream, left)
            continue
        row = {name: headers.get(header) for name, header in HEADERS.items()}
        length = left
        if row["content_type"] and row["content_type"].startswith("application/http"):
            http, size = _headers(stream)
            left -= size
            length = int(http.get("content-length", left)) if row["record_type"] == "revisit" else left
        row["payload_length"], row["payload"] = length, None
        if payloads and row["record_type"] != "revisit":
            row["payload"] = stream.read(left)
            if len(row["payload"]) < left:
                raise ValueError(f"record {row['record_id']} ends early")
        else:
            _skip(stream, left)
        yield row


def _headers(stream: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, by lower-case name, and the bytes read."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size


def _skip(stream: io.BufferedIOBase, size: int) -> None:
    while size > 0:
        skipped = len(stream.read(min(size, 1 << 20)))
        if not skipped:
            raise ValueError(f"a record ends early: {size} bytes are missing")
        size -= skipped


class Archive(InputPartition):
    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str]):
        self.uri = options["path"]
        self.payloads = options.get("payloads", "true").lower() == "true"
        self.wanted = {name: frozenset(options[name].split(",")) for name in HEADERS if options.get(name)}

    def partitions(self) -> list[Archive]:
        files, path = fs.FileSystem.from_uri(self.uri)
        found = files.get_file_info(path)
        inside = files.get_file_info(fs.FileSelector(path, recursive=True)) if found.type == fs.FileType.Directory else [found]
        names = sorted(i.path for i in inside if i.type == fs.FileType.File and i.size and not posixpath.basename(i.path).startswith(("_", ".")))
        return [Archive(name) for name in names]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(self.uri)
        with files.open_input_stream(partition.path, compression=None) as raw:
            plain = gzip.open(raw) if partition.path.endswith(".gz") else raw
            rows, size = [], 0
            for row in read_records(io.BufferedReader(plain, 1 << 18), self.wanted, self.payloads):
                rows.append(row)
                size += len(row["payload"] or b"") + 500
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)


class FilteringWarcReader(WarcReader):
    """Also takes over equality filters of the query; needs spark.sql.python.filterPushdown.enabled."""

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            name = f.attribute[0] if isinstance(f, EqualTo | In) and len(f.attribute) == 1 else None
            if name not in HEADERS:
                yield f
                continue
            values = frozenset(f.value if isinstance(f, In) else [f.value])
            self.wanted[name] = values & self.wanted.get(name, values)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(path)`` reads archives, plain or gzipped.

    Options: ``payloads`` (false leaves the payload null and unread), and any
    header column with a comma-separated list of wanted values.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return (FilteringWarcReader if self.options.get("pushdown") == "true" else WarcReader)(self.options)


def read_warc(spark: SparkSession, path: str, payloads: bool = True, **wanted: Iterable[str]) -> DataFrame:
    """Records of the archives under ``path``; ``wanted`` names header columns and their accepted values."""
    spark.dataSource.register(WarcDataSource)
    pushdown = spark.conf.get("spark.sql.python.filterPushdown.enabled", "false")
    options = {name: ",".join(values) for name, values in wanted.items()}
    return spark.read.format("warc").options(payloads=payloads, pushdown=pushdown, **options).load(path)


def base32_sha1(text: F.Column) -> F.Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base 32, as archives state digests."""
    hexadecimal = F.sha1(text)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    text_column: str = "html",
    least_revisit_bytes: int = 0,
    captured_at: str | None = None,
) -> None:
    """Write one record for each page, as gzipped archives in a new folder.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes,
    the one with the largest id is stored as a response and the others as
    revisits, which refer to it and carry no payload. Records are named
    ``<urn:page:ID>``; a null id is the smallest and leaves the name empty.
    A null text is an empty payload, a null address leaves out its header,
    and characters that a header can't hold are written as %20. Repeated rows
    are records of their own.
    """
    moment = captured_at or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(text_column), F.lit(""))
    page = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), html.alias("html"))
    page = page.withColumn("row_key", F.xxhash64("page_id", "html"))
    digests = materialize(page.select("page_id", "row_key", base32_sha1(F.col("html")).alias("digest"), F.octet_length("html").alias("size")), "page-digests")
    shared = digests.where(F.col("size") >= least_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1")
    revisits = (
        digests.where(F.col("size") >= least_revisit_bytes)
        .join(materialize(shared, "shared-payloads"), "digest")
        .where(~F.col("page_id").eqNullSafe(F.col("response_id")))
        .select("row_key", "response_id")
        .distinct()
    )

    def name(column: str) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    def header(field: str, value: F.Column) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{field}: "), value, F.lit("\r\n")), F.lit(""))

    size = F.octet_length("html").cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), size, F.lit("\r\n\r\n"))
    revisit = F.col("response_id").isNotNull()
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        header("WARC-Record-ID", name("page_id")),
        header("WARC-Date", F.lit(moment)),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html")))),
        F.when(revisit, F.concat(header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")), header("WARC-Refers-To", name("response_id")))).otherwise(
            F.lit("")
        ),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
        F.lit("\r\n\r"),  # the writer ends each record with the last line feed
    )
    page.join(revisits, "row_key", "left").select(record.alias("value")).write.option("lineSep", "\n").option("compression", "gzip").text(path)


def with_stored_payloads(records: DataFrame) -> DataFrame:
    """Replace the lengths and digests that records state by those of the payloads that are stored.

    A revisit gets those of the response it refers to, or NULL if ``records``
    don't have it. The payloads themselves are left out.
    """
    payload = F.col("payload")
    found = F.when(payload.isNotNull(), F.struct(F.octet_length(payload).cast("long").alias("length"), F.concat(F.lit("sha1:"), base32_sha1(payload)).alias("digest")))
    measured = materialize(records.withColumn("found", found).drop("payload", "payload_length"), "stored-payloads")
    revisit = F.col("record_type").eqNullSafe("revisit")
    # ids may be repeated, so the stated digest tells which response is meant
    responses = measured.where(~revisit).groupBy(F.col("record_id").alias("refers_to"), "payload_digest").agg(F.min("found").alias("found"))
    revisits = measured.where(revisit).drop("found").join(responses, ["refers_to", "payload_digest"], "left")
    whole = measured.where(~revisit).unionByName(revisits)
    return whole.withColumns({"payload_length": F.col("found.length"), "payload_digest": F.col("found.digest")}).drop("found")


def page_index(records: DataFrame) -> DataFrame:
    """One row for each page record: its id, payload size and digest, and what it refers to."""

    def number(column: str) -> F.Column:
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return records.select(
        number("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
        "target_uri",
    )
