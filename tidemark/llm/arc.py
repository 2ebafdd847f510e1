"""Conversion of legacy ARC archives to WARC files.

An ARC file opens with a version block that names the fields of its header
lines; each record is such a line, as many bytes as the line declares, and a
line feed.  The converter derives what WARC asks for and ARC lacks: record
identifiers, timestamps, types and digests.  Payloads that repeat are written
once; further records with the same payload become revisits of the first.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "record_id string, url string, date string, mime string, http binary, payload binary, digest string, problem string"
SPREAD = 16  # groups among which the records of one payload are dealt out
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def unpacked(content: bytes) -> bytes:
    """The bytes of a file, whether it is gzipped (in one or more members) or not."""
    if content[:2] != b"\x1f\x8b":
        return content
    out = []
    with gzip.open(io.BytesIO(content)) as file:
        try:
            while part := file.read(1 << 20):
                out.append(part)
        except (EOFError, OSError, zlib.error):  # cut off or damaged: what comes before is kept
            pass
    return b"".join(out)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers and payload of a record's block; without headers all is payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, _, payload = block.partition(b"\r\n\r\n")
    return head + b"\r\n\r\n", payload


def parse_arc(name: str, content: bytes) -> Iterator[tuple]:
    """The records of an ARC file of version 1 or 2; an unreadable one is a ValueError."""
    at, fields = 0, []
    while at < len(content):
        if content[at:at + 1] == b"\n":
            at += 1
            continue
        line_end = content.find(b"\n", at)
        if line_end < 0 or not at and not content.startswith(b"filedesc://"):
            raise ValueError(f"{name}: no header line at byte {at}")
        line = content[at:line_end].decode("utf-8", "replace")
        size = int(line.rsplit(" ", 1)[1])
        block = content[line_end + 1:line_end + 1 + size]
        if len(block) < size:
            raise ValueError(f"{name}: record at byte {at} ends early")
        if line.startswith("filedesc://"):
            version, names = block.decode().split("\n")[:2]
            if version.split(" ")[0] not in ("1", "2"):
                raise ValueError(f"{name}: unknown ARC version {version}")
            fields = names.split(" ")
        else:
            # Only the address may hold spaces, so the other fields are taken from the right.
            known = dict(zip(fields, line.rsplit(" ", len(fields) - 1)))
            http, payload = split_http(block)
            d = known["Archive-date"].ljust(14, "0")
            record = uuid.UUID(bytes=hashlib.sha256(f"{name}:{at}".encode()).digest()[:16], version=5)
            yield (f"urn:uuid:{record}", known["URL"], f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
                   known["Content-type"], http, payload, hashlib.sha256(payload).hexdigest(), None)
        at = line_end + 1 + size


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a WARC file."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in content[at:end].decode().split("\r\n")[1:])
        size = int(headers["Content-Length"])
        yield headers, content[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files (plain or gzipped, whatever their names) below ``path``.

    Where a file is cut off or isn't an archive, its records up to there are kept and
    one more row tells the ``problem``.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows = []
                try:
                    for row in parse_arc(name.rsplit("/", 1)[-1], unpacked(content)):
                        rows.append(row)
                except (ValueError, KeyError, IndexError) as error:
                    rows.append((None,) * 7 + (str(error),))
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    columns = [x.split()[0] for x in RECORD.split(", ")]
    return files(spark, path).mapInPandas(parse, RECORD)


def with_revisits(records: DataFrame, rank: Column, least_bytes: int = 100) -> DataFrame:
    """Adds ``refers_to``: the lowest-ranking record with the same payload, if that is another one.

    Payloads under ``least_bytes`` are always kept.  Null ranks come last and
    equal ranks are told apart by record id, so exactly one record keeps a payload.
    """
    place, group = F.struct(rank.isNull(), rank, F.col("record_id")), F.pmod(F.xxhash64("record_id"), F.lit(SPREAD)).alias("group")
    firsts = (records.filter(F.octet_length("payload") >= least_bytes).groupBy("digest")
              .agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
              .select("digest", F.col("first.record_id").alias("first"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("group")))
    return (records.select("*", group).join(firsts, ["digest", "group"], "left")
            .withColumn("refers_to", F.when(F.col("first") != F.col("record_id"), F.col("first"))).drop("first", "group"))


def write_warc(records: DataFrame, path: str) -> None:
    """Writes records as gzipped WARC files; a revisit keeps its HTTP headers but not its payload."""
    again, http = F.col("refers_to").isNotNull(), F.octet_length("http") > 0
    block = F.when(again, F.col("http")).otherwise(F.concat("http", "payload"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").when(http, "response").otherwise("resource")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Date", F.col("date")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(again, F.concat(line("WARC-Profile", F.lit(REVISIT_PROFILE)),
                               line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))))).otherwise(""),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("mime"))),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    # A text file takes any bytes, and its line separator is what ends a WARC record.
    (records.select(F.concat(head.cast("binary"), block).cast("string").alias("record"))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", 10_000).option("compression", "gzip").text(path))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, record_type, refers_to, http, payload_bytes, payload_digest) of all WARC files below ``path``.

    The digest is computed from the payload itself; revisits, which have none, get
    size and digest from the record they refer to.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for headers, block in parse_warc(unpacked(content)):
                    http, payload = split_http(block)
                    own = "WARC-Refers-To" not in headers
                    rows.append((headers["WARC-Record-ID"][1:-1], headers["WARC-Type"], headers.get("WARC-Refers-To", "<>")[1:-1] or None,
                                 http, len(payload) if own else None, hashlib.sha256(payload).hexdigest() if own else None))
                if rows:
                    yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})

    schema = "record_id string, record_type string, refers_to string, http binary, payload_bytes bigint, payload_digest string"
    columns = [x.split()[0] for x in schema.split(", ")]
    return files(spark, path).mapInPandas(parse, schema)


def http_number(header: str) -> Column:
    """A whole number from the HTTP headers; null if there is none."""
    return F.regexp_extract(F.col("http").cast("string"), rf"(?i)\r\n{header}: (-?\d+)\r\n", 1).try_cast("bigint")


def convert(spark: SparkSession, archives: str, path: str, key_header: str) -> DataFrame:
    """Converts the ARC files below ``archives`` to WARC files below ``path`` and reports on those.

    Returns per record: ``key`` (a number in the HTTP header ``key_header``), ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to``, the key of the record that a revisit
    refers to.  Of equal payloads the record with the smallest key keeps it.  Problems that
    ``read_arc`` finds don't stop the conversion of the rest.
    """
    write_warc(with_revisits(read_arc(spark, archives).filter("problem is null"), http_number(key_header)), path)
    found = read_warc(spark, path).withColumn("key", http_number(key_header)).drop("http")
    revisits = found.filter("refers_to is not null").select("key", "record_type", F.col("refers_to").alias("record_id"))
    firsts = found.select("record_id", "payload_bytes", "payload_digest", F.col("key").alias("refers_to"))
    out = ["key", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (found.filter("refers_to is null").select(*out)
            .unionByName(revisits.join(firsts, "record_id").select(*out)))
