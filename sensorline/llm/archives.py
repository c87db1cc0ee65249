"""Conversion of legacy ARC web archives to WARC 1.1, with revisit records for repeated payloads.

An ARC file opens with a version record; its version says which fields each
header line has, and the last field is the length of what follows. The converter
first indexes every record, decides across all files which payloads are repeats,
then rewrites each file. Payloads never move between executors.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sensorline.llm.common import attempt_name, filesystem, staged

#: Header fields after the URL, by ARC version; the URL may hold spaces, so lines are read from the right.
FIELDS = {
    "1": ("ip", "date", "content_type", "length"),
    "2": ("ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
MIN_PAYLOAD = 100  # smaller payloads are never revisits
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_DDL = "file string, ordinal bigint, rank bigint, date string, uri string, digest string, payload_bytes bigint"
RECORD_DDL = ("record_id string, record_type string, target_uri string, date string, rank bigint, "
              "payload_bytes bigint, payload_digest string, refers_to string")


def arc_records(source) -> Iterator[tuple[dict, bytes]]:
    """(header, content) of each record of an open, uncompressed ARC stream, the version record first."""
    version = None
    while line := source.readline():
        if line == b"\n":
            continue
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        length = int(text.rsplit(" ", 1)[1])
        content = source.read(length)
        if len(content) != length:
            raise EOFError(f"record is cut off: {text}")
        version = version or content.split(b" ", 1)[0].decode()
        # The version record of either version may have the short form.
        fields = FIELDS[version] if text.count(" ") >= len(FIELDS[version]) else FIELDS["1"]
        url, *values = text.rsplit(" ", len(fields))
        yield dict(zip(fields, values)) | {"url": url}, content


def open_arc(file: str):
    fs, path = filesystem(file)
    raw = fs.open_input_file(path)
    return gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw)


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """(headers with their blank line, payload); without HTTP headers everything is payload."""
    end = content.find(b"\r\n\r\n")
    return (content[:end + 4], content[end + 4:]) if content.startswith(b"HTTP/") and end >= 0 else (b"", content)


def header_number(headers: bytes, name: str | None) -> int | None:
    for line in headers.split(b"\r\n") if name else ():
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return int(value)
    return None


def record_name(file: str, ordinal: int) -> str:
    """The identifier of a record: the same each time its file is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file.rsplit('/', 1)[-1]}#{ordinal}')}>"


def iso_date(date: str) -> str:
    """ARC's 14 digits (or fewer) as WARC writes them."""
    filled = date + "00000101000000"[len(date):]
    return datetime.strptime(filled, "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def warc_record(fields: dict[str, str], block: bytes) -> bytes:
    """One compressed WARC record."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    record = b"WARC/1.1\r\n" + lines.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"
    return gzip.compress(record, 6, mtime=0)


def converted(file: str, repeats: dict[int, dict]) -> Iterator[bytes]:
    """The WARC records of one ARC file; repeats has the first copy of each record that repeats a payload."""
    with open_arc(file) as source:
        for ordinal, (header, content) in enumerate(arc_records(source)):
            http, payload = split_http(content)
            first = repeats.get(ordinal)
            kind = "warcinfo" if not ordinal else "revisit" if first else "response" if http else "resource"
            block = http if first else content
            fields = {"WARC-Type": kind, "WARC-Record-ID": record_name(file, ordinal), "WARC-Date": iso_date(header["date"])}
            if ordinal:
                fields |= {
                    "WARC-Target-URI": header["url"], "WARC-IP-Address": header["ip"],
                    "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
                    "WARC-Payload-Length": str(len(payload)),
                }
            if first:
                fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": record_name(first["file"], first["ordinal"]),
                           "WARC-Refers-To-Target-URI": first["uri"], "WARC-Refers-To-Date": iso_date(first["date"])}
            fields |= {"WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
                       "Content-Type": "application/http; msgtype=response" if http else header["content_type"]}
            yield warc_record(fields, block)


def convert_archives(files: DataFrame, folder: str, rank_header: str | None = None) -> DataFrame:
    """Converts the ARC files (one column, file) to WARC files under folder; returns their written list.

    Of records with equal payloads of MIN_PAYLOAD bytes or more one stays whole
    and the others become revisits of it: the one with the smallest number in the
    HTTP header rank_header (none: last), then the earliest. Both versions of ARC
    are read, compressed or not. An empty list of files gives an empty list.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (name for batch in batches for name in batch["file"].to_pylist()):
            rows = []
            with open_arc(file) as source:
                for ordinal, (header, content) in enumerate(arc_records(source)):
                    http, payload = split_http(content)
                    rows.append((file, ordinal, header_number(http, rank_header), header["date"], header["url"],
                                 hashlib.sha256(payload).hexdigest(), len(payload)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) if i not in (1, 2, 6) else pa.array(c, pa.int64()) for i, c in enumerate(zip(*rows))],
                names=["file", "ordinal", "rank", "date", "uri", "digest", "payload_bytes"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            fs, root = filesystem(folder)
            fs.create_dir(root)
            name = attempt_name("converted", ".warc.gz")
            with fs.open_output_stream(f"{root}/{name}", compression=None) as out:
                for record in converted(row["file"], {r["ordinal"]: r["first"] for r in row["repeats"] or ()}):
                    out.write(record)
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"]})

    count = max(1, files.count())
    records = staged(files.repartition(count).mapInArrow(index, INDEX_DDL), "archive-index").filter("ordinal > 0")
    large = records.filter(F.col("payload_bytes") >= MIN_PAYLOAD)
    ranked = F.struct(F.col("rank").isNull(), "rank", "date", "uri", "file", "ordinal")
    firsts = large.groupBy("digest").agg(F.min(ranked).alias("first"), F.count("*").alias("n")).filter("n > 1")
    repeats = (
        large.join(firsts, "digest").filter("file != first.file OR ordinal != first.ordinal")
        .groupBy("file").agg(F.collect_list(F.struct("ordinal", "first")).alias("repeats"))
    )
    return staged(files.join(repeats, "file", "left").repartition(count).mapInArrow(write, "file string"), "archives")


def read_archives(files: DataFrame, rank_header: str | None = None) -> DataFrame:
    """One row for each record, but for warcinfo, of the WARC files (one column, file)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (name for batch in batches for name in batch["file"].to_pylist()):
            fs, path = filesystem(file)
            rows = []
            with gzip.GzipFile(fileobj=fs.open_input_file(path)) as source:
                while line := source.readline():
                    if not line.startswith(b"WARC/"):
                        continue
                    fields = {}
                    while (line := source.readline()) != b"\r\n":
                        name, _, value = line.decode().partition(": ")
                        fields[name] = value.rstrip("\r\n")
                    http, payload = split_http(source.read(int(fields["Content-Length"])))
                    if fields["WARC-Type"] == "warcinfo":
                        continue
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    if fields["WARC-Type"] != "revisit" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
                    rows.append((fields["WARC-Record-ID"], fields["WARC-Type"], fields["WARC-Target-URI"], fields["WARC-Date"],
                                 header_number(http, rank_header), int(fields["WARC-Payload-Length"]), digest,
                                 fields.get("WARC-Refers-To")))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64() if i in (4, 5) else pa.string()) for i, c in enumerate(zip(*rows))],
                    names=["record_id", "record_type", "target_uri", "date", "rank", "payload_bytes", "payload_digest", "refers_to"])

    return files.repartition(max(1, files.count())).mapInArrow(read, RECORD_DDL)
