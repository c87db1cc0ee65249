"""Token files: ids at the fewest bits the vocabulary allows, readable from any position.

Layout: the packed ids in blocks of BLOCK ids (the last may be shorter), then
doc_id, a null flag and the end position of each document, then the byte offset
of each block, then the trailer with the counts. Because the width is fixed, a
reader unpacks any range of ids with array operations and reads only its blocks.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sensorline.llm.common import attempt_name, filesystem, staged
from sensorline.llm.tokens import encoded, word_encoder
from sensorline.session import new_run_dir, table_path

MAGIC = b"SLTOKEN1"
TRAILER = "<QQQI8s"  # documents, ids, blocks, bits, magic
BLOCK = 1 << 16
AT_ONCE = 1 << 22  # ids held at a time when a whole file is read


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """ids at bits each, lowest bit first, without gaps."""
    if bits in (8, 16, 32):  # the same layout as the general case
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(spread[:, :bits], bitorder="little").tobytes()


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype(np.uint32)
    flat = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    spread = np.zeros((count, 32), np.uint8)
    spread[:, :bits] = flat
    return np.packbits(spread, axis=1, bitorder="little").view("<u4")[:, 0]


def write_tokens(out, documents: Iterable[tuple[int | None, np.ndarray]], bits: int) -> tuple[int, int]:
    """Writes (doc_id, ids) in their order to the open file out; returns the numbers of documents and ids."""
    names, ends, offsets, waiting, held, total, place = [], [], [], [], 0, 0, 0

    def flush(least: int) -> None:
        nonlocal waiting, held, place
        ids = np.concatenate(waiting) if waiting else np.empty(0, np.uint32)
        whole = len(ids) if least == 1 else len(ids) // BLOCK * BLOCK
        for i in range(0, whole, BLOCK):
            offsets.append(place)
            place += out.write(pack_bits(ids[i:min(i + BLOCK, whole)], bits))
        waiting, held = [ids[whole:]], len(ids) - whole

    for doc_id, ids in documents:
        names.append(doc_id)
        waiting.append(ids)
        total, held = total + len(ids), held + len(ids)
        ends.append(total)
        if held >= 16 * BLOCK:
            flush(BLOCK)
    flush(1)
    out.write(np.array([n or 0 for n in names], "<i8").tobytes())
    out.write(np.array([n is None for n in names], np.uint8).tobytes())
    out.write(np.array(ends, "<u8").tobytes())
    out.write(np.array(offsets, "<u8").tobytes())
    out.write(struct.pack(TRAILER, len(names), total, len(offsets), bits, MAGIC))
    return len(names), total


class TokenFile:
    """Random access to an open token file of size bytes."""

    def __init__(self, source, size: int):
        self.source = source
        n_docs, self.n_ids, n_blocks, self.bits, magic = struct.unpack(
            TRAILER, self.read(size - struct.calcsize(TRAILER), struct.calcsize(TRAILER)))
        if magic != MAGIC:
            raise ValueError("not a token file")
        index = self.read(size - struct.calcsize(TRAILER) - 17 * n_docs - 8 * n_blocks, 17 * n_docs + 8 * n_blocks)
        missing = np.frombuffer(index, np.uint8, n_docs, 8 * n_docs)
        self.doc_ids = [None if gone else name for name, gone in zip(np.frombuffer(index, "<i8", n_docs).tolist(), missing)]
        self.ends = np.frombuffer(index, "<u8", n_docs, 9 * n_docs).astype(np.int64)
        self.offsets = np.frombuffer(index, "<u8", n_blocks, 17 * n_docs)

    def read(self, at: int, count: int) -> bytes:
        self.source.seek(at)
        return self.source.read(count)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids at positions [first, last), from the blocks that hold them."""
        if first >= last:
            return np.empty(0, np.uint32)
        a, b = first // BLOCK, (last - 1) // BLOCK
        count = min((b + 1) * BLOCK, self.n_ids) - a * BLOCK
        data = self.read(int(self.offsets[a]), -(-count * self.bits // 8))
        return unpack_bits(data, self.bits, count)[first - a * BLOCK:last - a * BLOCK]

    def documents(self) -> Iterator[tuple[int | None, int, int, int]]:
        """(doc_id, first position, ids, CRC-32 of the ids as 32-bit integers) of each document."""
        held, at, start = np.empty(0, np.uint32), 0, 0
        for doc_id, end in zip(self.doc_ids, self.ends.tolist()):
            crc, place = 0, start
            while place < end:
                if place >= at + len(held):
                    held, at = self.ids(place, min(place + AT_ONCE, self.n_ids)), place
                part = held[place - at:end - at]
                crc = zlib.crc32(part.astype("<u4").tobytes(), crc)
                place += len(part)
            yield doc_id, start, end - start, crc
            start = end


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encodes docs (doc_id bigint, text) into token files under folder, in ascending doc_id order.

    A document is its ids followed by end_id; a null text has end_id alone, a
    null doc_id comes first, repeated rows are all written. Returns the written
    manifest: part (order of the files), file, n_docs, n_ids and start, the ids
    in all files before. Only files in the manifest count: what a lost task
    left behind is never read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        bits = max(end_id, word_encoder(tokenizer).vocabulary - 1).bit_length()
        fs, root = filesystem(folder)
        fs.create_dir(root)
        name = attempt_name("tokens", ".bin")
        with fs.open_output_stream(f"{root}/{name}") as out:
            n_docs, n_ids = write_tokens(out, encoded(chain([first], batches), tokenizer, end_id), bits)
        yield pa.RecordBatch.from_pydict(
            {"part": [TaskContext.get().partitionId()], "file": [f"{folder}/{name}"], "n_docs": [n_docs], "n_ids": [n_ids]})

    files = staged(
        docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(write, "part bigint, file string, n_docs bigint, n_ids bigint"),
        "token-manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document, read back from the files of manifest."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, path = filesystem(row["file"])
                with fs.open_input_file(path) as source:
                    found = [(d, row["start"] + s, n, crc) for d, s, n, crc in TokenFile(source, source.size()).documents()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return manifest.select("file", "start").repartition(max(1, manifest.count())) \
        .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenized_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents written as token files and read back: where each one's ids lie, and their checksum."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return read_token_files(write_token_files(docs, tokenizer, 2, new_run_dir(spark, "tokens")))
