"""Packing documents into fixed-length training sequences by harmonic classes.

Class k holds pieces of up to capacity / k tokens, and k of them fill a
sequence. Documents are cut so that pieces nearly reach their class's size.
Each task fills its own sequences, so nothing is shuffled.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from sensorline.llm.tokens import encoded
from sensorline.session import table_path

CAPACITY = 4096
SLACK = 128  # a piece may fall short of its class's size by this part of it, or by 4 tokens
ROWS = 20_000

PIECES = pa.schema([(name, pa.int64()) for name in (
    "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])
PIECES_DDL = ", ".join(f"`{name}` bigint" for name in PIECES.names)


def piece_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths that a document of so many tokens is cut into, each close to capacity / k for a whole k."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        k = capacity // rest
        size = capacity // k
        cut = rest if size - rest <= max(4, size // SLACK) else capacity // (k + 1)
        lengths.append(cut)
        rest -= cut
    return lengths


class Packer:
    """Fills sequences of one task; piece is (doc_id, start, ids, tokens of the document)."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting = defaultdict(list)
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        start = 0
        for length in piece_lengths(len(ids), self.capacity):
            k = self.capacity // length
            pieces = self.waiting[k]
            pieces.append((doc_id, start, ids[start:start + length].copy(), len(ids)))
            start += length
            if len(pieces) == k:
                self.close(pieces)
                self.waiting[k] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            crc = zlib.crc32(ids.astype("<u4").tobytes())
            self.rows.append((doc_id, start, len(ids), crc, tokens, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def finish(self) -> None:
        """Packs the pieces of unfilled sequences end to end; the last ones get lengths that are powers of two."""
        pieces = [piece for k in sorted(self.waiting) for piece in self.waiting[k]]
        left = sum(len(piece[2]) for piece in pieces)
        room, sequence = 0, []
        for doc_id, start, ids, tokens in pieces:
            while len(ids):
                if not room:
                    room = min(self.capacity, 1 << left.bit_length() - 1)
                    left -= room
                sequence.append((doc_id, start, ids[:room], tokens))
                taken = len(sequence[-1][2])
                start, ids, room = start + taken, ids[taken:], room - taken
                if not room:
                    self.close(sequence)
                    sequence = []


def packed(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """The pieces that docs (doc_id bigint, text) are packed as, one row each.

    A document is its ids followed by end_id; a null or empty text is end_id alone.
    start and length place the piece in its document, sequence_id and offset in
    its sequence. A sequence falls short of capacity by under one part in SLACK
    or a few tokens a piece, or has a power of two as its length (capacity must
    be one too). Repeated rows and null ids are packed like any others.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for doc_id, ids in encoded(batches, tokenizer, end_id):
            packer.add(doc_id, ids)
            if len(packer.rows) >= ROWS:
                yield rows_of(packer)
        packer.finish()
        yield rows_of(packer)

    def rows_of(packer: Packer) -> pa.RecordBatch:
        columns = list(zip(*packer.rows)) or [()] * len(PIECES)
        packer.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=PIECES)

    return docs.select("doc_id", F.col("text")).mapInArrow(pack, PIECES_DDL)


def pack_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """docs packed with the word-level tokenizer of tokenizer_dir (default: TOKENIZER_DIR)."""
    return packed(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pieces of training sequences that hold all documents."""
    return pack_sequences(spark.read.parquet(table_path(base_dir, "documents")))
