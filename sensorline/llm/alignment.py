"""Alignment of two tokenizers' tokens over the same text.

Both token sequences of a text cover the same bytes. Where a token of each ends
at one offset, the sequences meet, and what lies between two meetings is a group.
A stretch of a text gives a fragment: an open beginning up to its first meeting,
closed groups, and an open end. Fragments compose, in any bracketing, so the
stretches of a very long document are tokenized in separate Spark tasks and put
together as a tree.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sensorline.llm.common import join_counted, small_batches, staged, worker_cached
from sensorline.llm.tokens import CUT, word_encoder
from sensorline.session import table_path

STRETCH = 1 << 18  # characters of a text that one task tokenizes at a time
FAN = 8  # fragments composed at a time
MARK = "▁"
NONE = np.empty(0, np.int64)


@dataclass
class Fragment:
    """Tokens of a stretch: head and tail lie before its first and after its last meeting.

    groups is the text of the closed groups, each followed by a semicolon. links has a number for
    each meeting: the two ids that end there. Without a meeting all tokens are in the head.
    sizes has the number of tokens of each tokenizer.
    """

    head: tuple[np.ndarray, np.ndarray]
    groups: str
    tail: tuple[np.ndarray, np.ndarray]
    links: np.ndarray
    sizes: tuple[int, int]

    def __add__(self, other: Fragment) -> Fragment:
        open_end = self.tail if len(self.links) else self.head
        between = tuple(map(np.append, open_end, other.head))
        links = np.append(self.links, other.links)
        sizes = self.sizes[0] + other.sizes[0], self.sizes[1] + other.sizes[1]
        if len(self.links) and len(other.links):
            return Fragment(self.head, self.groups + group_text(*between) + other.groups, other.tail, links, sizes)
        if len(self.links):
            return Fragment(self.head, self.groups, between, links, sizes)
        return Fragment(between, other.groups, other.tail, links, sizes)


def group_text(a: np.ndarray, b: np.ndarray) -> str:
    return f"{','.join(map(str, a.tolist()))}|{','.join(map(str, b.tolist()))};"


def fragment(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, names: list[str], ids_a: int) -> Fragment:
    """The fragment of the tokens that end in a stretch, from their ids and end offsets.

    names is the result of id_names for the two vocabularies; the first has ids_a ids.
    """
    meet = np.intersect1d(a_ends, b_ends, assume_unique=True)
    if not len(meet):
        return Fragment((a, b), "", (NONE, NONE), NONE, (len(a), len(b)))
    i, j = np.searchsorted(a_ends, meet) + 1, np.searchsorted(b_ends, meet) + 1  # tokens up to each meeting
    links = a[i - 1] << 32 | b[j - 1]
    n_a, n_b = i[-1] - i[0], j[-1] - j[0]
    order = np.empty(n_a + n_b, np.int64)
    a_group, b_group = np.repeat(np.arange(len(i) - 1), np.diff(i)), np.repeat(np.arange(1, len(i)), np.diff(j))
    a_names, b_names = 2 * a[i[0]:i[-1]], 2 * b[j[0]:j[-1]] + 2 * ids_a
    a_names[i[1:] - i[0] - 1] += 1  # the last ids of a group have another mark after them
    b_names[j[1:] - j[0] - 1] += 1
    order[np.arange(n_a) + (j - j[0])[a_group]] = a_names
    order[np.arange(n_b) + (i - i[0])[b_group]] = b_names
    groups = "".join(map(names.__getitem__, order.tolist()))
    return Fragment((a[:i[0]], b[:j[0]]), groups, (a[i[-1]:], b[j[-1]:]), links, (len(a), len(b)))


def id_names(n_a: int, n_b: int) -> list[str]:
    """Each id of both vocabularies as text, with the mark that follows it inside a group and at its end."""
    return [f"{i}{mark}" for i in range(n_a) for mark in ",|"] + [f"{i}{mark}" for i in range(n_b) for mark in ",;"]


class TokenPair:
    """A byte-level BPE tokenizer file (A) and a SentencePiece model (B) with the bytes of their tokens."""

    def __init__(self, a_path: str, b_path: str):
        import sentencepiece
        from tokenizers.pre_tokenizers import ByteLevel

        self.a = word_encoder(a_path, plain=True)
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        letters = {letter: byte for byte, letter in byte_letters().items()}
        if set(letters) != set(ByteLevel.alphabet()):
            raise ValueError("the byte-level alphabet has changed")
        size = self.a.vocabulary
        entries = [self.a.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.a_bytes = [bytes(letters[c] for c in entry) if all(c in letters for c in entry) else entry.encode() for entry in entries]
        self.b_bytes = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            self.b_bytes.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(MARK, " ").encode())
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        self.names = id_names(size, len(self.b_bytes))
        # Where pieces reach over a space between words, a text can't be cut there.
        self.cuts = not any(MARK in self.b.id_to_piece(i).lstrip(MARK) for i in range(len(self.b_bytes)))

    def stretches(self, text: str) -> list[str]:
        """text cut at single spaces, which are left out: each stretch is tokenized like a text of its own."""
        found, start = [], 0
        while self.cuts and len(text) - start > STRETCH:
            cut = CUT.search(text, start + STRETCH)
            if not cut:
                break
            found.append(text[start:cut.start()])
            start = cut.end()
        return [*found, text[start:]]

    def aligned(self, text: str) -> Fragment | None:
        """The fragment of a space and text; None if a tokenizer doesn't keep its bytes."""
        a, b = self.a.ids(" " + text).astype(np.int64), self.b.encode(text, num_threads=1)
        whole = b" " + text.encode()
        if b"".join(map(self.a_bytes.__getitem__, a.tolist())) != whole or b"".join(map(self.b_bytes.__getitem__, b)) != whole:
            return None
        b = np.array(b, np.int64)
        return fragment(a, np.cumsum(self.a_sizes[a]), b, np.cumsum(self.b_sizes[b]), self.names, len(self.a_bytes))


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else one from U+0100 on."""
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printing]
    return {byte: chr(byte) for byte in printing} | {byte: chr(256 + i) for i, byte in enumerate(others)}


LIST = pa.list_(pa.int64())
TEXTS = pa.schema([
    ("row_id", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("pairs", LIST), ("counts", LIST)])
TEXTS_DDL = ("row_id bigint, doc_id bigint, part bigint, text string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
             "groups_sha256 string, pairs array<bigint>, counts array<bigint>")
PARTS = pa.schema([
    ("row_id", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()), ("kept", pa.bool_()), ("groups", pa.string()), ("n_a", pa.int64()),
    ("n_b", pa.int64()), ("links", LIST), ("head_a", LIST), ("head_b", LIST), ("tail_a", LIST), ("tail_b", LIST)])
PARTS_DDL = ("row_id bigint, doc_id bigint, part bigint, kept boolean, groups string, n_a bigint, n_b bigint, links array<bigint>, "
             "head_a array<bigint>, head_b array<bigint>, tail_a array<bigint>, tail_b array<bigint>")


def text_row(row_id: int, doc_id: int | None, found: Fragment | None) -> dict:
    """What a whole text's fragment says; a text without tokens has zeros and an empty digest."""
    row = {"row_id": row_id, "doc_id": doc_id, "n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": ""}
    if found:
        groups = group_text(*found.head) + found.groups  # a text begins and ends with a meeting
        pairs, counts = np.unique(found.links, return_counts=True)
        row |= {"n_a": found.sizes[0], "n_b": found.sizes[1], "n_groups": groups.count(";"), "n_links": len(found.links),
                "groups_sha256": hashlib.sha256(groups[:-1].encode()).hexdigest(), "pairs": pairs, "counts": counts}
    return row


def part_row(row_id: int, doc_id: int | None, part: int, found: Fragment | None) -> dict:
    row = {"row_id": row_id, "doc_id": doc_id, "part": part, "kept": found is not None}
    if found:
        row |= {"groups": found.groups, "n_a": found.sizes[0], "n_b": found.sizes[1], "links": found.links, "head_a": found.head[0],
                "head_b": found.head[1], "tail_a": found.tail[0], "tail_b": found.tail[1]}
    return row


def part_fragment(row: dict) -> Fragment | None:
    if row["kept"]:
        head_a, head_b, tail_a, tail_b, links = (np.array(row[c], np.int64) for c in ("head_a", "head_b", "tail_a", "tail_b", "links"))
        return Fragment((head_a, head_b), row["groups"], (tail_a, tail_b), links, (row["n_a"], row["n_b"]))


def composed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int | None, int, Fragment | None]]:
    """(row_id, doc_id, above, fragment) of each run of parts with one row_id and above; None if a part has none."""
    key, doc_id, total = None, None, None
    for batch in batches:
        for row in batch.to_pylist():
            part = part_fragment(row)
            if (row["row_id"], row["above"]) == key:
                total = total + part if total and part else None
                continue
            if key:
                yield key[0], doc_id, key[1], total
            key, doc_id, total = (row["row_id"], row["above"]), row["doc_id"], part
    if key:
        yield key[0], doc_id, key[1], total


def aligned_texts(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """A row for each row of docs (doc_id bigint, text): row_id, doc_id, counts, the groups' digest and its linked id pairs."""

    def pair() -> TokenPair:
        return worker_cached(f"pair:{a_path}:{b_path}", lambda: TokenPair(a_path, b_path))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 20):
            rows = []
            for row_id, doc_id, text in zip(*(batch[c].to_pylist() for c in ("row_id", "doc_id", "text"))):
                parts = pair().stretches(text)
                if len(parts) == 1:
                    rows.append(text_row(row_id, doc_id, pair().aligned(text) if text else None))
                else:
                    rows += [{"row_id": row_id, "doc_id": doc_id, "part": i, "text": part} for i, part in enumerate(parts)]
            yield pa.RecordBatch.from_pylist(rows, TEXTS)

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 20):
            names = (batch[c].to_pylist() for c in ("row_id", "doc_id", "part", "text"))
            yield pa.RecordBatch.from_pylist([part_row(r, d, p, pair().aligned(text)) for r, d, p, text in zip(*names)], PARTS)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in composed(batches):
            yield pa.RecordBatch.from_pylist([part_row(*found)], PARTS)

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_id, doc_id, _, found in composed(batches):
            yield pa.RecordBatch.from_pylist([text_row(row_id, doc_id, found)], TEXTS)

    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = staged(rows.mapInArrow(first, TEXTS_DDL), "aligned-texts")
    last = texts.agg(F.max("part")).first()[0]
    if last is None:
        return texts.drop("part", "text")
    parts = texts.filter("part is not null").select("row_id", "doc_id", "part", "text").repartition("row_id", "part") \
        .mapInArrow(tokenized, PARTS_DDL)
    while True:
        above = staged(parts, "text-parts").withColumn("above", F.floor(F.col("part") / FAN)) \
            .repartition("row_id", "above").sortWithinPartitions("row_id", "above", "part")
        last //= FAN
        if not last:
            return texts.filter("part is null").union(above.mapInArrow(finished, TEXTS_DDL)).drop("part", "text")
        parts = above.mapInArrow(joined, PARTS_DDL)


def token_links(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Each row of docs with how its tokens align: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    A tokenizes a space and the text, B the text. Tokens of both that end at one byte are linked,
    and an id pair counts as often as it is linked in all docs. n_best counts the links whose
    pair has the highest count of its B id, ties included; count_sum adds up the links' counts.
    Null and empty texts, and texts whose bytes a tokenizer changes, have zeros and an empty
    digest. Repeated rows each count and get their row; a long text is tokenized in several tasks.
    """
    texts = staged(aligned_texts(docs, a_path, b_path), "token-links")
    links = texts.select("row_id", F.arrays_zip("pairs", "counts").alias("links")).select("row_id", F.inline("links")) \
        .withColumnsRenamed({"pairs": "pair", "counts": "n"})
    pairs = staged(links.groupBy("pair").agg(F.sum("n").alias("total"), F.count("*").alias("texts")), "linked-pairs")
    b_id = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    highest = pairs.groupBy(b_id.alias("b")).agg(F.max("total").alias("highest"))
    known = pairs.withColumn("b", b_id).join(highest, "b").select(
        "pair", "total", (F.col("total") == F.col("highest")).alias("best"), "texts")
    scored = join_counted(links, known, ["pair"], "texts")
    sums = scored.groupBy("row_id").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("total")).alias("count_sum"))
    return texts.drop("pairs", "counts").join(sums, "row_id", "left").fillna(0, ["n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def linked_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model align in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_links(spark.read.parquet(table_path(base_dir, "documents")), os.path.join(folder, "byte_bpe_50k.json"),
                       os.path.join(folder, "piece_bpe_32k.model"))
