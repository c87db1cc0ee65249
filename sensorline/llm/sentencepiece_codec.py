"""SentencePiece encoding as a streaming shortest-path search, and decoding.

The encoder walks a text once. For each position it keeps the one surviving last
piece, so the paths back from the live positions (those within the longest piece)
soon share a boundary; what lies before it is final and leaves the window. A BPE
model's surviving piece is the one that BPE itself would leave there: a sequence
of pieces is BPE's result exactly if each neighbouring pair is. A unigram model's
is the one with the best score.

Where no piece of the model spans two neighbouring characters, such as a letter
and the space mark of the next word, paths always meet. Texts are encoded in the
parts between, and a worker remembers the ids of recent parts.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sensorline.llm.common import small_batches, worker_cached
from sensorline.llm.tokens import LETTER
from sensorline.session import table_path

MARK = "▁"
REMEMBERED = 300_000
PART = 256  # characters of a text between two looks for a shared boundary
#: Where no piece of a model matches the first pattern, texts can be encoded in the parts that the second finds.
SEAMS = [
    (re.compile(rf"[^{MARK}]{MARK}|\n|[{LETTER}][.,;:!?]"),
     re.compile(rf"{MARK}*[{LETTER}]+(?=[.,;:!?\n{MARK}]|\Z)|{MARK}*[^\n{MARK}]+|{MARK}+|\n")),
    (re.compile(f"[^{MARK}]{MARK}"), re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")),
]
UNKNOWN_PENALTY = 10.0  # below the lowest piece score, as SentencePiece sets it


class PieceModel:
    """The pieces of a SentencePiece model file and the rule by which a last piece survives."""

    def __init__(self, path: str, unigram: bool = False):
        import ahocorasick
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        p, self.unigram = self.processor, unigram
        n = p.get_piece_size()
        plain = [i for i in range(n) if not (p.is_control(i) or p.is_unknown(i) or p.is_unused(i) or p.is_byte(i))]
        self.ids = {p.id_to_piece(i): i for i in plain}
        self.score = {p.id_to_piece(i): p.get_score(i) for i in plain}
        self.bytes = {int(p.id_to_piece(i)[3:5], 16): i for i in range(n) if p.is_byte(i)}
        self.texts = {i: piece.replace(MARK, " ").encode() for piece, i in self.ids.items()}
        self.texts |= {i: bytes([b]) for b, i in self.bytes.items()} | {p.unk_id(): p.decode([p.unk_id()]).encode()}
        self.longest = max(map(len, self.ids))
        self.unknown_score = min(self.score.values()) - UNKNOWN_PENALTY
        self.words = next((words for seam, words in SEAMS if not any(map(seam.search, self.ids))), None)
        self.longer = ahocorasick.Automaton()  # finds the pieces of two or more characters by where they end
        for piece in self.ids:
            if len(piece) > 1:
                self.longer.add_word(piece, piece)
        self.longer.make_automaton()
        self.apart: set[tuple[str, str]] = set()  # pairs of pieces that BPE leaves side by side
        self.joined: set[tuple[str, str]] = set()  # and some that it doesn't
        self.recent: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """BPE's pieces of a short text: the best-scored neighbours merge first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            found = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not found:
                break
            i = min(found)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def neighbours(self, left: str, right: str) -> bool:
        """Whether BPE leaves left (nothing: right begins the text) and right side by side."""
        stay = not left or self.merged(left + right) == [left, right]
        pairs = self.apart if stay else self.joined
        if len(pairs) > 2 * REMEMBERED:
            pairs.clear()
        pairs.add((left, right))
        return stay

    def codes(self, piece: str) -> list[int]:
        """The id of a piece; a character without one becomes its bytes, or the unknown id."""
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes[b] for b in piece.encode()] if self.bytes else [self.processor.unk_id()]

    def stream(self, text: str) -> Iterator[str]:
        """The pieces of a text, each as soon as no later character can change it."""
        window, last, total, gone = "", [""], [0.0], 0  # last[i]: the piece that ends i characters into the window

        def reach(end: int) -> None:  # at first each character is a piece of its own
            for c in window[len(last) - 1:end]:
                last.append(c)
                if self.unigram:
                    total.append(total[-1] + self.score.get(c, self.unknown_score))

        apart, joined = self.apart, self.joined
        for at in range(0, len(text), PART):
            window += text[at:at + PART]
            # The search starts early enough for pieces that began in the part before.
            for end, piece in self.longer.iter(text, max(0, at - self.longest), min(at + PART, len(text))):
                if end < at:
                    continue
                end += 1 - gone
                if len(last) <= end:
                    reach(end)
                start = end - len(piece)
                if self.unigram:
                    score = total[start] + self.score[piece]
                    if (score, len(piece)) > (total[end], len(last[end])):
                        last[end], total[end] = piece, score
                elif len(last[end]) == 1:
                    pair = last[start], piece
                    if pair in apart or pair not in joined and self.neighbours(*pair):
                        last[end] = piece
            reach(len(window))
            if at + PART < len(text):
                agreed = self.meeting(last)
                yield from self.back(last, agreed)
                window, last, total, gone = window[agreed:], last[agreed:], total[agreed:], gone + agreed
        yield from self.back(last, len(window))

    def meeting(self, last: list[str]) -> int:
        """The last boundary that the paths from all live positions share."""
        live = set(range(max(0, len(last) - self.longest), len(last)))
        while len(live) > 1:
            i = max(live)
            live.remove(i)
            live.add(i - len(last[i]) if i else 0)
        return live.pop()

    @staticmethod
    def back(last: list[str], end: int) -> list[str]:
        pieces = []
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def learn(self, words: set[str]) -> None:
        if len(self.recent) > 2 * REMEMBERED:
            self.recent = {}
        for word in words.difference(self.recent):
            self.recent[word] = np.array([i for piece in self.stream(word) for i in self.codes(piece)], "<i4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of text."""
        text = self.processor.normalize(text)
        if not self.words:
            return np.array([i for piece in self.stream(text) for i in self.codes(piece)], "<i4")
        words = self.words.findall(text)
        self.learn(set(words))
        return np.frombuffer(b"".join(map(self.recent.__getitem__, words)), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: pieces joined, runs of bytes read as UTF-8, space marks as spaces."""
        text = b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text  # the mark that encoding puts first


def coded(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_ids, ids_crc32, decoded_chars, restored) of each row of docs (doc_id bigint, text).

    restored says whether decoding the ids gives the text back. A null text
    counts as empty and has no ids. Repeated rows each get their row.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = worker_cached(f"pieces:{model}", lambda: PieceModel(model))
        for batch in small_batches(batches, "text"):
            rows = []
            for text in batch["text"].to_pylist():
                ids = pieces.encode(text)
                decoded = pieces.decode(ids)
                rows.append((len(ids), zlib.crc32(ids.tobytes()), len(decoded), decoded == text))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*rows))],
                                             names=["doc_id", "n_ids", "ids_crc32", "decoded_chars", "restored"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .mapInArrow(code, "doc_id bigint, n_ids bigint, ids_crc32 bigint, decoded_chars bigint, restored boolean")


def piece_coded_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return coded(spark.read.parquet(table_path(base_dir, "documents")), model)
