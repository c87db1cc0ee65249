"""Token ids of whole texts through the tokenizers library, each distinct word encoded once.

Byte-level and word-level BPE never merge across white space, so a text's ids
are those of its words in order. Worker processes remember the ids of recent
words, which saves most of the encoding work on natural text. A new word of
letters alone goes straight to the library's BPE model, as there is nothing to split.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorline.llm.common import small_batches, worker_cached

# White space as the tokenizers' \s has it; Python's also takes 0x1C to 0x1F.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTER = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f"  # Latin letters that are one letter in lower case too
SYMBOL = r"!-&(-/:-@\[-`{-~"  # ASCII's, without the apostrophe, which may belong to the letters before it
WORD = rf"[{LETTER}]+(?=[{SYMBOL}{SPACE}]|\Z)|[^{SPACE}]+"
LETTERS = re.compile(rf" ?[{LETTER}]+")
#: Words with the one space before them, and white space as byte-level BPE splits it.
SPACED = re.compile(rf" ?(?:{WORD})|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
BARE = re.compile(WORD)
CUT = re.compile(rf"(?<=[^{SPACE}]) (?=[^{SPACE}])")
RUN = 1 << 20  # characters split into words at a time
REMEMBERED = 500_000  # words in each of two generations
LONGEST = 64  # characters of a remembered piece of several words


class WordEncoder:
    """Encodes texts with one tokenizer file, remembering the ids of recent words.

    plain takes the strings of special tokens in a text as ordinary text; otherwise they
    become special tokens, as in a plain call of the library.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.special = [] if plain else [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.vocabulary <= 1 << 16 else "<u4")
        with_space, without = (self.tokenizer.encode(x, add_special_tokens=False).ids for x in (" a", "a"))
        self.space, self.pattern = (" ", SPACED) if with_space != without else ("", BARE)
        self.model = self.tokenizer.model
        self.spelling = {ord(c): self.spelled(c) for c in map(chr, range(0x250)) if c == " " or LETTERS.match(c)}
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def spelled(self, letter: str) -> str:
        """letter as the BPE model's vocabulary writes it."""
        normalizer = self.tokenizer.normalizer
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter) if normalizer else letter)
        return "".join(part for part, _ in parts)

    def learn(self, words: set[str]) -> None:
        if len(self.recent) > REMEMBERED:
            self.recent, self.older = {}, self.recent
        missing = []
        for word in words.difference(self.recent):
            known = self.older.get(word)
            if known is not None:
                self.recent[word] = known
            elif LETTERS.fullmatch(word):
                ids = [token.id for token in self.model.tokenize(word.translate(self.spelling))]
                self.recent[word] = struct.pack(f"<{len(ids)}{self.dtype.char}", *ids)
            else:
                missing.append(word)
        for i in range(0, len(missing), 10_000):
            part = missing[i:i + 10_000]
            for word, code in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.recent[word] = np.array(code.ids, self.dtype).tobytes()

    def has_special(self, text: str) -> bool:
        lowered = text.lower() if self.special else ""
        return any(token in lowered for token in self.special)

    def ids(self, text: str) -> np.ndarray:
        """All ids of text, with no special tokens added."""
        if self.has_special(text):  # such a token also changes how the text beside it is split
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)
        found, start = [], 0
        while start < len(text):
            cut = CUT.search(text, start + RUN) if len(text) > start + RUN else None
            end = cut.start() if cut else len(text)
            words = self.pattern.findall(text, start, end)
            self.learn(set(words))
            found.extend(map(self.recent.__getitem__, words))
            start = end
        return np.frombuffer(b"".join(found), self.dtype)

    def codes(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, encoded by itself."""
        found = list(map(self.recent.get, pieces))
        missing = [i for i, code in enumerate(found) if code is None]
        for i in missing:
            found[i] = self.older.get(pieces[i])
        split = {i: self.pattern.findall(pieces[i]) for i in missing if found[i] is None}
        self.learn(set(chain.from_iterable(split.values())))
        for i, words in split.items():
            found[i] = self.recent[words[0]] if len(words) == 1 else b"".join(map(self.recent.__getitem__, words))
        self.recent.update((pieces[i], found[i]) for i in missing if len(pieces[i]) <= LONGEST)
        return found

    def ids_of_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """ids(text) for each of texts, whose pieces between spaces are looked up once for all of them."""
        alone = [len(text) > RUN or self.has_special(text) for text in texts]
        split = pc.split_pattern(pa.array(["" if one else text for text, one in zip(texts, alone)], pa.string()), " ")
        pieces = split.flatten()
        first = np.zeros(len(pieces), bool)
        first[split.offsets.to_numpy()[:-1]] = True  # no space before these
        others = pieces.filter(pa.array(~first)).dictionary_encode()
        names = pc.binary_join_element_wise(self.space, others.dictionary, "")
        codes = self.codes([*names.to_numpy(False), *pieces.filter(pa.array(first)).to_numpy(False)])
        if self.space:  # white space after a space may belong to a longer run: such texts are encoded by themselves
            bare = pc.utf8_ltrim_whitespace(others.dictionary)
            for i in np.flatnonzero(pc.or_(pc.equal(bare, ""), pc.not_equal(bare, others.dictionary)).to_numpy(False)):
                codes[i] = None
        places = np.empty(len(pieces), np.int64)
        places[~first], places[first] = others.indices.to_numpy(), np.arange(len(names), len(codes))
        joined = pc.binary_join(pa.ListArray.from_arrays(split.offsets, pa.array(codes, pa.binary()).take(pa.array(places))), b"")
        for text, one, code in zip(texts, alone, joined):
            yield self.ids(text) if one or not code.is_valid else np.frombuffer(code.as_py(), self.dtype)


def word_encoder(path: str, plain: bool = False) -> WordEncoder:
    """The worker's encoder for the tokenizer file at path."""
    return worker_cached(f"tokens:{path}:{plain}", lambda: WordEncoder(path, plain))


def encoded(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids) of each row: the ids of its text (null: none) followed by end_id."""
    encoder = word_encoder(path)
    end = encoder.dtype.type(end_id)
    for batch in small_batches(batches, "text", 8 << 20):
        texts = [text or "" for text in batch["text"].to_pylist()]
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.ids_of_all(texts)):
            yield doc_id, np.append(ids, end)
