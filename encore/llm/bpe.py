"""Byte-pair encoding without replaying merges.

A word's encoding is the only sequence of tokens in which each neighbouring
pair is compatible: encoding the pair's text gives back the same two tokens.
The encoder takes the longest vocabulary entry at each place, found by one
Aho-Corasick pass, checks it against the token before it, and falls back to
shorter entries or steps back when they clash.  Decoding copies token texts by
an offset table.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space between words, as the vocabulary's normaliser has it.
_SPACE = re.compile("[" + "".join(map(chr, [
    *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])) + "]+")
#: Control characters that str.split() takes for white space and the normaliser does not.
_NOT_SPACE = re.compile("[\x1c-\x1f]")
#: Encodings of words that a worker remembers.
MEMORY = 1_000_000
_LAST = 0x200  # added to a word's last symbol, which only word-ending tokens match


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def _remember(known: dict[str, bytes], text: str, ids: bytes) -> None:
    """Keep an encoding, if the text is of usual length and there is room.

    Frequent words turn up early, so what is kept stays useful.
    """
    if len(text) <= 64 and len(known) < MEMORY:
        known[text] = ids


class OffsetTable:
    """Strings by number, laid end to end; joins any sequence of them with spaces."""

    def __init__(self, strings: list[str]):
        pieces = [s.encode() + b" " for s in strings]
        self.text = np.frombuffer(b"".join(pieces), np.uint8)
        self.lengths = np.array([len(p) for p in pieces], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def blocks(self, numbers: np.ndarray, size: int = 1 << 16) -> Iterator[bytes]:
        """The joined text, some of it at a time."""
        for at in range(0, len(numbers), size):
            part = numbers[at:at + size]
            lengths = self.lengths[part]
            ends = np.cumsum(lengths)
            joined = self.text[np.repeat(self.starts[part] - ends + lengths, lengths) + np.arange(ends[-1])].tobytes()
            yield joined if at + size < len(numbers) else joined[:-1]


class Encoder:
    """Encodes and decodes with a word-level BPE vocabulary given as the text of its JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.symbols = byte_symbols()
        vocabulary = model["vocab"]
        names = {i: t for t, i in [*vocabulary.items(), *self.special.items()]}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]

        self.parts: dict[int, tuple[int, int]] = {i: (i, i) for i in vocabulary.values()}
        self.merged: dict[tuple[int, int], int] = {}
        rank: dict[int, int] = {}
        for order, (left, right) in enumerate(model["merges"]):
            whole, pair = vocabulary[left + right], (vocabulary[left], vocabulary[right])
            self.merged[pair] = whole
            self.parts[whole] = pair
            rank[whole] = order
        self.rank = {i: rank.get(i, -1) for i in vocabulary.values()}

        self.automaton = ahocorasick.Automaton()
        marked = {self._marked(token): i for token, i in vocabulary.items()}
        for word, i in marked.items():
            self.automaton.add_word(word, i)
        self.automaton.make_automaton()
        self.sizes = {i: len(word) for word, i in marked.items()}
        #: Longest vocabulary entry that begins each entry and is shorter.
        self.shorter = {i: next((marked[word[:n]] for n in range(len(word) - 1, 0, -1) if word[:n] in marked), None)
                        for word, i in marked.items()}
        #: The pair-compatibility table, filled as pairs turn up, and encodings seen before.
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def _marked(self, token: str) -> str:
        if not token.endswith(self.suffix) or token == self.suffix:
            return token
        token = token[:-len(self.suffix)]
        return token[:-1] + chr(ord(token[-1]) + _LAST)

    def compatible(self, left: int, right: int) -> bool:
        """Whether the texts of two tokens, set end to end, encode to just these tokens.

        Undoes the later of both tokens' merges step by step; a merge across
        the border that ranks before what was undone would have come first.
        """
        limit = len(self.rank)
        while True:
            across = self.merged.get((left, right))
            if across is not None and self.rank[across] < limit:
                return False
            a, b = self.rank[left], self.rank[right]
            if a < 0 and b < 0:
                return True
            if a > b:  # the left token was still in parts when the right one was whole
                limit, left = a, self.parts[left][1]
            else:  # merges go from left to right, so an equal rank on the left comes first
                limit, right = b + 1, self.parts[right][0]

    def encode_word(self, word: str) -> list[int]:
        """Token numbers of one word, given as byte symbols."""
        word = word[:-1] + chr(ord(word[-1]) + _LAST)
        table, tokens, last = self.pairs, [], None
        for _, token in self.automaton.iter_long(word):
            if last is not None:
                pair = last << 32 | token
                fits = table.get(pair)
                if fits is None:
                    fits = table[pair] = self.compatible(last, token)
                if not fits:
                    return self._step_back(word, tokens, token)
            tokens.append(token)
            last = token
        return tokens

    def _step_back(self, word: str, tokens: list[int], token: int) -> list[int]:
        """Finish a marked word of which ``tokens`` are placed and ``token``, the next longest match, clashes."""
        table, sizes, shorter, longest = self.pairs, self.sizes, self.shorter, self.automaton.iter_long
        at, dead = sum([sizes[t] for t in tokens]), set()
        token = shorter[token]
        while True:
            if token is None:  # nothing fits here: give up the token before
                dead.add(at)
                token = tokens.pop()
                at -= sizes[token]
                token = shorter[token]
                continue
            end = at + sizes[token]
            fits = end not in dead
            if fits and tokens:
                pair = tokens[-1] << 32 | token
                fits = table.get(pair)
                if fits is None:
                    fits = table[pair] = self.compatible(tokens[-1], token)
            if fits:
                tokens.append(token)
                if end == len(word):
                    return tokens
                at = end
                token = next(longest(word, at))[1]
            else:
                token = shorter[token]

    def _encode_chunk(self, chunk: str) -> bytes:
        """Token numbers (little-endian 32-bit) of text without white space."""
        if len(self.pairs) > MEMORY:
            self.pairs.clear()
        out = []
        for piece in self.specials.split(chunk) if "<|" in chunk else (chunk,):
            if piece in self.special:
                out.append(self.special[piece].to_bytes(4, "little"))
                continue
            if not piece.isascii():
                piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
            for word in self.words.findall(piece.lower()):
                ids = self.known.get(word)
                if ids is None:
                    symbols = word if word.isascii() and word.isprintable() else "".join([self.symbols[b] for b in word.encode()])
                    ids = array("I", self.encode_word(symbols)).tobytes()
                    _remember(self.known, word, ids)
                out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        """Token numbers of a whole text."""
        chunks = _SPACE.split(text) if _NOT_SPACE.search(text) else text.split()
        known, out = self.known, []
        for chunk in chunks:
            ids = known.get(chunk)
            if ids is None:
                ids = self._encode_chunk(chunk)
                _remember(known, chunk, ids)
            out.append(ids)
        return np.frombuffer(b"".join(out), "<u4")

    @cached_property
    def token_texts(self) -> OffsetTable:
        return OffsetTable(self.names)

    @cached_property
    def decimals(self) -> OffsetTable:
        return OffsetTable([str(i) for i in range(len(self.names))])

    def decode(self, ids: np.ndarray) -> str:
        """Token texts joined by spaces, special tokens included."""
        return b"".join(self.token_texts.blocks(ids)).decode()


@lru_cache(2)
def encoder(definition: str) -> Encoder:
    """The encoder for a vocabulary, built once in each process."""
    return Encoder(definition)


def read_vocabulary(path: str | None = None) -> str:
    """Text of a vocabulary file; by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def tokenize(docs: DataFrame, vocabulary: str, text_column: str = "text", column: str = "tokens") -> DataFrame:
    """``docs`` with ``column``: the token numbers of each whole text (array of int).

    NULL and empty texts have no tokens.
    """
    @F.pandas_udf("array<int>")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(vocabulary)
        for series in texts:
            yield pd.Series([own.encode(t).astype(np.int32) if t else np.empty(0, np.int32) for t in series])

    return docs.withColumn(column, run(F.col(text_column)))


def detokenize(docs: DataFrame, vocabulary: str, column: str = "tokens", text_column: str = "text") -> DataFrame:
    """``docs`` with ``text_column``: the decoded text of the token numbers in ``column`` (NULL counts as none)."""
    @F.pandas_udf("string")
    def run(tokens: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(vocabulary)
        for series in tokens:
            yield pd.Series([own.decode(np.asarray(ids, np.int64)) if ids is not None else "" for ids in series])

    return docs.withColumn(text_column, run(F.col(column)))


def round_trip_digests(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, decode it again and return digests of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal token
    numbers joined by spaces) and ``decoded_sha256``.  NULL counts as empty;
    rows may repeat.  Both texts are digested block by block, so their size
    does not matter.
    """
    def digest(blocks: Iterator[bytes]) -> str:
        state = hashlib.sha256()
        for block in blocks:
            state.update(block)
        return state.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                ids = own.encode(text.as_py() or "")
                rows.append((len(ids), digest(own.decimals.blocks(ids)), digest(own.token_texts.blocks(ids))))
            counts, numbers, texts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(numbers, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text")).mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
