"""Byte-pair encoding and decoding by dynamic programming over prefixes.

Byte-pair merging gives every string one encoding, and each prefix of a word one last token. A token
can be that last token only if it is a suffix of the prefix and fits the last token of what stands
before it, that is, if merging the two tokens' text leaves exactly these two. So one pass over a word,
with an automaton that reports the vocabulary's tokens ending at each position, finds the last token
of every prefix, and following them back from the end gives the exact ids.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vetsift.llm.arrow import pieces
from vetsift.llm.tokens import ChunkCache

WORD_END = "</w>"
# Token pairs whose fit a worker remembers.
KNOWN_PAIRS = 1_000_000
NEVER = 1 << 40


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies use for each byte: printable Latin-1
    characters stand for themselves, the others for letters from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairEncoder:
    """Encodes words of a lower-casing, word-level BPE vocabulary (a ``tokenizers`` JSON file with a
    word-end suffix). A word's last byte is a symbol of its own, which carries the suffix."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        vocabulary: dict[str, int] = described["model"]["vocab"]
        self.letters = byte_letters()
        self.names = {i: t for t, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.names |= {i: t for t, i in self.special.items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        tokenizer = Tokenizer.from_file(path)
        self.normalise, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(described["model"]["merges"]):
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = rank
            self.parts[vocabulary[left + right]] = (*pair, rank)
        self.fits: dict[tuple[int, int], bool] = {}
        self.matches = ahocorasick.Automaton()
        whole = {i for i in vocabulary.values() if i not in self.parts}
        for token, (left, right, rank) in self.parts.items():  # in the order of the merges
            if left in whole and right in whole and self._first_merge(left, right) == (rank, True):
                whole.add(token)
        for token in whole:
            symbols = self._symbols(self.names[token])
            self.matches.add_word(symbols, (token, len(symbols)))
        self.matches.make_automaton()

    def _symbols(self, name: str) -> str:
        ends = name.endswith(WORD_END) and name != WORD_END
        content = [self.letters[c] for c in (name[: -len(WORD_END)] if ends else name)]
        return "".join(map(chr, content[:-1])) + chr(content[-1] + 256 * ends)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge of ``token`` while it is merged, each with the rank of the
        merge that takes it up."""
        found = [(token, NEVER)]
        while token in self.parts:
            *pair, rank = self.parts[token]
            token = pair[side]
            found.append((token, rank))
        return found[::-1]

    def _first_merge(self, left: int, right: int) -> tuple[int, bool]:
        """The rank of the first merge across the border of two tokens, and whether both are complete
        by then. Of equal merges the leftmost comes first."""
        ends, starts = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_taken), (b, b_taken) = ends[i], starts[j]
            across = self.rank.get((a, b), NEVER)
            if a_taken == b_taken == NEVER:
                return across, True
            if across < a_taken and across <= b_taken:
                return across, False
            i, j = i + (a_taken <= b_taken), j + (b_taken <= a_taken)

    def _fit(self, left: int, right: int) -> bool:
        pair = left, right
        if pair not in self.fits:
            if len(self.fits) >= KNOWN_PAIRS:
                self.fits.clear()
            self.fits[pair] = self._first_merge(left, right)[0] == NEVER
        return self.fits[pair]

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, given in the letters that stand for its bytes."""
        symbols = self._symbols(word + WORD_END)
        last: list[tuple[int, int] | None] = [None] * (len(symbols) + 1)
        for end, (token, length) in self.matches.iter(symbols):
            start = end + 1 - length
            if last[end + 1] is None and (start == 0 or last[start] is not None and self._fit(last[start][0], token)):
                last[end + 1] = token, start
        ids, at = [], len(symbols)
        while at:
            token, at = last[at]
            ids.append(token)
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """The ids of a text; strings of special tokens in it stand for these."""
        ids = []
        for part in self.marks.split(text):
            if part in self.special:
                ids.append(self.special[part])
                continue
            for word, _ in self.split(self.normalise(part)):
                ids += self.encode_word(word)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens' strings with a space between, which is what a vocabulary without a decoder gives."""
        return " ".join(self.names[i] for i in ids)


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[ChunkCache, list[str], list[str]]:
    """What a worker keeps: the words encoded so far, each token's id in decimal and its string."""
    encoder = BytePairEncoder(path)
    known = ChunkCache(lambda words: [array("I", encoder.encode(w)).tobytes() for w in words])
    tokens = range(max(encoder.names) + 1)
    return known, [str(i) for i in tokens], [encoder.names.get(i, "") for i in tokens]


def encoded_texts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Every document's ids and the text decoded from them.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the path of a
    vocabulary file that every worker can read. Returns ``doc_id``, ``n_tokens``, ``ids`` (decimal, one
    space between) and ``decoded``. A null, empty or blank text has no tokens and two empty strings.
    Repeated rows come out as often as they went in.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, decimals, names = _encoder(tokenizer)
        for batch in pieces(batches):
            ids = [array("I", found) for found in known.look_up(t or "" for t in batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(own) for own in ids], pa.int64()),
                    pa.array([" ".join(map(decimals.__getitem__, own)) for own in ids], pa.string()),
                    pa.array([" ".join(map(names.__getitem__, own)) for own in ids], pa.string()),
                ],
                names=["doc_id", "n_tokens", "ids", "decoded"],
            )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc_id long, n_tokens long, ids string, decoded string")
