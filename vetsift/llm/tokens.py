"""Token ids of whole texts, with each distinct word encoded once per worker.

The word-level tokenizers used here drop white space and never join characters across it, so a text's
ids are the ids of its white-space separated chunks in a row. A worker keeps the chunks that it has
seen, which makes the cost of a common word one dictionary look-up.
"""

from __future__ import annotations

import os
import string
import unicodedata
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np

# Chunks that one worker remembers (about 200 bytes each). Workers live on
# between jobs, so this is memory that later jobs on the same executor lack.
KNOWN_CHUNKS = 250_000
# ASCII punctuation without the apostrophe, which can be part of a token with letters.
ENDINGS = string.punctuation.replace("'", "")
TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that the environment names in
    ``TOKENIZER_DIR``. Every worker must be able to read it."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def lower_first(text: str) -> str:
    """``text`` in lower case where a lower-casing tokenizer gives the same ids for it, else as it is.

    The exceptions are markers such as ``<|endoftext|>``, the capital sigma, whose lower case depends on
    its place, and texts that aren't in normal form C before and after.
    """
    if "<|" in text or "Σ" in text:
        return text
    lowered = text.lower()
    if text.isascii() or unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", lowered):
        return lowered
    return text


def _is_letter(character: str) -> bool:
    """Whether it is a letter, in lower case too, that normal form C leaves as it is."""
    return character.lower().isalpha() and (character.isascii() or unicodedata.is_normalized("NFC", character))


class ChunkCache(dict):
    """The ids of each chunk (UTF-8 bytes) seen so far, as unsigned 32-bit integers in a row.

    ``encode_words`` gives the ids of many words at once. Punctuation after a letter always begins a new token, so a
    chunk that ends in some takes the ids of its stem and those of the ending. When there are more chunks than ``limit``, the newer half is
    forgotten: common words come early.
    """

    def __init__(self, encode_words: Callable[[list[str]], Iterable[bytes]], limit: int = KNOWN_CHUNKS) -> None:
        super().__init__()
        self.encode_words, self.limit, self.new = encode_words, limit, []

    def __missing__(self, chunk: bytes) -> bytearray:
        self.new.append(chunk)
        self[chunk] = found = bytearray()  # filled when all new chunks are encoded together
        return found

    def _encode_new(self) -> None:
        parts = [_stem_and_ending(chunk.decode()) for chunk in self.new]
        known = {word: self.get(word.encode()) for own in parts for word in own if word}
        wanted = [word for word, ids in known.items() if not ids]
        known.update(zip(wanted, self.encode_words(wanted)))
        known[""] = b""
        for chunk, (stem, ending) in zip(self.new, parts):
            self[chunk] += known[stem] + known[ending]
            self[chunk] = bytes(self[chunk])
        self.new = []

    def look_up(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of every text."""
        if len(self) > self.limit:
            for chunk in list(self)[self.limit // 2 :]:
                del self[chunk]
        found = [list(map(self.__getitem__, lower_first(text).encode().split())) for text in texts]
        if self.new:
            self._encode_new()
        return [b"".join(own) for own in found]


def _stem_and_ending(chunk: str) -> tuple[str, str]:
    """A chunk cut before the punctuation that it ends in, if a letter stands there."""
    stem = chunk.rstrip(ENDINGS)
    if len(stem) < len(chunk) and _is_letter(stem[-1:]) and "<|" not in chunk:
        return stem, chunk[len(stem) :]
    return chunk, ""


def _library_encoder(path: str) -> Callable[[list[str]], Iterable[bytes]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker a core
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Words of normal lower-case letters need no normalising or splitting, so they go in one text.
    plain = Tokenizer(tokenizer.model)
    plain.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    suffix = tokenizer.model.end_of_word_suffix
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def is_plain(word: str) -> bool:
        return word.isalpha() and (word.isascii() or unicodedata.is_normalized("NFC", word)) and word == word.lower()

    def encode(words: list[str]) -> Iterable[bytes]:
        letters = [w for w in words if is_plain(w)]
        ids = np.array(plain.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, np.uint32)
        content, stops = ids.tobytes(), ((np.flatnonzero(ends[ids]) + 1) * 4).tolist()
        found = {w: content[a:b] for w, a, b in zip(letters, [0, *stops], stops)}
        others = [w for w in words if w not in found]
        encoded = tokenizer.encode_batch_fast(others, add_special_tokens=False)
        found |= {w: array("I", e.ids).tobytes() for w, e in zip(others, encoded)}
        return map(found.__getitem__, words)

    return encode


@lru_cache(maxsize=2)
def _library_cache(path: str) -> ChunkCache:
    return ChunkCache(_library_encoder(path))


def token_ids(texts: Iterable[str], path: str) -> list[bytes]:
    """The ids of each text by the tokenizer in the file at ``path``, without special tokens being
    added, as unsigned 32-bit integers in a row."""
    return _library_cache(path).look_up(texts)
