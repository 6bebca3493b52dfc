"""Token ids of many texts, with a memory of words already seen."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words in each of the two halves of their memory.
WORDS_REMEMBERED = 250_000
#: Bytes of text that are encoded at a time; a longer text is encoded alone.
BYTES_AT_ONCE = 4_000_000
ID = np.dtype("<u4")
#: An English word with signs behind it, the most common form of a word in a text.
WORD_AND_SIGNS = r"^(?P<letters>[A-Za-z]+)(?P<signs>[!-&(-/:-@\[-^`{-~]*)$"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Memory(dict):
    """Ids of words; when it is full, those not asked for since it last was are forgotten."""

    def __init__(self, size: int):
        super().__init__()
        self.size = size
        self.older: dict[str, bytes] = {}

    def recall(self, words: list[str], learn: Callable[[list[str]], list[bytes]]) -> list[bytes]:
        """Ids of each of these distinct words; ``learn`` gives those that are not remembered."""
        found = list(map(self.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            if len(self) + len(missing) > self.size:
                self.older = dict(self)
                self.clear()
            for i in missing:
                found[i] = self.older.get(words[i])
            new = [i for i in missing if found[i] is None]
            for i, ids in zip(new, learn([words[i] for i in new]), strict=True):
                found[i] = ids
            self.update((words[i], found[i]) for i in missing)
        return found


class TextEncoder:
    """Encodes texts with a file of the ``tokenizers`` library, without special tokens around them.

    If the tokenizer treats words between white space on their own, each
    distinct word is encoded once and remembered, which saves most of the work.
    Other tokenizers get whole texts.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = self.encoded(["One word\n\n of two"]) == [b"".join(self.encoded(["One", "word", "of", "two"]))]
        # True if letters and the signs behind them are encoded apart, in either case alike.
        self.by_sign = self.by_word and self.encoded(["Word),"]) == [b"".join(self.encoded(["word", "),"]))]
        # True if lower-case English letters reach the tokenizer's model as they are.
        self.by_letter = self.by_sign and [self.of_letters("tokenizers")] == self.encoded(["tokenizers"])
        self.words = Memory(WORDS_REMEMBERED)

    def of_letters(self, word: str) -> bytes:
        """Ids of a word that needs no preparation."""
        return packed([token.id for token in self.tokenizer.model.tokenize(word)])

    def encoded(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [packed(one.ids) for one in found]

    def of_words(self, words: list[str]) -> list[bytes]:
        """Ids of new words."""
        if not self.by_letter:
            return self.encoded(words)
        plain = [word.isascii() and word.isalpha() and word.islower() for word in words]
        others = iter(self.encoded([word for word, own in zip(words, plain, strict=True) if not own]))
        return [self.of_letters(word) if own else next(others) for word, own in zip(words, plain, strict=True)]

    def recalled(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        coded = words.dictionary_encode()
        distinct = self.words.recall(coded.dictionary.to_pylist(), self.of_words)
        sizes = np.fromiter(map(len, distinct), np.int32, len(distinct)) // ID.itemsize
        return chosen(np.frombuffer(b"".join(distinct), ID), sizes, coded.indices.to_numpy())

    def of_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words in a row, and how many each has; words that differ in case or signs share them."""
        if not self.by_sign:
            return self.recalled(words)
        split = pc.extract_regex(words, WORD_AND_SIGNS)
        letters = pc.coalesce(pc.ascii_lower(pc.struct_field(split, "letters")), words)
        signs = pc.fill_null(pc.struct_field(split, "signs"), "")
        ids, sizes = self.recalled(pa.concat_arrays([letters, signs]))
        both = np.arange(2 * len(words)).reshape(2, -1).T.reshape(-1)
        return chosen(ids, sizes, both)[0], sizes.reshape(2, -1).sum(axis=0, dtype=np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has.  No text may be null."""
        if not self.by_word:
            found = self.encoded(texts.to_pylist())
            return np.frombuffer(b"".join(found), ID), np.array([len(ids) // ID.itemsize for ids in found], np.int64)
        # White space beyond ASCII stays within words; the tokenizer takes care of it.
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        ids, sizes = chosen(*self.of_distinct(coded.dictionary), coded.indices.to_numpy())
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        offsets = split.offsets.to_numpy()
        return ids, np.diff(ends[offsets - offsets[0]])


def chosen(ids: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and sizes of ``words``, given by number, out of all words' ``ids`` in a row and their ``sizes``."""
    begin = np.cumsum(sizes, dtype=np.int32) - sizes
    own = sizes[words]
    at = np.repeat(begin[words] - (np.cumsum(own, dtype=np.int32) - own), own)
    at += np.arange(len(at), dtype=np.int32)
    return ids[at], own


def in_portions(batch: pa.RecordBatch, column: str, size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """A batch in slices of bounded bytes in a text column; a longer text stands alone."""
    total = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(total):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + size, side="right")))
        yield batch.slice(start, end - start)
        start = end


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this process, so that a worker's tasks share its memory of words."""
    return TextEncoder(path)
