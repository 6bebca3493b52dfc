"""Tokenising with a word memory, and the range coder, against plain round trips."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sifter.llm import range_coder
from sifter.llm.tokenizing import TextEncoder, in_portions, tokenizer_file

ODD_TEXTS = ["", " ", "One two\n\ntwo", "it's 1234 ...!? (x)", "a\x1cb", "é e\u0301 ß İ ſ", "ouêoi. Èa, caf\u00e9!", "<|endoftext|> x", "语言 🙂🙂", "a" * 5000]


def ids_of(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    ids, sizes = encoder.encode(pa.array(texts, pa.string()))
    assert sizes.sum() == len(ids)
    return [own.tolist() for own in np.split(ids, np.cumsum(sizes)[:-1])] if texts else []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name):
    path = tokenizer_file(name)
    plain, encoder = Tokenizer.from_file(path), TextEncoder(path)
    for _ in range(2):  # from scratch, then from memory
        got = ids_of(encoder, ODD_TEXTS)
        assert got == [one.ids for one in plain.encode_batch(ODD_TEXTS, add_special_tokens=False)]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(max_size=30), max_size=5))
def test_any_text_is_encoded_like_the_library_does(texts):
    plain, encoder = test_any_text_is_encoded_like_the_library_does.tools
    got = ids_of(encoder, texts)
    assert got == [one.ids for one in plain.encode_batch(texts, add_special_tokens=False)]


PATH = tokenizer_file("word_bpe_49k.json")
test_any_text_is_encoded_like_the_library_does.tools = (Tokenizer.from_file(PATH), TextEncoder(PATH))


def test_words_are_forgotten_and_learned_again(monkeypatch):
    monkeypatch.setattr("sifter.llm.tokenizing.WORDS_REMEMBERED", 5)
    encoder, plain = TextEncoder(PATH), Tokenizer.from_file(PATH)
    for turn in range(20):
        texts = [" ".join(f"word{chr(97 + (turn * i) % 11)}," for i in range(4)), "always here"]
        assert ids_of(encoder, texts) == [one.ids for one in plain.encode_batch(texts, add_special_tokens=False)]
        assert len(encoder.words) <= 8


def test_portions_hold_every_text_once():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * n for n in (0, 3, 50, 0, 4, 4, 4, 0)]}).slice(1)
    parts = [part["text"].to_pylist() for part in in_portions(batch, "text", 8)]
    assert [list(map(len, part)) for part in parts] == [[3], [50], [0, 4, 4], [4, 0]]


@pytest.mark.parametrize("size", [0, 1, 4095, 4096, 4097, 20_000])
@pytest.mark.parametrize("most", [1, 3, 50_000, range_coder.ID_LIMIT])
def test_coded_ids_come_back(size, most):
    ids = np.random.default_rng(size).integers(0, most, size).astype(np.uint32)
    blocks = range_coder.encode(ids)
    assert len(blocks) == -(-size // range_coder.BLOCK)
    assert (range_coder.decode(blocks, size) == ids).all()


def test_blocks_are_independent_and_repetition_is_short():
    ids = np.tile(np.arange(100, 164, dtype=np.uint32), 256)
    blocks = range_coder.encode(ids)
    assert (range_coder.decode(blocks[2:3], 4096) == ids[8192:12288]).all()
    assert sum(map(len, blocks)) < len(ids) / 4


def test_predictions_found_by_sorting_equal_those_of_a_plain_loop():
    ids = np.random.default_rng(5).integers(0, 40, (2, range_coder.BLOCK)).astype(np.uint32)
    places = ids[::-1] % 7
    right, (smaller, equal) = range_coder.came_last(places, ids), range_coder.frequencies(ids)
    for block in range(2):
        last, counted = {}, []
        for step, (place, own) in enumerate(zip(places[block].tolist(), ids[block].tolist(), strict=True)):
            if step >= range_coder.FIRST_COUNT and step & (step - 1) == 0:
                counted = sorted(ids[block, :step].tolist())
            assert right[block, step] == (last.get(place) == own)
            assert (smaller[block, step], equal[block, step]) == (bisect_left(counted, own), counted.count(own))
            last[place] = own


def test_too_large_ids_are_refused():
    with pytest.raises(ValueError, match="below"):
        range_coder.encode(np.array([range_coder.ID_LIMIT], np.uint32))


def test_frequent_ids_are_short():
    # Ids without any order, so that only their frequencies help: 4.4 bits each, and what new ones cost.
    draw = np.random.default_rng(3)
    names = draw.choice(range_coder.ID_LIMIT, 200, replace=False)
    chances = 1 / np.arange(1, 201) ** 1.5
    chances /= chances.sum()
    ids = draw.choice(names, 8 * range_coder.BLOCK, p=chances).astype(np.uint32)
    blocks = range_coder.encode(ids)
    assert (range_coder.decode(blocks, len(ids)) == ids).all()
    assert 8 * sum(map(len, blocks)) / len(ids) < -(chances * np.log2(chances)).sum() + 2
