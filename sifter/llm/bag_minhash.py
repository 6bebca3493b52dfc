"""Weighted MinHash signatures of word shingles, computed for many texts at once.

Each shingle of a text weighs as often as it occurs.  Over every shingle stands
a random process of points in time; the more weight a text gives the shingle,
the more of its points the text sees.  A signature holds, for each of its
places, the time of the first point that any shingle of the text has there.  Two
texts agree in a place with a chance equal to their weighted Jaccard
similarity, the overlap of their multisets of shingles.

Weights are split into ranges that double: 1, 2, 3-4, 5-8 and so on.  Each range
has a process of its own, with points spread evenly over its weights, so a
shingle that occurs a thousand times needs eleven processes, not a thousand.
Points are drawn in order of time and only as far as the signature needs them.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
PLACES = 100

U = np.uint64
#: Time by which nearly all places of a text of weight 1 have a point: PLACES * (ln PLACES + 2).
FIRST_LIMIT = PLACES * (np.log(PLACES) + 2)
POINTS_AT_ONCE = 8

SPACE = np.zeros(256, bool)
SPACE[list(b" \t\n\r\v\f")] = True
#: An odd number has an inverse modulo 2**64, so a word's hash doesn't depend on where it stands.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def scrambled(values: np.ndarray) -> np.ndarray:
    """A 64-bit mix of unsigned values."""
    h = (values ^ (values >> U(32))) * U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    return h ^ (h >> U(32))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 up to base ** (n - 1), modulo 2**64."""
    steps = np.full(n, base, U)
    steps[:1] = 1
    return np.cumprod(steps)


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle of five lower-case words.

    A text of one to four words has one shingle, a text without words none.
    """
    coded = [text.lower().encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b" ".join([b"", *coded, b""]), np.uint8)
    space = SPACE[data]
    begin = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    end = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.cumsum((data.astype(U) + U(1)) * powers(BASE, len(data)))
    words = scrambled((sums[end - 1] - sums[begin - 1]) * powers(INVERSE, len(data))[begin])
    text_ends = np.cumsum([len(c) + 1 for c in coded])
    text = np.searchsorted(text_ends, begin, side="right")

    mixed = np.zeros(len(words), U)
    for i in range(min(WORDS, len(words))):
        mixed[: len(words) - i] += words[i:] * U(pow(BASE, i + 1, 2**64))
    n_words = np.bincount(text, minlength=len(texts))
    first = np.cumsum(n_words) - n_words
    whole = np.arange(len(words)) - first[text] + WORDS <= n_words[text]
    found = [(text[whole], scrambled(mixed[whole]))]
    for short in np.flatnonzero((n_words > 0) & (n_words < WORDS)):
        own = words[first[short] : first[short] + n_words[short]]
        value = (own * powers(BASE, len(own) + 1)[1:]).sum(keepdims=True, dtype=U) + U(len(own))
        found.append((np.array([short]), scrambled(value)))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def weighted(text: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ordered by text, and how often each occurs.

    44 bits of the hash are kept, so that text and shingle sort as one number.
    """
    both = np.sort((text.astype(U) << U(44)) | (shingle >> U(20)))
    first = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])) if len(both) else np.zeros(0, np.int64)
    times = np.diff(np.append(first, len(both)))
    both = both[first]
    return (both >> U(44)).astype(np.int64), both & U(2**44 - 1), times


def draw(
    earliest: np.ndarray, limit: np.ndarray, text: np.ndarray, seed: np.ndarray, low: np.ndarray,
    size: np.ndarray, weight: np.ndarray,
) -> None:
    """Put each process's points up to its text's time limit into ``earliest`` (text, place)."""
    time, drawn, at_once = np.zeros(len(text)), 0, 1
    while len(text):
        number = np.arange(drawn + 1, drawn + at_once + 1, dtype=U) * U(BASE)
        chance = scrambled(seed[:, None] + number)
        gaps = -np.log(((chance >> U(11)).astype(float) + 0.5) * 2.0**-53) / size[:, None]
        gaps[:, 0] += time
        times = np.cumsum(gaps, axis=1)
        where = scrambled(chance)
        level = low[:, None] + (((where >> U(32)) * size[:, None].astype(U)) >> U(32)).astype(np.int64)
        seen = (times <= limit[text][:, None]) & (level < weight[:, None])
        place = text[:, None] * PLACES + ((where & U(2**32 - 1)) * U(PLACES) >> U(32)).astype(np.int64)
        np.minimum.at(earliest.reshape(-1), place[seen], times[seen])
        time, drawn, at_once = times[:, -1], drawn + at_once, POINTS_AT_ONCE
        more = time <= limit[text]
        text, seed, low, size, weight, time = (x[more] for x in (text, seed, low, size, weight, time))


def signatures(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Signature of each text (32-bit values), and its number of shingles; texts without words have 0."""
    text, shingle, weight = weighted(*shingles(texts))
    total = np.bincount(text, weight, minlength=len(texts))
    parts = [(text, scrambled(shingle), np.zeros(len(text), np.int64), np.ones(len(text)), weight)]
    low = 1
    while (more := np.flatnonzero(weight > low)).size:
        seed = scrambled(shingle[more] + U(low * INVERSE % 2**64))
        parts.append((text[more], seed, np.full(len(more), low), np.full(len(more), float(low)), weight[more]))
        low *= 2
    columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
    earliest = np.full((len(texts), PLACES), np.inf)
    limit = FIRST_LIMIT / np.maximum(total, 1)
    limit[total == 0] = 0.0
    while True:
        draw(earliest, limit, *columns)
        open_still = (total > 0) & np.isinf(earliest).any(axis=1)
        if not open_still.any():
            break
        limit = np.where(open_still, limit * 2, 0.0)
        columns = [column[open_still[columns[0]]] for column in columns]
    # Rounded, so that processors that differ in a logarithm's last bit agree.
    return earliest.astype(np.float32).view(np.int32), total.astype(np.int64)
