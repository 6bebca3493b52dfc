"""Adaptive range coder for token ids, many independent blocks in step.

Ids are cut into blocks.  Each block starts with empty predictors, so it can be
read on its own.  Two predictors remember which id last followed the previous
id, and the previous two.  A third knows how often each id came so far; it is
brought up to date whenever the block has doubled.  Ids that are new to a block
get a chance by the number of their binary digits, as frequent ids are small.
The chances are mixed by how often each predictor was right of late, and the
mixture drives an arithmetic coder.

The reader takes each step of all blocks together, as columns of NumPy arrays.
The writer has all ids at hand: it finds what each predictor says of them by
sorting, and takes only the mixture and the arithmetic coder step by step.
"""

from __future__ import annotations

import numpy as np

#: Ids in a block.
BLOCK = 4096
#: Ids must be smaller than this.
ID_LIMIT = 2**18

U = np.uint64
TOTAL_BITS = U(32)
SETTLED, NARROW = U(2**48), U(2**32)
WORD_BITS = U(16)
CLASSES = 19
CONTEXTS_1, CONTEXTS_2 = 2**9, 2**10
#: Chance units that each class has at least, so that every id keeps a part of the range.
LEAST = 640
STEPS_BETWEEN_SPREADS = 32
#: Ids of a block after which they are counted for the first time; a power of two.
FIRST_COUNT = 64
#: Blocks whose ids the writer sorts at a time.
BLOCKS_AT_ONCE = 32

#: The class of an id is its number of binary digits, 0 for id 0.
CLASS = np.frexp(np.arange(ID_LIMIT))[1].astype(np.int64)
#: By class: the smallest id, and the power of two that tells how many ids there are.
SMALLEST = np.array([0, *(2**c for c in range(CLASSES - 1))], U)
DIGITS = np.array([0, *range(CLASSES - 1)], U)

# How often the predictors were right of late, as shares of 2**16: the one of two
# ids, that of one id where the first was wrong, and the counts where both were.
# They stay between 1/64 and 7/8, the last one below 3/4.
FIRST_RIGHTS = np.array([[2**13], [2**13], [2**15]], U)
#: How fast the shares follow what is seen, as a power of two.
PACE = U(5)
#: What a share gains in a step, and what it gains on top if its predictor was right.
GAIN, GAIN_IF_RIGHT = U(2**5), np.array([[1760], [1760], [1504]], U)


def contexts(last: np.ndarray, before_last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places where the two predictors remember what followed the last id, and the last two."""
    mixed = last * U(0x9E3779B97F4A7C15)
    return mixed >> U(64 - 9), ((mixed ^ before_last) * U(0xC2B2AE3D27D4EB4F)) >> U(64 - 10)


def follow(rights: np.ndarray, right: np.ndarray, asked: np.ndarray) -> None:
    """Bring the shares of all predictors up to date; counts that were not ``asked`` keep theirs."""
    change = right * GAIN_IF_RIGHT
    change += GAIN
    change -= rights >> PACE
    change[2] *= asked
    rights += change


def foreseen_parts(rights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in the range of 2**32 the id foreseen after two ids ends, and then the one foreseen after one."""
    end_2 = rights[0] << U(16)
    return end_2, end_2 + (U(2**16) - rights[0]) * rights[1]


def open_parts(begin: np.ndarray, right: np.ndarray, counted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How the range of 2**32 is divided from ``begin`` on.

    First each of the ``counted`` ids has a part as wide as the first number.
    New ids begin at the second, in units of the third.
    """
    if not counted:
        return np.zeros_like(begin), begin, (U(2**32) - begin) >> U(16)
    each = (((U(2**32) - begin) >> U(16)) * right) >> U(counted.bit_length() - 1)
    new = begin + each * U(counted)
    return each, new, (U(2**32) - new) >> U(16)


def spread(seen: np.ndarray) -> np.ndarray:
    """Where the part of each class begins in 2**16, by how often it was seen; classes are the first axis."""
    begins = np.zeros((CLASSES + 1, *seen.shape[1:]), np.int64)
    np.cumsum(seen * (2**16 - LEAST * CLASSES) // seen.sum(axis=0) + LEAST, axis=0, out=begins[1:])
    begins[-1] = 2**16
    return begins


def in_blocks(ids: np.ndarray) -> np.ndarray:
    """Ids as one row per block, the last one filled up with zeros."""
    blocks = -(-len(ids) // BLOCK)
    return np.pad(ids, (0, blocks * BLOCK - len(ids))).reshape(blocks, BLOCK)


def came_last(places: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each id is the one that last came at its place in its block."""
    order = np.argsort(places.astype(np.uint16), axis=1, kind="stable")
    order += np.arange(len(ids))[:, None] * BLOCK
    both = (places.astype(np.uint32) << np.uint32(18) | ids).take(order)
    found = np.zeros(ids.shape, bool)
    found.reshape(-1)[order[:, 1:]] = both[:, 1:] == both[:, :-1]
    return found


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the ids that were counted before each id: how many are smaller, and how many are equal."""
    rows = np.arange(len(ids))[:, None] * BLOCK
    order = np.argsort(ids, axis=1) + rows
    inorder = ids.take(order)
    number = np.zeros(ids.shape, np.int64)
    number.reshape(-1)[order[:, 1:]] = np.cumsum(inorder[:, 1:] != inorder[:, :-1], axis=1)
    number += rows
    smaller, equal = np.zeros(ids.shape, np.uint16), np.zeros(ids.shape, np.uint16)
    counted = FIRST_COUNT
    while counted < BLOCK:
        times = np.bincount(number[:, :counted].reshape(-1), minlength=ids.size).reshape(ids.shape).astype(np.uint16)
        before = np.cumsum(times, axis=1, dtype=np.uint16) - times
        now = slice(counted, 2 * counted)
        smaller[:, now], equal[:, now] = before.take(number[:, now]), times.take(number[:, now])
        counted *= 2
    return smaller, equal


def class_parts(classes: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the part of each id's class begins in 2**16, and how wide it is."""
    blocks, spreads = len(classes), BLOCK // STEPS_BETWEEN_SPREADS
    at = np.arange(blocks * spreads).repeat(STEPS_BETWEEN_SPREADS).reshape(classes.shape)
    at = classes * (blocks * spreads) + at
    seen = np.bincount(at[new], minlength=CLASSES * blocks * spreads).reshape(CLASSES, blocks, spreads)
    begins = spread(np.cumsum(seen, axis=2) - seen + 1)
    return begins[:-1].take(at), np.diff(begins, axis=0).take(at)


def foreseen(ids: np.ndarray) -> list[np.ndarray]:
    """What the predictors say of each id of some blocks, with one row per step.

    These are: whether each of them is right, how many counted ids are smaller
    and equal, and the begin and width of the part of the id's class.
    """
    past = np.pad(ids, ((0, 0), (2, 0))).astype(U)
    places_1, places_2 = contexts(past[:, 1:-1], past[:, :-2])
    right_2 = came_last(places_2, ids)
    right_1 = came_last(places_1, ids) & ~right_2
    smaller, equal = frequencies(ids)
    new = ~(right_1 | right_2 | (equal > 0))
    new[:, :FIRST_COUNT] = True
    begin, width = class_parts(CLASS[ids], new)
    return [found.T for found in (right_2, right_1, smaller, equal, begin.astype(np.uint16), width.astype(np.uint16))]


def encode(ids: np.ndarray) -> list[bytes]:
    """Code for each block of ids."""
    if len(ids) and int(ids.max()) >= ID_LIMIT:
        raise ValueError(f"ids must be below {ID_LIMIT}")
    rows = in_blocks(ids.astype(np.uint32, copy=False))
    blocks = len(rows)
    if not blocks:
        return []
    found = [foreseen(rows[i : i + BLOCKS_AT_ONCE]) for i in range(0, blocks, BLOCKS_AT_ONCE)]
    found = [np.ascontiguousarray(np.concatenate(one, axis=1)) for one in zip(*found, strict=True)]
    steps = np.ascontiguousarray(rows.T)
    rights = np.repeat(FIRST_RIGHTS, blocks, axis=1)
    low, width = np.zeros(blocks, U), np.full(blocks, 2**64 - 1, U)
    out = np.zeros((blocks, 2 * BLOCK + 8), "<u2")
    words, origin = out.reshape(-1), np.arange(blocks) * out.shape[1]
    end = origin.copy()
    for first in range(0, BLOCK, STEPS_BETWEEN_SPREADS):
        now = slice(first, first + STEPS_BETWEEN_SPREADS)
        counted = 0 if first < FIRST_COUNT else 2 ** (first.bit_length() - 1)
        right_2, right_1, smaller, equal, begin, size = (one[now] for one in found)
        right = np.stack([right_2, right_1, equal > 0], axis=1)
        asked = ~(right_2 | right_1) & (counted > 0)
        shares = np.empty((3, *asked.shape), U)
        for step in range(STEPS_BETWEEN_SPREADS):
            shares[:, step] = rights
            follow(rights, right[step], asked[step])
        end_2, end_1 = foreseen_parts(shares)
        each, new, new_unit = open_parts(end_1, shares[2], counted)
        # Each id has its part by the first predictor that is right.
        own, known = CLASS.take(steps[now]), equal > 0
        widths = (new_unit * size) >> DIGITS.take(own)
        starts = new + new_unit * begin + (steps[now] - SMALLEST.take(own)) * widths
        np.copyto(starts, end_1 + each * smaller, where=known)
        np.copyto(widths, each * equal, where=known)
        np.copyto(starts, end_2, where=right_1)
        np.copyto(widths, end_1 - end_2, where=right_1)
        np.copyto(starts, U(0), where=right_2)
        np.copyto(widths, end_2, where=right_2)
        for start, part in zip(starts, widths, strict=True):
            unit = width >> TOTAL_BITS
            low += unit * start
            np.multiply(unit, part, out=width)
            who = np.flatnonzero(narrowed(low, width))
            while who.size:
                at = end.take(who)
                words[at] = low.take(who) >> U(48)
                end[who] = at + 1
                who = widened(low, width, who)
    for shift in (48, 32, 16, 0):
        words[end] = (low >> U(shift)) & U(0xFFFF)
        end += 1
    return [row[:n].tobytes() for row, n in zip(out, end - origin, strict=True)]


def narrowed(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Blocks whose next 16 bits are settled.

    A range that gets narrow while its bits are open is cut at the next
    boundary, which settles them.
    """
    settled = (low ^ (low + width)) < SETTLED
    cut = ~settled & (width < NARROW)
    if cut.any():
        width[cut] = (~low[cut] + U(1)) & (NARROW - U(1))
    return settled | cut


def widened(low: np.ndarray, width: np.ndarray, who: np.ndarray) -> np.ndarray:
    """Drop the settled bits of the blocks ``who``, and return those that have more."""
    own, left = low.take(who) << WORD_BITS, width.take(who) << WORD_BITS
    more = narrowed(own, left)
    low[who], width[who] = own, left
    return who[more]


def counts(came: np.ndarray) -> np.ndarray:
    """Each block's ids in order; an id's frequency is the length of its run.

    The lowest 16 bits hold that length, the next 16 where the run begins, and the others the id.
    """
    n, blocks = came.shape
    inorder = np.sort(came, axis=0)
    change = inorder[1:] != inorder[:-1]
    place, edge = np.arange(n, dtype=np.int32)[:, None], np.ones((1, blocks), bool)
    first = np.maximum.accumulate(np.where(np.concatenate([edge, change]), place, 0), axis=0)
    last = np.where(np.concatenate([change, edge]), place, n)
    runs = np.minimum.accumulate(last[::-1], axis=0)[::-1] - first + 1
    return (inorder.astype(U) << U(32) | (first << 16 | runs).astype(U)).reshape(-1)


def decode(blocks: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that ``encode`` was given."""
    if not blocks:
        return np.zeros(0, np.uint32)
    n = len(blocks)
    longest = max(map(len, blocks)) // 2
    code = np.zeros((n, longest + 8), U)
    for row, block in zip(code, blocks, strict=True):
        row[: len(block) // 2] = np.frombuffer(block, "<u2")
    words, at = code.reshape(-1), np.arange(n) * code.shape[1] + 4
    # What came after one id, then after two; at first, no id is foreseen.
    after = np.full(n * (CONTEXTS_1 + CONTEXTS_2), ID_LIMIT, np.uint32)
    base = np.stack([np.arange(n) * CONTEXTS_1, np.arange(n) * CONTEXTS_2 + n * CONTEXTS_1])
    places = np.zeros((2, n), np.int64)
    last = before_last = np.zeros(n, U)
    rights, right = np.repeat(FIRST_RIGHTS, n, axis=1), np.zeros((3, n), bool)
    seen = np.ones((CLASSES, n), np.int64)
    begins, counted, known_ids = spread(seen), 0, None
    low, width = np.zeros(n, U), np.full(n, 2**64 - 1, U)
    value = (code[:, 0] << U(48)) | (code[:, 1] << U(32)) | (code[:, 2] << U(16)) | code[:, 3]
    came = np.zeros((BLOCK, n), np.uint32)
    for step in range(1, BLOCK + 1):
        places[0], places[1] = contexts(last, before_last)
        places += base
        after_1, after_2 = after.take(places)
        end_2, end_1 = foreseen_parts(rights)
        unit = width >> TOTAL_BITS
        point = (value - low) // unit
        np.less(point, end_2, out=right[0])
        asked = point >= end_1
        np.logical_not(right[0] | asked, out=right[1])
        right[2] = False
        ids = np.where(right[0], after_2, after_1)
        start = end_2 * right[1]
        part = np.where(right[0], end_2, end_1 - end_2)
        who = np.flatnonzero(asked)
        if who.size:
            begin = end_1.take(who)
            each, new, new_unit = open_parts(begin, rights[2].take(who), counted)
            beyond = point.take(who)
            is_new = beyond >= new
            if counted:
                known = np.flatnonzero(~is_new)
                own, one, from_1 = who.take(known), each.take(known), begin.take(known)
                found = known_ids.take(((beyond.take(known) - from_1) // one).view(np.int64) * n + own)
                right[2, own] = True
                ids[own] = found >> U(32)
                start[own] = from_1 + one * (found >> U(16) & U(0xFFFF))
                part[own] = one * (found & U(0xFFFF))
            others = np.flatnonzero(is_new)
            who, new, new_unit = who.take(others), new.take(others), new_unit.take(others)
            beyond = beyond.take(others) - new
            begin = begins[:, who]
            level = (beyond // new_unit).view(np.int64)
            classes = np.minimum((begin[1:] <= level).view(np.uint8).sum(axis=0, dtype=np.uint8), CLASSES - 1).astype(np.int64)
            in_row = classes * who.size + np.arange(who.size)
            first, digits = begin.take(in_row), DIGITS.take(classes)
            size = (new_unit * (begin.take(in_row + who.size) - first).view(U)) >> digits
            first = new_unit * first.view(U)
            place = np.minimum((beyond - first) // size, (U(1) << digits) - U(1))
            ids[who] = place + SMALLEST.take(classes)
            start[who] = new + first + place * size
            part[who] = size
            if counted:
                seen.reshape(-1)[classes * n + who] += 1
        if not counted:
            seen[CLASS.take(ids), np.arange(n)] += 1
        low += unit * start
        np.multiply(unit, part, out=width)
        after[places] = ids
        came[step - 1] = ids
        follow(rights, right, asked if counted else False)
        if FIRST_COUNT <= step < BLOCK and step & (step - 1) == 0:
            counted, known_ids = step, counts(came[:step])
        if step % STEPS_BETWEEN_SPREADS == 0:
            begins = spread(seen)
        before_last, last = last, ids.astype(U)
        who = np.flatnonzero(narrowed(low, width))
        while who.size:
            place = at.take(who)
            value[who] = (value.take(who) << WORD_BITS) | words.take(place)
            at[who] = place + 1
            who = widened(low, width, who)
    return came.T.reshape(-1)[:n_ids]
