"""Context-mixing range coder for token ids.

Ids are coded in sections, each cut into blocks that know nothing of each other, so any block can
be read alone. Order 0 predicts every id by its share of the section. Within a block, order 1
predicts the id that last followed the same id, order 2 the one that last followed the same two.
The three predictions are mixed by how often each held before, given how reliable the other two
have been in their contexts. The blocks of a section are coded side by side: numpy takes one id of
each at a time. The reader runs the model along with that; the writer, who has all ids, finds the
same predictions beforehand by sorting each block's places by context.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Ids in a block at most, and blocks coded side by side at most.
BLOCK, LANES = 2048, 2048
#: Blocks whose predictions are found at once.
AT_ONCE = 32
#: Slots of a block's tables for the contexts of order 1 and 2.
ONE, TWO = 1 << 10, 1 << 11
#: The shares of all ids in a section add up to this at most.
SHARES = 1 << 18
#: A prediction's reliability: 0 for none, else 1 and the times it held in a row, up to this.
SURE = 4
#: What a prediction that held adds to the reliability 1, by its reliability so far.
NEXT = np.minimum(np.arange(8, dtype=np.int32), SURE - 1)
#: The counts of the three orders lie in one number, each in so many bits.
COUNT = 16
EVEN = 1 | 1 << COUNT | 1 << 2 * COUNT
#: What order 0, 1 and 2 add to it when they give an id.
GIVEN = np.array([2 << 2 * COUNT, 2 << COUNT, 2])
WORD, LOWER = np.uint64(32), np.uint64(0xFFFFFFFF)
HEAD = struct.Struct("<4sIQII")
MAGIC = b"TIDS"


def split_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The counts of order 2, 1 and 0."""
    most = (1 << COUNT) - 1
    return counts & most, counts >> COUNT & most, counts >> 2 * COUNT


class Table:
    """What followed each context last in every block, and how reliable that has been, in one number."""

    def __init__(self, lanes: int, slots: int):
        self.base, self.mask = np.arange(lanes) * slots, slots - 1
        self.held = np.zeros(lanes * slots, np.int32)  # small tables stay in the processor's cache

    def predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The id that order 1 or 2 expects in each block, and its reliability."""
        self.at = self.base + (contexts & self.mask)
        now = self.held.take(self.at)
        self.trust = now & 7
        return now >> 3, self.trust

    def learn(self, ids: np.ndarray, right: np.ndarray) -> None:
        """``ids`` are each id times 8, plus 1."""
        self.held[self.at] = ids + NEXT.take(self.trust) * right


class Mixer:
    """The model of many blocks, each after the same number of ids."""

    def __init__(self, lanes: int):
        self.one, self.two = Table(lanes, ONE), Table(lanes, TWO)
        # How often order 2, 1 and 0 gave the id, for each pair of reliabilities.
        self.states = np.arange(lanes) * (SURE + 1) ** 2
        self.given = np.full(lanes * (SURE + 1) ** 2, EVEN)
        self.last = self.before = np.zeros(lanes, np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The shares of order 2, 1 and 0."""
        self.second, trust = self.two.predict(self.last * 31 + self.before * 2729)
        self.first, other = self.one.predict(self.last)
        self.state = self.states + (trust * (SURE + 1) + other)
        self.counts = self.given.take(self.state)
        return split_counts(self.counts)

    def learn(self, ids: np.ndarray, by_two: np.ndarray, by_one: np.ndarray) -> None:
        """Take in the next id of each block and which order gave it."""
        self.given[self.state] = self.counts + GIVEN.take(by_one.view(np.int8) + (by_two.view(np.int8) << 1))
        held = (ids << 3 | 1).astype(np.int32)
        self.one.learn(held, ids == self.first)
        self.two.learn(held, by_two)
        self.last, self.before = ids, self.last


def spans(two: np.ndarray, one: np.ndarray, none: np.ndarray, by_two: np.ndarray, by_one: np.ndarray,
          starts: np.ndarray, shares: np.ndarray, all_shares: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each id's part of the range begins, and its size: order 2 comes first, then order 1, then order 0."""
    first = two * all_shares
    size = np.where(by_two, first, np.where(by_one, one * all_shares, none * shares))
    return np.where(by_two, 0, np.where(by_one, first, (two + one) * all_shares + none * starts)), size


def sorted_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each block's places in the order of their keys, as places in the flat array, and where a place has the key of the one before."""
    lanes, steps = keys.shape
    order = keys.astype(np.uint32) * np.uint32(steps) + np.arange(steps, dtype=np.uint32)
    order.sort(axis=1)
    keys = order // np.uint32(steps)
    again = np.zeros(order.shape, bool)
    again[:, 1:] = keys[:, 1:] == keys[:, :-1]
    return order - keys * np.uint32(steps) + np.arange(lanes)[:, None] * steps, again


def foreseen(ids: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a ``Table`` predicts at every place of the blocks: the id and its reliability."""
    places, again = sorted_places(contexts)
    own = ids.take(places)
    held = np.zeros_like(own)
    held[:, 1:] = own[:, :-1] * again[:, 1:]
    right, trust = again & (own == held), again.astype(np.int32)
    run = again
    for back in range(1, SURE):
        run = run[:, 1:] & right[:, : -back]
        trust[:, back:] += run
    found = np.empty_like(own)
    found.reshape(-1)[places] = held << 3 | trust
    return found >> 3, found & 7


def all_spans(ids: np.ndarray, starts: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every id of the blocks, as a ``Mixer`` has it: where its part of the range begins, its size and that of the range."""
    last, before = np.zeros_like(ids), np.zeros_like(ids)
    last[:, 1:], before[:, 2:] = ids[:, :-1], ids[:, :-2]
    second, trust = foreseen(ids, last * 31 + before * 2729 & TWO - 1)
    first, other = foreseen(ids, last & ONE - 1)
    by_two = ids == second
    by_one = (ids == first) & ~by_two
    # What the orders gave before in the same state: running sums, less those where the state begins.
    places, again = sorted_places(trust << 3 | other)
    gives = GIVEN.take(by_one.view(np.int8) + (by_two.view(np.int8) << 1)).take(places)
    sums = np.cumsum(gives, axis=1) - gives
    counts = np.empty_like(sums)
    counts.reshape(-1)[places] = sums - np.maximum.accumulate(np.where(again, 0, sums), axis=1) + EVEN
    two, one, none = split_counts(counts)
    all_shares = int(shares.sum())
    return *spans(two, one, none, by_two, by_one, starts.take(ids), shares.take(ids), all_shares), (two + one + none) * all_shares


def encode_lanes(ids: np.ndarray, starts: np.ndarray, shares: np.ndarray) -> list[np.ndarray]:
    """The coded 32-bit words of each row of ids; order 0 gives id i the ``shares[i]`` from ``starts[i]`` on."""
    lanes, steps = ids.shape
    parts = np.empty((steps, 3, lanes), np.uint32)
    for i in range(0, lanes, AT_ONCE):
        for k, part in enumerate(all_spans(ids[i: i + AT_ONCE], starts, shares)):
            parts[:, k, i: i + AT_ONCE] = part.T
    lane, low, width = np.arange(lanes), np.zeros(lanes, np.uint64), np.full(lanes, np.iinfo(np.uint64).max)
    words, used = np.zeros((lanes, steps + 2), np.uint32), np.zeros(lanes, np.int64)
    for part in parts:
        start, size, total = part.astype(np.uint64)
        unit = width // total
        moved = low + unit * start
        over = np.flatnonzero(moved < low)
        place = used[over]
        while len(over):  # carry into the words written before
            place = place - 1
            words[over, place] += np.uint32(1)
            more = words[over, place] == 0
            over, place = over[more], place[more]
        low, width = moved, unit * size
        full = np.flatnonzero(width <= LOWER)
        words[full, used[full]] = low[full] >> WORD
        used[full] += 1
        low[full] <<= WORD
        width[full] <<= WORD
    words[lane, used], words[lane, used + 1] = low >> WORD, low & LOWER
    return [w[: n + 2] for w, n in zip(words, used)]


def decode_lanes(words: np.ndarray, at: np.ndarray, steps: int, starts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The ids of the blocks whose words begin at ``at``: the inverse of ``encode_lanes``."""
    lanes = len(at)
    mixer, all_shares, by_share = Mixer(lanes), int(shares.sum()), np.repeat(np.arange(len(shares), dtype=np.int32), shares)
    code, at = words[at] << WORD | words[at + 1], at + 2
    width, ids = np.full(lanes, np.iinfo(np.uint64).max), np.zeros((steps, lanes), np.int32)
    for step in range(steps):
        two, one, none = mixer.predict()
        known = two + one
        unit = width // ((known + none) * all_shares).view(np.uint64)
        place = np.minimum((code // unit).view(np.int64), (known + none) * all_shares - 1)
        by_two, rest = place < two * all_shares, place - known * all_shares
        by_one = (rest < 0) & ~by_two
        # Unsigned numbers are divided faster.
        now = by_share.take((np.maximum(rest, 0).view(np.uint64) // none.view(np.uint64)).view(np.int64))
        start, size = spans(two, one, none, by_two, by_one, starts.take(now), shares.take(now), all_shares)
        now = np.where(by_two, mixer.second, np.where(by_one, mixer.first, now))
        code, width = code - unit * start.view(np.uint64), unit * size.view(np.uint64)
        full = np.flatnonzero(width <= LOWER)
        code[full] = code[full] << WORD | words[at[full]]
        at[full] += 1
        width[full] <<= WORD
        ids[step] = now
        mixer.learn(now, by_two, by_one)
    return ids.T


def scaled(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each id's share begins, and its size: at least 1, else in proportion to its count."""
    shares = 1 + counts * (SHARES - len(counts)) // max(int(counts.sum()), 1)
    return np.cumsum(shares) - shares, shares


def encode_ids(ids: np.ndarray) -> bytes:
    """One section: a head, the ids that occur with their counts, each block's checksum and size, its words.

    The last block is filled up with the section's first id. Small sections have shorter blocks.
    """
    if len(ids) and ids.min() >= 0 and ids.max() < SHARES:  # counting is faster than sorting
        counts = np.bincount(ids)
        found = np.flatnonzero(counts)
        places, counts = np.cumsum(counts > 0, dtype=np.int32)[ids] - 1, counts[found]
    else:
        found, places, counts = np.unique(ids.astype(np.int64), return_inverse=True, return_counts=True)
    if len(found) and (found[0] < 0 or found[-1] >> 32 or len(found) >= SHARES):
        raise ValueError(f"a section holds fewer than {SHARES} different unsigned 32-bit ids")
    length = min(BLOCK, max(512, -(-len(ids) // LANES)))
    blocks = np.zeros((-(-len(ids) // length), length), "<i4")
    blocks.reshape(-1)[: len(ids)] = places
    del places
    sums = [zlib.crc32(b) for b in blocks]
    words = [w for i in range(0, len(blocks), LANES) for w in encode_lanes(blocks[i: i + LANES], *scaled(counts))]
    table = zlib.compress(np.array([np.diff(found, prepend=0), counts], "<u4").tobytes())
    index = np.array([sums, [len(w) for w in words]], "<u4")
    return b"".join([HEAD.pack(MAGIC, length, len(ids), len(found), len(table)), table, index.tobytes(),
                     *[w.astype("<u4").tobytes() for w in words]])


def decode_ids(section: bytes) -> np.ndarray:
    """The ids of a section; raises ValueError if a block is damaged."""
    magic, length, n, different, size = HEAD.unpack_from(section)
    if magic != MAGIC:
        raise ValueError("not a section of token ids")
    steps, counts = np.frombuffer(zlib.decompress(section[HEAD.size: HEAD.size + size]), "<u4").reshape(2, different).astype(np.int64)
    number, begin = -(-n // length), HEAD.size + size
    sums, sizes = np.frombuffer(section, "<u4", 2 * number, begin).reshape(2, number).astype(np.int64)
    words = np.frombuffer(section, "<u4", offset=begin + 8 * number)
    if sizes.sum() != len(words):
        raise ValueError("a section of token ids is cut off")
    words, starts = np.append(words, [0, 0]).astype(np.uint64), np.cumsum(sizes) - sizes
    blocks = [decode_lanes(words, starts[i: i + LANES], length, *scaled(counts)) for i in range(0, number, LANES)]
    if [zlib.crc32(b) for part in blocks for b in np.ascontiguousarray(part, "<u4")] != sums.tolist():
        raise ValueError("a block of token ids is damaged")
    return np.cumsum(steps)[np.concatenate([*blocks, np.zeros((0, length), np.int32)]).reshape(-1)[:n]]
