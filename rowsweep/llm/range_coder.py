"""Adaptive context-mixing range coder for token ids.

A block's ids are dealt to lanes, consecutive stretches that are coded side by
side with one shared model, so each step is a few array operations over all
lanes.  The model predicts the next id three ways: the id that last followed the
same two ids, the id that last followed the same one, and the frequencies of
all ids so far.  How often each prediction came true, for each confidence that
it had, gives the weights with which they are mixed.  The mixed probabilities
drive a range coder with 64-bit state, and the model learns after every few
steps, on both sides alike.  Every block starts from an empty model.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"CMR1"
#: Magic, number of ids, largest id + 1, lanes; then the lanes' word counts and words, then a CRC-32 of all that.
HEADER = struct.Struct("<4sIII")
MAX_ID = (1 << 17) - 1
LANES, LEAST_STEPS, LEARN_STEPS = 4096, 128, 16
MIX_BITS, TABLE_BITS = 12, 18
_LOW32 = np.uint64(32)


class _Model:
    """Predictions that are fixed for ``LEARN_STEPS`` steps at a time."""

    def __init__(self, size: int) -> None:
        self.next1, self.sure1 = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.next2, self.sure2 = np.zeros(1 << TABLE_BITS, np.int64), np.zeros(1 << TABLE_BITS, np.int64)
        self.seen = np.zeros(size, np.int64)
        # For each pair of confidences: how often neither, the shorter and the longer context was right.
        self.right = np.tile(np.array([8, 1, 1], np.int64), (16, 1))
        self._settle()

    def _settle(self) -> None:
        room = (1 << TABLE_BITS) - len(self.seen)
        self.frequency = (1 + self.seen * room // max(int(self.seen.sum()), 1)).astype(np.uint64)
        self.below = np.cumsum(self.frequency) - self.frequency
        self.total = self.frequency.sum()
        weights = 1 + self.right * ((1 << MIX_BITS) - 3) // self.right.sum(1, keepdims=True)
        weights[:, 0] += (1 << MIX_BITS) - weights.sum(1)
        self.weight = weights.astype(np.uint64).ravel()
        self.weight_below = (np.cumsum(weights, 1) - weights).astype(np.uint64).ravel()

    def predict(self, last: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
        """Place in the long table, both predicted ids and the row of mixing weights."""
        pair = (last * 40503 + before * 10007) & ((1 << TABLE_BITS) - 1)
        return pair, self.next1[last], self.next2[pair], (self.sure2[pair] * 4 + self.sure1[last]) * 3

    def learn(self, last, pair, short, long, mix, chosen, ids) -> None:
        # Where a context repeats within the steps, its last occurrence counts.
        self.sure1[last] = np.where(short == ids, np.minimum(self.sure1[last] + 1, 3), 0)
        self.sure2[pair] = np.where(long == ids, np.minimum(self.sure2[pair] + 1, 3), 0)
        self.next1[last], self.next2[pair] = ids, ids
        self.right += np.bincount(mix + chosen, minlength=48).reshape(16, 3)
        self.seen += np.bincount(ids, minlength=len(self.seen))
        self._settle()


def encode(ids: np.ndarray) -> bytes:
    """One block from ids of 0 to ``MAX_ID``."""
    ids = np.asarray(ids, np.int64)
    size = int(ids.max()) + 1 if len(ids) else 1
    if size > MAX_ID + 1 or (len(ids) and ids.min() < 0):
        raise ValueError(f"ids must be 0 to {MAX_ID}")
    lanes = max(1, min(LANES, len(ids) // LEAST_STEPS))
    steps = -(-len(ids) // lanes)
    rows = np.zeros((steps + 2, lanes), np.int64)
    rows[2:] = np.pad(ids, (0, steps * lanes - len(ids))).reshape(lanes, steps).T
    model = _Model(size)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    words, used = np.zeros((lanes, steps + 2), np.uint32), np.zeros(lanes, np.int64)

    def put(lane: np.ndarray) -> None:
        words[lane, used[lane]] = low[lane] >> _LOW32
        used[lane] += 1
        low[lane] <<= _LOW32

    for start in range(2, steps + 2, LEARN_STEPS):
        now = rows[start : start + LEARN_STEPS]
        last, before = rows[start - 1 : start - 1 + len(now)], rows[start - 2 : start - 2 + len(now)]
        pair, short, long, mix = model.predict(last, before)
        chosen = np.where(now == long, 2, (now == short).astype(np.int64))
        spelled = chosen == 0
        part_below, part = model.weight_below[mix + chosen], model.weight[mix + chosen]
        below = np.where(spelled, model.below[now], np.uint64(0))
        width = np.where(spelled, model.frequency[now], model.total)
        for k in range(len(now)):
            unit = span >> np.uint64(MIX_BITS)
            small = unit * part[k] // model.total
            moved = low + (unit * part_below[k] + small * below[k])
            for lane in np.flatnonzero(moved < low):  # a carry into the words already written
                place = used[lane] - 1
                while words[lane, place] == 0xFFFFFFFF:
                    words[lane, place] = 0
                    place -= 1
                words[lane, place] += 1
            low, span = moved, small * width[k]
            full = np.flatnonzero(span >> _LOW32 == 0)
            put(full)
            span[full] <<= _LOW32
        model.learn(*(x.ravel() for x in (last, pair, short, long, mix, chosen, now)))
    for _ in range(2):
        put(np.arange(lanes))
    data = words[np.arange(words.shape[1])[None, :] < used[:, None]]
    block = HEADER.pack(MAGIC, len(ids), size, lanes) + used.astype("<u4").tobytes() + data.astype("<u4").tobytes()
    return block + struct.pack("<I", zlib.crc32(block))


def decode(block: bytes) -> np.ndarray:
    """The ids of a block; a damaged one raises ``ValueError``."""
    if len(block) < HEADER.size + 4 or zlib.crc32(block[:-4]) != struct.unpack("<I", block[-4:])[0]:
        raise ValueError("the block's checksum does not match")
    magic, count, size, lanes = HEADER.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a block of this format")
    used = np.frombuffer(block, "<u4", lanes, HEADER.size).astype(np.int64)
    words = np.append(np.frombuffer(block[HEADER.size + 4 * lanes : -4], "<u4"), [0]).astype(np.uint64)
    at = np.cumsum(used) - used
    steps = -(-count // lanes)
    rows = np.zeros((steps + 2, lanes), np.int64)
    model = _Model(size)
    code, span = words[at] << _LOW32 | words[at + 1], np.full(lanes, ~np.uint64(0))
    at = at + 2
    for start in range(2, steps + 2, LEARN_STEPS):
        spelling = np.repeat(np.arange(size), model.frequency.astype(np.int64))
        seen = []
        for k in range(start, min(start + LEARN_STEPS, steps + 2)):
            last = rows[k - 1]
            pair, short, long, mix = model.predict(last, rows[k - 2])
            unit = span >> np.uint64(MIX_BITS)
            value = code // unit
            chosen = (value >= model.weight_below[mix + 1]).astype(np.int64) + (value >= model.weight_below[mix + 2])
            code = code - unit * model.weight_below[mix + chosen]
            small = unit * model.weight[mix + chosen] // model.total
            spelled = np.flatnonzero(chosen == 0)
            ids = np.where(chosen == 2, long, short)
            own = spelling[np.minimum(code[spelled] // small[spelled], model.total - np.uint64(1))]
            ids[spelled] = own
            code[spelled] -= small[spelled] * model.below[own]
            span = small * model.total
            span[spelled] = small[spelled] * model.frequency[own]
            full = np.flatnonzero(span >> _LOW32 == 0)
            code[full] = code[full] << _LOW32 | words[at[full]]
            span[full] <<= _LOW32
            at[full] += 1
            rows[k] = ids
            seen.append((last, pair, short, long, mix, chosen, ids))
        model.learn(*(np.concatenate(x) for x in zip(*seen)))
    return rows[2:].T.ravel()[:count].astype(np.uint32)
