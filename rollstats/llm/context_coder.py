"""An adaptive context-mixing range coder for token ids that codes many blocks side by side.

A block's model starts fresh, so each block can be read without the others. Three
orders predict the next id. The two and the one preceding ids each remember which
id followed them last and how often that was right; order 0 counts all ids of the
block so far. Whether a remembered id comes next is one coded decision, whose
probability is a logistic mix of all three orders' with weights that learn from
every outcome. An id that neither remembers is coded by its order-0 counts, one
four-bit digit after another.

All blocks of a call advance together, one id per step, so each step is a few array
operations over the blocks. The model only uses integers, so that every machine
decodes what any other has written.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
SLOTS = 2048
MAX_ID = 1 << 16
_FULL = np.uint64((1 << 48) - 1)
_U = np.uint64
# A digit's count grows by this with each id, so the product of two totals stays below the narrowest interval.
_STEP = 7
_NARROWEST = 1 << 28
_ONE = 1 << 16
_LEAST = 64
_TRUST = 8
_WEIGHT, _LEARN = 1 << 16, 17
# ln(p / (1 - p)) in 256ths for probabilities in 4096ths, and its inverse in 65536ths.
_SHARES = (np.arange(4096) + 0.5) / 4096
_STRETCH = np.round(np.log(_SHARES / (1 - _SHARES)) * 256).astype(np.int64)
_SQUASH = np.round(_ONE / (1 + np.exp(-np.arange(-2047, 2048) / 256))).astype(np.int64).clip(_LEAST, _ONE - _LEAST)


class _Range:
    """The coding interval of every block, and the bytes written or read so far."""

    def __init__(self, blocks: int, data: np.ndarray | None, at: np.ndarray):
        self.low = np.zeros(blocks, dtype=_U)
        self.range = np.full(blocks, _FULL, dtype=_U)
        self.reading, self.data, self.at = data is not None, data, at.copy()
        if self.reading:
            self.code = np.zeros(blocks, dtype=_U)
            for _ in range(3):
                self.code = (self.code << _U(16)) | self.data[self.at]
                self.at += 1
        else:
            self.data = np.zeros(int(at[-1]) if len(at) else 0, dtype=np.uint16)

    def target(self, lanes: np.ndarray, total: np.ndarray | np.uint64) -> np.ndarray:
        """Where in 0..total the coded symbol lies."""
        return np.minimum((self.code[lanes] - self.low[lanes]) // (self.range[lanes] // total), total - _U(1)).astype(np.int64)

    def narrow(self, lanes: np.ndarray, below: np.ndarray, count: np.ndarray, total: np.ndarray | np.uint64) -> None:
        unit = self.range[lanes] // total
        self.low[lanes] += unit * below.astype(_U)
        self.range[lanes] = unit * count.astype(_U)

    def settle(self, lanes: np.ndarray) -> None:
        """Move on by the leading bits that no later symbol can change."""
        low, width = self.low[lanes], self.range[lanes]
        while True:
            settled = (low ^ ((low + width) & _FULL)) < _U(1 << 32)
            moving = np.flatnonzero(settled | (width < _U(_NARROWEST)))
            if not len(moving):
                return
            lanes, low, width, settled = lanes[moving], low[moving], width[moving], settled[moving]
            width = np.where(settled, width, (_FULL - low + _U(1)) & _U(_NARROWEST - 1))
            if self.reading:
                self.code[lanes] = ((self.code[lanes] << _U(16)) & _FULL) | self.data[self.at[lanes]]
            else:
                self.data[self.at[lanes]] = (low >> _U(32)).astype(np.uint16)
            self.at[lanes] += 1
            low, width = (low << _U(16)) & _FULL, width << _U(16)
            self.low[lanes], self.range[lanes] = low, width


class _Remembered:
    """The id that last followed each context of one order, and how far it can be trusted."""

    def __init__(self, blocks: int):
        self.next = np.zeros(blocks * SLOTS, dtype=np.int32)
        self.trust = np.zeros(blocks * SLOTS, dtype=np.int8)
        first = np.arange(_TRUST) * _ONE // (_TRUST + 1)
        self.right = np.tile(np.maximum(first, _ONE >> 8), blocks)

    def look_up(self, lanes: np.ndarray, context: np.ndarray) -> None:
        self.slots = lanes * SLOTS + context % SLOTS
        self.guess = self.next[self.slots].astype(np.int64)
        self.trusted = self.trust[self.slots]
        self.rows = lanes * _TRUST + self.trusted
        self.signal = _STRETCH[self.right[self.rows] >> 4]

    def learn(self, now: np.ndarray) -> None:
        right = self.guess == now
        self.right[self.rows] += (right * (_ONE - 1) - self.right[self.rows]) >> 4
        self.trust[self.slots] = np.where(right, np.minimum(self.trusted + 1, _TRUST - 1), np.maximum(self.trusted >> 1, 1))
        self.next[self.slots] = np.where(self.trusted > 3, self.guess, now)


class _Counts:
    """Order-0 counts of ids, as those of each four-bit digit after the digits before it."""

    def __init__(self, blocks: int):
        self.digits = [np.ones((blocks << 4 * level, 16), dtype=np.uint16) for level in range(4)]
        self.total = 16

    def signal(self, lanes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        count = self.digits[3].reshape(-1)[(lanes << 16) + ids].astype(np.int64)
        return _STRETCH[count * 4095 // self.total]

    def code(self, coder: _Range, lanes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        each = np.arange(len(lanes))
        rows = lanes
        for level, digits in enumerate(self.digits):
            counts = digits[rows]
            upto = np.cumsum(counts, axis=1, dtype=np.int32)
            total = upto[:, -1].astype(_U)
            if coder.reading:
                digit = (upto <= coder.target(lanes, total).astype(np.int32)[:, None]).sum(axis=1)
            else:
                digit = ids >> 12 - 4 * level & 15
            count = counts[each, digit]
            coder.narrow(lanes, upto[each, digit] - count, count, total)
            if level % 2:
                coder.settle(lanes)
            rows = rows << 4 | digit
        return rows & MAX_ID - 1

    def learn(self, lanes: np.ndarray, now: np.ndarray) -> None:
        at = (lanes << 16) + now
        for level, digits in enumerate(self.digits):
            digits.reshape(-1)[at >> 12 - 4 * level] += _STEP
        self.total += _STEP


def _is_next(coder: _Range, lanes: np.ndarray, signals: np.ndarray, weights: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Code whether the proposed id comes next, by the mix of the orders' signals."""
    own = weights[:, lanes]
    mixed = (own * signals).sum(axis=0) >> 16
    share = _SQUASH[np.clip(mixed, -2047, 2047) + 2047]
    hit = coder.target(lanes, _U(_ONE)) < share if coder.reading else known
    coder.narrow(lanes, np.where(hit, 0, share), np.where(hit, share, _ONE - share), _U(_ONE))
    coder.settle(lanes)
    weights[:, lanes] = own + ((signals * (hit * _ONE - share)) >> _LEARN)
    return hit


def _run(coder: _Range, lengths: np.ndarray, ids: np.ndarray) -> None:
    """Code the columns of ``ids``; when reading, fill them in. Lengths descend."""
    blocks = len(lengths)
    counts, one, two = _Counts(blocks), _Remembered(blocks), _Remembered(blocks)
    weights = [np.full((3, blocks), _WEIGHT // 3, dtype=np.int64) for _ in range(2)]
    last = before = np.zeros(blocks, dtype=np.int64)
    for step in range(int(lengths.max(initial=0))):
        lanes = np.arange(int((lengths > step).sum()))
        last, before = last[: len(lanes)], before[: len(lanes)]
        one.look_up(lanes, last * 40503)
        two.look_up(lanes, last * 40503 + before * 30011 + 7)
        now = ids[: len(lanes), step].astype(np.int64)
        same = one.guess == two.guess

        against = np.where(same, one.signal, np.minimum(0, -one.signal))
        signals = np.stack([two.signal, against, counts.signal(lanes, two.guess)])
        hit = _is_next(coder, lanes, signals, weights[0], now == two.guess)
        now[hit] = two.guess[hit]

        rest = np.flatnonzero(~hit & ~same)
        if len(rest):
            guess = one.guess[rest]
            signals = np.stack([two.signal[rest], one.signal[rest], counts.signal(rest, guess)])
            found = _is_next(coder, rest, signals, weights[1], now[rest] == guess)
            now[rest[found]] = guess[found]
            hit[rest[found]] = True

        new = np.flatnonzero(~hit)
        if len(new):
            now[new] = counts.code(coder, new, now[new])
        if coder.reading:
            ids[: len(lanes), step] = now
        for order in (one, two):
            order.learn(now)
        counts.learn(lanes, now)
        last, before = now, last


def _block_lengths(count: int) -> np.ndarray:
    return np.minimum(BLOCK_IDS, count - np.arange(0, count, BLOCK_IDS))


def encode_ids(ids: np.ndarray) -> tuple[bytes, list[int], list[int]]:
    """Coded bytes of all blocks, each block's length in 16-bit words, and its ids' checksum."""
    if len(ids) and int(ids.max()) >= MAX_ID:
        raise ValueError(f"token ids must be below {MAX_ID}")
    lengths = _block_lengths(len(ids))
    table = np.zeros((len(lengths), BLOCK_IDS), dtype=np.uint32)
    table.reshape(-1)[: len(ids)] = ids
    starts = np.arange(len(lengths) + 1) * (4 * BLOCK_IDS + 8)
    coder = _Range(len(lengths), None, starts)
    coder.at = coder.at[:-1]
    _run(coder, lengths, table)
    for shift in (32, 16, 0):
        coder.data[coder.at] = ((coder.low >> _U(shift)) & _U(0xFFFF)).astype(np.uint16)
        coder.at += 1
    sizes = (coder.at - starts[:-1]).tolist()
    payload = b"".join(coder.data[s : s + n].astype("<u2").tobytes() for s, n in zip(starts, sizes))
    return payload, sizes, [zlib.crc32(table[b, :n].astype("<u4").tobytes()) for b, n in enumerate(lengths)]


def decode_ids(payload: bytes, sizes: list[int], checksums: list[int], count: int) -> np.ndarray:
    """The coded ids of consecutive blocks, all or some; fails if a block's checksum differs."""
    lengths = _block_lengths(count)
    table = np.zeros((len(lengths), BLOCK_IDS), dtype=np.uint32)
    starts = np.cumsum([0, *sizes])[:-1].astype(np.int64)
    coder = _Range(len(lengths), np.frombuffer(payload + bytes(8 * BLOCK_IDS), dtype="<u2"), starts)
    _run(coder, lengths, table)
    for b, n in enumerate(lengths):
        if zlib.crc32(table[b, :n].astype("<u4").tobytes()) != checksums[b]:
            raise ValueError(f"block {b} of the token file is damaged")
    return table.reshape(-1)[:count]
