"""A range coder for token ids that mixes predictions of order 0 to 2.

Ids are cut into blocks that are coded on their own, each with its own models
and checksum, so a damaged block costs no other. Within a block, the order-2
model predicts the id that last followed the same two ids, the order-1 model the
one that last followed the same id. Each has a share of the code range that
follows how often its recent predictions of equal confidence were right. What
neither predicts has the rest of the range, split by the order-0 frequencies of
the shard.

All blocks of a shard advance together, one id at a time, so each step is a few
numpy operations over as many lanes as there are blocks.

Layout of a shard, little-endian: ``magic, ids, blocks, symbols`` (4 x uint32);
the symbols (uint32 each) and their frequencies (uint32 each); each block's
number of code words and CRC-32 (2 x uint32); all code words (uint32 each).
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = 0x32434D54
BLOCK = 2048
_SHARES = 12  # bits of the total that predictions share
_SLOTS = 1 << 9
_LOW, _HIGH = 1 << 8, (1 << 15) - (1 << 8)  # bounds of a prediction's rate, of 2^15
_U = np.uint64
_WORD = _U(32)


class _Models:
    """The order-2 and order-1 predictions of every lane, and how well they do.

    Arrays have a row for each of the two orders. Symbols are numbered from 1,
    and 0 stands for no prediction.
    """

    def __init__(self, lanes: int):
        rows = np.arange(2 * lanes).reshape(2, lanes)
        self.contexts, self.kinds = rows * _SLOTS, rows * 8
        # By context: the predicted symbol times 8, plus its confidence of 1 to 4.
        self.seen = np.zeros(2 * lanes * _SLOTS, np.int32)
        # By confidence: the share of right predictions, of 2^15.
        self.rates = np.full(2 * lanes * 8, 1 << 13)
        self.rates[::8] = _LOW
        self.at, self.before = self.contexts, np.zeros(lanes, np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Predictions of order 2 and 1, and their shares of the range."""
        seen = self.seen.take(self.at)
        self.guess, self.level = seen >> 3, seen & 7
        self.kind = self.kinds + self.level
        # An order-1 prediction that repeats the order-2 one counts as none.
        self.kind[1] -= self.level[1] * (self.guess[0] == self.guess[1])
        self.rate = self.rates.take(self.kind)
        p = self.rate[0] >> 15 - _SHARES
        q = np.maximum(((1 << _SHARES) - p) * self.rate[1] >> 15, 1)
        return *self.guess, p, q

    def learn(self, symbols: np.ndarray) -> None:
        hit = self.guess == symbols
        rate = self.rate + ((_LOW + hit * (_HIGH - _LOW) - self.rate) >> 4)
        # Order 1 is only asked where order 2 is wrong.
        rate[1] = np.where(hit[0], self.rate[1], rate[1])
        self.rates[self.kind] = rate
        self.seen[self.at] = (symbols << 3) + (hit * np.minimum(self.level, 3) + 1)
        own = symbols * 2654435761
        self.at = (np.stack([own + 3 * self.before, own]) >> 14 & _SLOTS - 1) + self.contexts
        self.before = own


def _frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and frequencies of at least 1 that add up to the literal total."""
    symbols, counts = np.unique(ids, return_counts=True)
    if len(symbols) > 1 << 19:
        raise ValueError("more distinct ids than the code total can tell apart")
    total = 1 << _literal_bits(len(symbols))
    sizes = 1 + counts * (total - len(symbols)) // max(counts.sum(), 1)
    if len(sizes):
        sizes[counts.argmax()] += total - sizes.sum()
    return symbols, sizes


def _literal_bits(symbols: int) -> int:
    return 18 if symbols <= 1 << 17 else 20


def encode_ids(ids: np.ndarray) -> bytes:
    """A shard of the ids (0 to 2^31 - 2), in order."""
    ids = np.asarray(ids, np.int64)
    lanes = -(-len(ids) // BLOCK)
    symbols, sizes = _frequencies(ids)
    bits = _literal_bits(len(symbols))
    # Symbol numbers by step and lane. Only the last lane can be short; it goes on with padding that is not kept.
    rows = np.ones(lanes * BLOCK, np.int64)
    rows[:len(ids)] = np.searchsorted(symbols, ids) + 1
    rows = np.ascontiguousarray(rows.reshape(lanes, BLOCK).T)
    size_of, start_of = np.r_[0, sizes], np.r_[0, np.cumsum(sizes) - sizes]
    models = _Models(lanes)
    low, span = np.zeros(lanes, _U), np.full(lanes, 0xFFFFFFFFFFFFFFFF, _U)
    words, used = np.zeros((lanes, BLOCK + 2), "<u4"), np.zeros(lanes, np.int64)
    for x in rows if lanes else ():
        first, second, p, q = models.predict()
        rest, p, q = (1 << _SHARES) - p - q, p << bits, q << bits
        by_first, by_second = x == first, x == second
        start = np.where(by_first, 0, np.where(by_second, p, p + q + rest * start_of.take(x)))
        size = np.where(by_first, p, np.where(by_second, q, rest * size_of.take(x)))
        unit = span >> _U(_SHARES + bits)
        step = unit * start.view(_U)
        low += step
        span = unit * size.view(_U)
        carry, back = np.flatnonzero(low < step), 1
        while len(carry):
            words[carry, used[carry] - back] += 1
            carry = carry[words[carry, used[carry] - back] == 0]
            back += 1
        full = np.flatnonzero(span < _U(1 << 32))
        words[full, used[full]] = low[full] >> _WORD
        used[full] += 1
        low[full] <<= _WORD
        span[full] <<= _WORD
        models.learn(x)
    for _ in range(2 if lanes else 0):
        words[np.arange(lanes), used] = low >> _WORD
        used += 1
        low <<= _WORD
    sums = [zlib.crc32(ids[i:i + BLOCK].astype("<u4").tobytes()) for i in range(0, len(ids), BLOCK)]
    head = np.array([MAGIC, len(ids), lanes, len(symbols)], "<u4")
    index = np.stack([used, np.array(sums, np.int64)], 1) if lanes else np.zeros((0, 2))
    kept = np.arange(words.shape[1]) < used[:, None]
    return b"".join(a.astype("<u4").tobytes() for a in (head, symbols, sizes, index, words[kept]))


def decode_ids(shard: bytes) -> np.ndarray:
    """The ids of a shard; a ``ValueError`` names the blocks whose checksum fails."""
    data = np.frombuffer(shard, "<u4").astype(np.int64)
    magic, total, lanes, n = data[:4].tolist()
    if magic != MAGIC:
        raise ValueError("not a token shard")
    if not lanes:
        return np.zeros(0, np.int64)
    symbols, sizes = data[4:4 + n], data[4 + n:4 + 2 * n]
    used, sums = data[4 + 2 * n:4 + 2 * n + 2 * lanes].reshape(-1, 2).T
    words = data[4 + 2 * n + 2 * lanes:].astype(_U)
    at = np.cumsum(used) - used
    bits = _literal_bits(n)
    size_of, start_of = np.r_[0, sizes], np.r_[0, np.cumsum(sizes) - sizes]
    by_place = np.repeat(np.arange(1, n + 1), sizes)
    models = _Models(lanes)
    # The code's distance from the low end of the range.
    code, span = (words[at] << _WORD) | words[at + 1], np.full(lanes, 0xFFFFFFFFFFFFFFFF, _U)
    at += 2
    rows = np.zeros((BLOCK, lanes), np.int64)
    for x in rows:
        first, second, p, q = models.predict()
        rest, p, q = (1 << _SHARES) - p - q, p << bits, q << bits
        unit = span >> _U(_SHARES + bits)
        place = (code // unit).view(np.int64)
        by_first = place < p
        x[:] = np.where(by_first, first, second)
        start, size = np.where(by_first, 0, p), np.where(by_first, p, q)
        place -= p + q
        literal = np.flatnonzero(place >= 0)
        share = rest[literal]
        # Only a damaged code leads beyond the last place or word.
        x[literal] = found = by_place.take(place[literal] // share, mode="clip")
        start[literal] = (p + q)[literal] + share * start_of[found]
        size[literal] = share * size_of[found]
        code -= unit * start.view(_U)
        span = unit * size.view(_U)
        short = np.flatnonzero(span < _U(1 << 32))
        code[short] = (code[short] << _WORD) | words.take(at[short], mode="clip")
        at[short] += 1
        span[short] <<= _WORD
        models.learn(x)
    ids = symbols.take(rows.T.reshape(-1)[:total] - 1, mode="clip")
    bad = [i for i in range(lanes) if zlib.crc32(ids[i * BLOCK:(i + 1) * BLOCK].astype("<u4").tobytes()) != sums[i]]
    if bad:
        raise ValueError(f"damaged blocks: {bad[:10]}")
    return ids
