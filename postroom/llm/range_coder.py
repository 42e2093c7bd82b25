"""An adaptive context-mixing range coder for blocks of token ids.

Three models predict each id. Order 0 tracks the frequencies of all ids seen so far. Orders 1 and 2 each predict the
id that recently followed the previous one or two ids, with a confidence level. The coder uses their weighted sum,
with weights learned from each order's accuracy at those confidence levels. The models are reset for every block.

A block is split into lanes of consecutive ids. Lanes share the models but have their own coder state, and advance in
lockstep so that one vectorized operation encodes an id in every lane. The trade-off is that ids at the same offset
in different lanes cannot inform each other's predictions. Only integer arithmetic is used.

Encoded block layout (little-endian): the magic bytes `IDS1`; the CRC-32 of the rest of the block; the id count,
vocabulary size and CRC-32 of the ids (32 bits each); each lane's length in words (16 bits); the 32-bit words.
"""

import struct
import zlib

import numpy as np

MAGIC_BYTES = b"IDS1"
IDS_PER_LANE = 512
MAX_VOCABULARY = 1 << 20

_FRAME, _FRAME_BYTES = "<4sI", 8
_HEADER, _HEADER_BYTES = "<III", 12
_WEIGHT_BITS = 8
_WEIGHT_SHIFTS = np.arange(3, dtype=np.int32)[:, None] * _WEIGHT_BITS
_PAIR_BITS = 18
_WORD_RANGE = 1 << 32


def ids_checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


class _MixtureModel:
    """Assigns each id a subinterval of [0, 2 ** `bits`) proportional to its probability, per lane.

    For each order-1 and order-2 context, `successors` stores the predicted next id, with a confidence counter (0 to
    3) in the two lowest bits. A miss at zero confidence replaces the prediction. Two-row arrays have one row for
    each of these orders. Conditions use bit masks (-1 or 0), which are much cheaper than conditional selection.
    """

    def __init__(self, vocab_size: int, num_lanes: int):
        self.frequency_bits = min(
            max(12, (vocab_size - 1).bit_length() + 4), 30 - _WEIGHT_BITS
        )
        self.bits = self.frequency_bits + _WEIGHT_BITS
        self.counts = np.zeros(vocab_size, np.int64)
        self.successors = np.zeros(vocab_size + (1 << _PAIR_BITS), np.int32)
        self.contexts = np.repeat([[0], [vocab_size]], num_lanes, axis=1)
        # Hit counts for orders 0, 1 and 2, indexed by both confidence levels and whether the two predictions agree.
        self.wins = np.tile([8, 1, 1], (32, 1))
        self.uncounted: list[tuple[np.ndarray, np.ndarray]] = []
        self.steps = 0

    def _refresh(self) -> None:
        if self.uncounted:
            ids, outcomes = map(np.concatenate, zip(*self.uncounted))
            self.counts += np.bincount(ids, minlength=len(self.counts))
            self.wins += np.bincount(outcomes, minlength=self.wins.size).reshape(
                self.wins.shape
            )
            self.uncounted.clear()
        smoothed = 32 * self.counts + 1
        frequency = (
            1
            + smoothed * ((1 << self.frequency_bits) - len(smoothed)) // smoothed.sum()
        )
        self.frequency, self.below = np.array(
            [frequency, np.cumsum(frequency) - frequency], np.int32
        )
        weights = 1 + self.wins * ((1 << _WEIGHT_BITS) - 3) // self.wins.sum(
            axis=1, keepdims=True
        )
        self.weights = (weights.T << _WEIGHT_SHIFTS).sum(axis=0, dtype=np.int32)
        self.owners = None

    def predict(self) -> None:
        """Look up the predictions. Frequencies and weights are recomputed whenever the step count doubles."""
        if self.steps.bit_count() <= 1:
            self._refresh()
        entries = self.successors.take(self.contexts, mode="wrap")
        self.guess, self.trust = entries >> 2, entries & 3
        self.state = (
            self.trust[0] * 8 + self.trust[1] * 2 + (self.guess[0] == self.guess[1])
        )
        weights = (self.weights.take(self.state, mode="wrap") >> _WEIGHT_SHIFTS) & (
            2**_WEIGHT_BITS - 1
        )
        self.scale, self.shares = weights[0], weights[1:] << self.frequency_bits

    def owner(self, values: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each value: subtract the order-1 and order-2 mass, then use order 0."""
        if self.owners is None:
            self.owners = np.repeat(
                np.arange(len(self.counts), dtype=np.int32), self.frequency
            )
        swap_mask = (self.guess[1] - self.guess[0]) >> 31
        offsets = values - self.scale * self.below.take(self.guess, mode="wrap")
        offsets[0] -= self.shares[1] & swap_mask
        offsets[1] -= self.shares[0] & ~swap_mask
        mass_below = np.minimum(offsets & (~offsets >> 31), self.shares)
        return self.owners.take(
            (values - mass_below[0] - mass_below[1]).view(np.uint32)
            // self.scale.view(np.uint32)
        )

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and size of each id's interval, then update the models with these ids."""
        deltas = ids - self.guess
        above_mask = -deltas >> 31
        miss_mask = above_mask | (deltas >> 31)
        mass_below = self.shares & above_mask
        hit_mass = self.shares & ~miss_mask
        indices = ids.astype(np.intp)
        start = (
            self.scale * self.below.take(indices, mode="wrap")
            + mass_below[0]
            + mass_below[1]
        )
        size = (
            self.scale * self.frequency.take(indices, mode="wrap")
            + hit_mass[0]
            + hit_mass[1]
        )

        confidence = self.trust + (miss_mask | 1)
        prediction = self.guess + (deltas & (confidence >> 31))
        confidence -= confidence >> 2
        # When lanes share a context, `put` keeps the last write, so the encoder and decoder stay in sync.
        self.successors.put(self.contexts, (prediction << 2) | confidence, mode="wrap")
        self.contexts[1] = (
            (self.contexts[0] * 0x9E3779B1 + indices) & (2**_PAIR_BITS - 1)
        ) + len(self.counts)
        self.contexts[0] = indices
        self.uncounted.append(
            (ids, self.state * 3 + 2 + miss_mask[1] + (miss_mask[0] & miss_mask[1]))
        )
        self.steps += 1
        return start.astype(np.uint64), size.astype(np.uint64)


def _lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = max(1, -(-num_ids // IDS_PER_LANE))
    return num_lanes, -(-num_ids // num_lanes)


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode a block of ids in the range [0, `vocab_size`)."""
    if (
        not 0 < vocab_size <= MAX_VOCABULARY
        or ids.min(initial=0) < 0
        or ids.max(initial=0) >= vocab_size
    ):
        raise ValueError(
            f"the ids must lie within a vocabulary of at most {MAX_VOCABULARY}"
        )
    num_lanes, num_steps = _lane_shape(len(ids))
    grid = (
        np.pad(ids, (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T.astype(np.int32, order="C")
    )
    model = _MixtureModel(vocab_size, num_lanes)
    low = np.zeros(num_lanes, np.uint64)
    width = np.full(num_lanes, 2**64 - 1, np.uint64)
    words = np.zeros(num_lanes * (num_steps + 2), "<u4")
    lane_starts = np.arange(num_lanes) * (num_steps + 2)
    cursor = lane_starts.copy()
    for step_ids in grid:
        model.predict()
        start, size = model.advance(step_ids)
        unit = width >> model.bits
        new_low = low + unit * start
        carries = cursor[np.flatnonzero(new_low < low)] - 1
        while len(carries):
            words[carries] += 1
            carries = carries[words[carries] == 0] - 1
        low, width = new_low, unit * size
        renorm = np.flatnonzero(width < _WORD_RANGE)
        offsets, lows = cursor[renorm], low[renorm]
        words[offsets], low[renorm], cursor[renorm] = (
            (lows >> 32).astype(np.uint32),
            lows << 32,
            offsets + 1,
        )
        width[renorm] <<= 32
    words[cursor], words[cursor + 1] = low >> 32, low & (_WORD_RANGE - 1)
    lengths = cursor + 2 - lane_starts
    payload = words.reshape(num_lanes, -1)[np.arange(num_steps + 2) < lengths[:, None]]
    header = struct.pack(_HEADER, len(ids), vocab_size, ids_checksum(ids))
    body = header + lengths.astype("<u2").tobytes() + payload.tobytes()
    return struct.pack(_FRAME, MAGIC_BYTES, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into ids. Raises `ValueError` if the encoded bytes or the decoded ids fail their checksum."""
    body = block[_FRAME_BYTES:]
    if len(body) < _HEADER_BYTES or struct.unpack_from(_FRAME, block) != (
        MAGIC_BYTES,
        zlib.crc32(body),
    ):
        raise ValueError("a block of token ids is damaged")
    num_ids, vocab_size, checksum = struct.unpack_from(_HEADER, body)
    num_lanes, num_steps = _lane_shape(num_ids)
    lengths = np.frombuffer(body, "<u2", num_lanes, _HEADER_BYTES).astype(np.int64)
    words = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + 2 * num_lanes).astype(
        np.uint64
    )
    cursor = np.cumsum(lengths) - lengths + 2
    value = words[cursor - 2] << 32 | words[cursor - 1]
    width = np.full(num_lanes, 2**64 - 1, np.uint64)
    model = _MixtureModel(vocab_size, num_lanes)
    grid = np.empty((num_steps, num_lanes), np.int32)
    for step in range(num_steps):
        model.predict()
        unit = width >> model.bits
        grid[step] = step_ids = model.owner((value // unit).astype(np.int32))
        start, size = model.advance(step_ids)
        value -= unit * start
        width = unit * size
        renorm = np.flatnonzero(width < _WORD_RANGE)
        offsets = cursor[renorm]
        value[renorm], cursor[renorm] = (value[renorm] << 32) | words[
            offsets
        ], offsets + 1
        width[renorm] <<= 32
    ids = grid.T.ravel()[:num_ids]
    if ids_checksum(ids) != checksum:
        raise ValueError("a block of token ids does not decode to what was written")
    return ids
