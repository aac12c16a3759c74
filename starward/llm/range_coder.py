"""An adaptive context-mixing range coder for one block of token ids.

The probability of the next id is a mixture of three predictions: the frequencies of all ids so far
(order 0), and the id that tends to follow the last one (order 1) and the last two (order 2). The
mixing weights are learned online and depend on the confidence of the two context predictions and
on whether they agree. The decoder replays the same updates, so no model is stored.

A block is split into lanes that advance in lockstep and share the model. Each lane has its own
range coder (Martin, 1979), so each step is a few vectorized operations over thousands of ids.
"""

import numpy as np

_IDS_PER_LANE = 512
_SLOT_BITS = 20
_TOTAL_BITS = 28
_ORDER_2_BITS = 17
_STEPS_PER_REWEIGHTING = 16
# Four confidence levels for each of the two predictions, and whether they agree.
_NUM_STATES = 4 * 4 * 2
_HASH_FACTOR = 0x9E3779B1
_WORD_MODULUS = 1 << 32
MAX_VOCABULARY_SIZE = 1 << _SLOT_BITS - 1


def compress(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Encode `ids` as each lane's count of 32-bit code words, followed by all the words."""
    num_lanes, num_steps = _get_lane_shape(len(ids))
    padded = np.zeros(num_lanes * num_steps, np.int32)
    padded[: len(ids)] = ids
    model = _MixtureModel(vocabulary_size, num_lanes)
    low, span = np.zeros(num_lanes, np.uint64), np.full(
        num_lanes, _WORD_MODULUS**2 - 1, np.uint64
    )
    carry = np.zeros(num_lanes, bool)
    # Row `i` holds word `i` of every lane. Bit 32 stores the carry into the previous word.
    words, cursor = np.zeros((num_steps + 2) * num_lanes, np.uint64), np.arange(
        num_lanes
    )

    def emit_words(lanes: np.ndarray) -> None:
        positions, values = cursor[lanes], low[lanes]
        words[positions] = values >> 32 | carry[lanes].astype(np.uint64) << 32
        cursor[lanes], low[lanes], carry[lanes] = (
            positions + num_lanes,
            values << 32,
            False,
        )
        span[lanes] <<= 32

    for symbols in padded.reshape(num_lanes, num_steps).T.copy():
        start, width = model.advance(symbols)
        span >>= _TOTAL_BITS
        start *= span
        low += start
        carry |= low < start
        span *= width
        emit_words(np.flatnonzero(span < _WORD_MODULUS))
    for _ in range(2):
        emit_words(np.arange(num_lanes))

    sizes = cursor // num_lanes
    words = words.reshape(-1, num_lanes)[: sizes.max()].T[
        np.arange(sizes.max()) < sizes[:, None]
    ]
    while len(overflow_indices := np.flatnonzero(words >= _WORD_MODULUS)):
        words[overflow_indices] -= _WORD_MODULUS
        words[overflow_indices - 1] += 1
    return sizes.astype("<u2").tobytes() + words.astype("<u4").tobytes()


def decompress(compressed: bytes, num_ids: int, vocabulary_size: int) -> np.ndarray:
    """Decode `num_ids` token ids from the output of `compress`."""
    num_lanes, num_steps = _get_lane_shape(num_ids)
    sizes = np.frombuffer(compressed, "<u2", num_lanes).astype(np.int64)
    words = np.frombuffer(compressed, "<u4", offset=2 * num_lanes).astype(np.uint64)
    cursor = np.cumsum(sizes) - sizes + 2
    range_offset = words[cursor - 2] << 32 | words[cursor - 1]
    span = np.full(num_lanes, _WORD_MODULUS**2 - 1, np.uint64)
    model = _MixtureModel(vocabulary_size, num_lanes)
    decoded = np.empty((num_steps, num_lanes), np.int32)
    for symbols in decoded:
        span >>= _TOTAL_BITS
        symbols[:] = model.symbols_at((range_offset // span).astype(np.int32))
        start, width = model.advance(symbols)
        range_offset -= start * span
        span *= width
        lanes = np.flatnonzero(span < _WORD_MODULUS)
        positions = cursor[lanes]
        range_offset[lanes], cursor[lanes] = (
            range_offset[lanes] << 32 | words[positions],
            positions + 1,
        )
        span[lanes] <<= 32
    return decoded.T.ravel()[:num_ids]


def _get_lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = max(-(-num_ids // _IDS_PER_LANE), 1)
    return num_lanes, -(-num_ids // num_lanes)


class _MixtureModel:
    """Divides each lane's range of `2 ** _TOTAL_BITS` into one interval per id, in id order.

    An id's width is its order-0 frequency times `_scale`, plus the `_bonus` of each order that
    predicts it. Arrays with two rows hold order 1 and order 2.
    """

    def __init__(self, vocabulary_size: int, num_lanes: int):
        if not 0 < vocabulary_size <= MAX_VOCABULARY_SIZE:
            raise ValueError(f"the vocabulary must have 1 to {MAX_VOCABULARY_SIZE} ids")
        self._step = 0
        self._counts = np.zeros(vocabulary_size, np.int64)
        # One predicted id per context, with its confidence in the two low bits. Order 2 is hashed.
        self._table = np.zeros(vocabulary_size + (1 << _ORDER_2_BITS), np.int32)
        self._contexts = np.repeat([[0], [vocabulary_size]], num_lanes, axis=1)
        # Per prediction state: its occurrence count and each order's total probability share.
        self._seen = np.full(_NUM_STATES, 4.0)
        self._explained = np.ones((2, _NUM_STATES))
        self._set_frequencies()
        self._set_weights()
        self._predict()

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain `points`."""
        if self._id_of_slot is None:
            ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._id_of_slot = np.repeat(ids, self._frequency)
        # Subtracting the bonuses below a point maps it back to the order-0 table.
        bonus_starts = self._cumulative.take(self._guesses) * self._scale
        is_second_lower = self._guesses[1] < self._guesses[0]
        bonus_starts[0] += self._bonus[1] * is_second_lower
        bonus_starts[1] += self._bonus[0] * ~is_second_lower
        bonus_below = np.minimum(np.maximum(points - bonus_starts, 0), self._bonus)
        return self._id_of_slot.take(
            (points - bonus_below[0] - bonus_below[1]) // self._scale
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's interval start and width, and update the model for the next step."""
        index = symbols.astype(np.intp)
        is_hit = self._guesses == symbols
        hit_bonus = self._bonus * is_hit
        bonus_below = self._bonus * (self._guesses < symbols)
        start = (
            self._cumulative.take(index) * self._scale + bonus_below[0] + bonus_below[1]
        )
        width = self._frequency.take(index) * self._scale + hit_bonus[0] + hit_bonus[1]

        self._revise_guesses(symbols, is_hit)
        self._revise_mixture(index, hit_bonus, width)
        pair_hash = (self._contexts[0] * _HASH_FACTOR >> 14) + index & (
            1 << _ORDER_2_BITS
        ) - 1
        self._contexts[1], self._contexts[0] = len(self._counts) + pair_hash, index
        self._predict()
        return start.astype(np.uint64), width.astype(np.uint64)

    def _revise_guesses(self, symbols: np.ndarray, is_hit: np.ndarray) -> None:
        """Raise confidence on a hit and lower it on a miss; replace predictions that miss at zero."""
        confidence = np.minimum(self._trust + 2 * is_hit.astype(np.int32) - 1, 3)
        predictions = np.where(confidence < 0, symbols, self._guesses)
        self._table[self._contexts.ravel()] = (
            predictions << 2 | np.maximum(confidence, 0)
        ).ravel()

    def _revise_mixture(
        self, symbols: np.ndarray, hit_bonus: np.ndarray, width: np.ndarray
    ) -> None:
        """Count the symbols and periodically reweight each order by its share of their probability."""
        self._step += 1
        np.add.at(self._counts, symbols, 1)
        is_power_of_two = self._step.bit_count() == 1
        if is_power_of_two or self._step % _STEPS_PER_REWEIGHTING == 0:
            self._seen += np.bincount(self._state, minlength=_NUM_STATES)
            self._explained += [
                np.bincount(self._state, share, _NUM_STATES)
                for share in hit_bonus / width
            ]
            self._set_weights()
        if is_power_of_two and self._step < _IDS_PER_LANE:
            self._set_frequencies()

    def _predict(self) -> None:
        entries = self._table.take(self._contexts)
        self._guesses, self._trust = entries >> 2, entries & 3
        orders_agree = self._guesses[0] == self._guesses[1]
        self._state = (self._trust[0] << 3 | self._trust[1] << 1 | orders_agree).astype(
            np.intp
        )
        self._bonus = self._bonus_of_state.take(self._state, axis=1)
        self._scale = (1 << _TOTAL_BITS) - self._bonus[0] - self._bonus[1] >> _SLOT_BITS

    def _set_weights(self) -> None:
        # Reserve some weight for order 0 so that every id can be encoded.
        bonus_budget = (1 << _TOTAL_BITS) - (2 << _SLOT_BITS)
        self._bonus_of_state = (self._explained / self._seen * bonus_budget).astype(
            np.int32
        )

    def _set_frequencies(self) -> None:
        free_slots = (1 << _SLOT_BITS) - len(self._counts)
        self._frequency = (
            1 + self._counts * free_slots // (self._counts.sum() + 1)
        ).astype(np.int32)
        self._frequency += ((1 << _SLOT_BITS) - int(self._frequency.sum())) // len(
            self._counts
        )
        self._cumulative = np.cumsum(self._frequency, dtype=np.int32) - self._frequency
        self._id_of_slot = None
