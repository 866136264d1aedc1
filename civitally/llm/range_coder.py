"""An adaptive context-mixing range coder for blocks of token ids.

The coding interval is split between four predictors: the id that last followed the same two ids
(order 2), the id that last followed the same id (order 1), the id frequencies in the block so far
(order 0), and a uniform distribution. The mixer adapts their weights to which predictor matched,
with separate weights for each combination of prediction state and previously matched predictor.

Every block starts from an empty model and can be decoded independently. This also makes NumPy fast
enough: coding is vectorised across blocks, with one lane per block and one id per lane per step.
"""

from collections.abc import Iterator, Sequence

import numpy as np

_FIELD_BITS = 21
MAX_VOCABULARY = 2**_FIELD_BITS

_ORDER_2, _ORDER_1, _ORDER_0, _UNIFORM = range(4)
_PROBABILITY_BITS = 15
_LEARNING_SHIFT = 6
_MIXER_CONTEXTS = 16
_CONTEXT_BITS = 11
_FIRST_COUNT, _LONGEST_BETWEEN_COUNTS = 32, 1024
_STEPS_PER_BATCH = 8
_WORD_BITS = 32
_MIN_RANGE = 2**30

# The mixer stores predictor weights as a CDF. After each id, every weight decays by 1/64 and gains
# 1, and the matching predictor gains the remainder. No weight falls below 64.
_INITIAL_CDF = np.array([2**10, 2**11, 2**14, 2**15], np.uint16)
_REMAINDER = 2 ** (_PROBABILITY_BITS - _LEARNING_SHIFT) - 4
_CDF_INCREMENTS = (
    np.cumsum(1 + _REMAINDER * np.eye(4), axis=1)
    .astype(np.uint16)
    .view(np.uint64)
    .ravel()
)


def encode_blocks(blocks: np.ndarray, vocab_size: int) -> list[bytes]:
    """Encode each row of a token id matrix as a separate byte string."""
    if vocab_size > MAX_VOCABULARY or blocks.min() < 0 or blocks.max() >= vocab_size:
        raise ValueError(f"Ids must lie in a vocabulary of at most {MAX_VOCABULARY}.")
    num_lanes, length = blocks.shape
    model = _ContextModel(num_lanes)
    encoder = _Encoder(num_lanes, length)
    for start, end in _iter_segments(length):
        totals = np.array([1, 1, start, vocab_size])
        entries = _look_up_frequencies(
            blocks[:, :start], blocks[:, start:end], vocab_size
        )
        # The ids are known in advance, so the encoder can batch several steps per array operation.
        for step in range(0, end - start, _STEPS_PER_BATCH):
            ids, cum_freq, freq = _unpack(
                entries[:, step : step + _STEPS_PER_BATCH].T.copy()
            )
            order2_pred, order1_pred = model.predict_and_remember(ids)
            order2_missed = ids != order2_pred
            both_missed = order2_missed & (ids != order1_pred)
            predictor = (
                order2_missed.view(np.uint8) + both_missed + (both_missed & (freq == 0))
            ).astype(np.int64)
            cdf = model.mix_and_learn(order2_pred, order1_pred, predictor)
            symbol_intervals = (
                totals.take(predictor),
                cum_freq * both_missed,
                np.maximum(freq * both_missed, 1),
            )
            encoder.narrow(*_predictor_interval(cdf, predictor), *symbol_intervals)
    return encoder.finish()


def decode_blocks(
    encoded_blocks: Sequence[bytes], length: int, vocab_size: int
) -> np.ndarray:
    """Decode any subset of the output of ``encode_blocks`` into a token id matrix."""
    num_lanes = len(encoded_blocks)
    model = _ContextModel(num_lanes)
    decoder = _Decoder(encoded_blocks)
    blocks = np.empty((length, num_lanes), np.int32)
    lanes = np.arange(num_lanes)
    candidates = np.zeros((4, num_lanes), np.int64)
    for start, end in _iter_segments(length):
        totals = np.array([1, 1, max(start, 1), vocab_size])
        entries, _ = _build_frequency_tables(blocks[:start].T)
        entry_by_slot = np.repeat(entries, _unpack(entries)[2])
        lane_offsets = lanes * start
        for step in range(start, end):
            candidates[_ORDER_2], candidates[_ORDER_1] = predictions = model.predict()
            cdf = model.mix(*predictions)
            predictor = _find_predictor(cdf, decoder.point())
            slot = decoder.slot(
                *_predictor_interval(cdf, predictor), totals.take(predictor)
            )
            if start:
                entry_by_slot.take(
                    lane_offsets + slot, mode="clip", out=candidates[_ORDER_0]
                )
            np.multiply(slot, _pack(1, 1, 0), out=candidates[_UNIFORM])
            ids, cum_freq, freq = _unpack(
                candidates.take(predictor * num_lanes + lanes)
            )
            decoder.narrow(cum_freq, np.maximum(freq, 1))
            model.learn(cdf, ids, predictor)
            blocks[step] = ids
    return blocks.T


class _ContextModel:
    """Per-lane order-1 and order-2 prediction tables and mixers.

    The decoder calls ``predict``, ``mix`` and ``learn`` once per step. The encoder uses the batched
    equivalents, with one array row per step. A mixer's four CDF values are packed into one 64-bit
    word.
    """

    def __init__(self, num_lanes: int):
        lanes = np.arange(num_lanes)
        self._tables = lanes << _CONTEXT_BITS
        self._mixers = lanes * _MIXER_CONTEXTS
        self._after_two, self._after_one = np.full(
            (2, num_lanes << _CONTEXT_BITS), -1, np.int32
        )
        self._ends = np.tile(_INITIAL_CDF, num_lanes * _MIXER_CONTEXTS).view(np.uint64)
        self._before_last = self._last = self._last_source = np.zeros(
            num_lanes, np.int64
        )

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        self._two, self._one = self._contexts(self._before_last, self._last)
        return self._after_two.take(self._two), self._after_one.take(self._one)

    def mix(self, order2_pred: np.ndarray, order1_pred: np.ndarray) -> np.ndarray:
        self._mixer = self._situation(order2_pred, order1_pred, self._last_source)
        return self._ends.take(self._mixer)

    def learn(self, cdf: np.ndarray, ids: np.ndarray, predictor: np.ndarray) -> None:
        self._ends[self._mixer] = _update_cdf(cdf, _CDF_INCREMENTS.take(predictor))
        self._after_two[self._two] = self._after_one[self._one] = ids.astype(np.int32)
        self._before_last, self._last, self._last_source = self._last, ids, predictor

    def predict_and_remember(self, ids: np.ndarray) -> np.ndarray:
        history = np.vstack([self._before_last, self._last, ids])
        self._before_last, self._last = history[-2:]
        predictions = np.empty((2, *ids.shape), np.int32)
        actual_ids = ids.astype(np.int32)
        contexts = self._contexts(history[:-2], history[1:-1])
        for table, indices, table_predictions in zip(
            (self._after_two, self._after_one), contexts, predictions
        ):
            for index, predicted, actual in zip(indices, table_predictions, actual_ids):
                table.take(index, mode="clip", out=predicted)
                table[index] = actual
        return predictions

    def mix_and_learn(
        self, order2_pred: np.ndarray, order1_pred: np.ndarray, predictor: np.ndarray
    ) -> np.ndarray:
        mixers = self._situation(
            order2_pred, order1_pred, np.vstack([self._last_source, predictor[:-1]])
        )
        self._last_source, step_cdfs = predictor[-1], np.empty(
            predictor.shape, np.uint64
        )
        for mixer, cdf, increment in zip(
            mixers, step_cdfs, _CDF_INCREMENTS.take(predictor)
        ):
            self._ends[mixer] = _update_cdf(
                self._ends.take(mixer, mode="clip", out=cdf), increment
            )
        return step_cdfs

    def _contexts(
        self, second_last_ids: np.ndarray, last_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        mask = 2**_CONTEXT_BITS - 1
        return self._tables + (
            (second_last_ids * 1_307 + last_ids) & mask
        ), self._tables + (last_ids & mask)

    def _situation(
        self,
        order2_pred: np.ndarray,
        order1_pred: np.ndarray,
        last_predictor: np.ndarray,
    ) -> np.ndarray:
        has_order2 = (order2_pred >= 0).view(np.uint8)
        return (
            self._mixers
            + (last_predictor << 2)
            + (has_order2 + has_order2 + (order2_pred == order1_pred))
        )


def _update_cdf(cdf: np.ndarray, increment: np.ndarray) -> np.ndarray:
    return cdf - (cdf.view(np.uint16) >> _LEARNING_SHIFT).view(np.uint64) + increment


def _predictor_interval(
    cdf: np.ndarray, predictor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and width of a predictor's CDF interval."""
    cdf = cdf.view(np.int64)
    bit_offset = predictor << 4
    start = (cdf << 16 >> bit_offset) & 0xFFFF
    return start, ((cdf >> bit_offset) & 0xFFFF) - start


def _find_predictor(cdf: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Find the predictor whose interval contains ``point`` by counting CDF values <= ``point``."""
    at_or_below = cdf.view(np.uint16) <= (point * 0x1_0001_0001).view(np.uint16)
    return np.bitwise_count(at_or_below.view(np.uint32)).astype(np.int64)


class _Encoder:
    def __init__(self, num_lanes: int, length: int):
        self._low = np.zeros(num_lanes, np.int64)
        self._range = np.full(num_lanes, _MIN_RANGE)
        self._words = np.zeros((length + 1) * num_lanes, np.int64)
        self._at = np.arange(num_lanes)

    def narrow(self, *intervals: np.ndarray) -> None:
        """For each step, narrow the range to the predictor's interval, then to the symbol's."""
        for start, width, total, cum_freq, freq in zip(*intervals):
            scale = self._range >> _PROBABILITY_BITS
            slot_width = scale * width // total
            self._low += scale * start + slot_width * cum_freq
            self._words[self._at] = self._low
            self._range = slot_width * freq
            renorm_mask = _mask_below(self._range, _MIN_RANGE)
            self._at += renorm_mask & len(self._at)
            self._low &= ~renorm_mask
            self._range <<= renorm_mask & _WORD_BITS

    def finish(self) -> list[bytes]:
        """Propagate carries to preceding words and return each lane's encoded bytes."""
        words = self._words.reshape(-1, len(self._at))
        last_indices = self._at // len(self._at)
        for i in range(last_indices.max(), 0, -1):
            words[i - 1] += words[i] >> _WORD_BITS
        return [
            words[: last + 1, lane].astype("<u4").tobytes()
            for lane, last in enumerate(last_indices)
        ]


class _Decoder:
    def __init__(self, encoded_blocks: Sequence[bytes]):
        self._words = np.frombuffer(b"".join(encoded_blocks), "<u4").astype(np.int64)
        self._at = np.cumsum([0, *(len(block) // 4 for block in encoded_blocks[:-1])])
        self._code = self._words[self._at]
        self._range = np.full(len(encoded_blocks), _MIN_RANGE)

    def point(self) -> np.ndarray:
        """Return the current code value, scaled to the mixer's CDF."""
        self._step = self._range >> _PROBABILITY_BITS
        return self._code // self._step

    def slot(
        self, start: np.ndarray, width: np.ndarray, total: np.ndarray
    ) -> np.ndarray:
        """Narrow to a predictor's interval and return which of ``total`` slots holds the code."""
        self._code -= self._step * start
        self._unit = self._step * width // total
        return self._code // self._unit

    def narrow(self, cum_freq: np.ndarray, freq: np.ndarray) -> None:
        self._range = self._unit * freq
        renorm_mask = _mask_below(self._range, _MIN_RANGE)
        self._at -= renorm_mask
        shift = renorm_mask & _WORD_BITS
        word = renorm_mask & self._words.take(self._at, mode="clip")
        self._code = (self._code - self._unit * cum_freq) << shift | word
        self._range <<= shift


def _mask_below(values: np.ndarray, limit: int) -> np.ndarray:
    """Return -1 (all bits set) where a value is below ``limit``, and 0 elsewhere."""
    return (values - limit) >> 63


def _iter_segments(length: int) -> Iterator[tuple[int, int]]:
    """Yield a block's segment bounds. Order-0 frequencies are rebuilt at the start of each."""
    start = 0
    while start < length:
        end = min(
            start + min(max(start, _FIRST_COUNT), _LONGEST_BETWEEN_COUNTS), length
        )
        yield start, end
        start = end


def _build_frequency_tables(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each lane's packed (id, cumulative frequency, frequency) entries and lane offsets."""
    num_lanes, length = history.shape
    sorted_ids = np.array(history, order="C")
    sorted_ids.sort(axis=1)
    run_starts = np.flatnonzero(np.diff(sorted_ids, axis=1, prepend=np.int32(-1)))
    ids = sorted_ids.ravel()[run_starts].astype(np.int64)
    freqs = np.diff(run_starts, append=sorted_ids.size)
    lane_offsets = np.searchsorted(run_starts, np.arange(num_lanes + 1) * length)
    return _pack(ids, run_starts % max(length, 1), freqs), lane_offsets


def _look_up_frequencies(
    history: np.ndarray, next_ids: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Look up the packed frequency entry for each of ``next_ids`` in its lane's history.

    Unseen ids get their slot in the uniform distribution and a frequency of 0.
    """
    entries, lane_offsets = _build_frequency_tables(history)
    ids = _unpack(entries)[0]
    entry_by_id = np.arange(vocab_size) * _pack(1, 1, 0)
    result = np.empty(next_ids.shape, np.int64)
    default_entries = entry_by_id[ids]
    for lane, lane_slice in enumerate(map(slice, lane_offsets, lane_offsets[1:])):
        entry_by_id[ids[lane_slice]] = entries[lane_slice]
        entry_by_id.take(next_ids[lane], mode="clip", out=result[lane])
        entry_by_id[ids[lane_slice]] = default_entries[lane_slice]
    return result


def _pack(ids, cum_freq, freq):
    return ids | cum_freq << _FIELD_BITS | freq << (2 * _FIELD_BITS)


def _unpack(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    mask = 2**_FIELD_BITS - 1
    return packed & mask, (packed >> _FIELD_BITS) & mask, packed >> (2 * _FIELD_BITS)
