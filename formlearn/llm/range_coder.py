"""Block compression of token ids with an adaptive context-mixing range coder.

The probability of an id is a weighted sum of three predictions: its frequency so far (order 0),
the likely successor of the previous id (order 1), and that of the previous two (order 2). The
weights are learned from the hit rates of predictions with the same confidence. The model is reset
for every block, so blocks can be decoded in any order.

A block is split into lanes, each with its own coder. All lanes advance by one id per step and share
the model, which lets NumPy vectorise over thousands of ids. All arithmetic is in integers.

Layout, little-endian:

    magic "FLR1" | n_ids, n_lanes, alphabet size in bytes, CRC-32 of the ids (u32 each)
    | alphabet: zlib-compressed bitmap of the ids in use | each lane's initial code (u64 each)
    | the lanes' remaining words, interleaved (u32 each) | CRC-32 of all preceding bytes (u32)
"""

import struct
import zlib

import numpy as np

from formlearn.llm.batches import sizes_to_offsets
from formlearn.llm.pieces import TOKEN_ID_DTYPE
from formlearn.operators.matrices import iter_slices

MAX_VOCABULARY = 1 << 19

_MAGIC = b"FLR1"
_HEADER_FORMAT = "<4sIIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAX_LANES, _MIN_LANE_IDS = 8192, 384
_WEIGHT_BITS = 10
_COUNTED_LANES = 1024
_N_PAIRS = 1 << 16
_WORD_RADIX = 1 << 32

# Each successor has a 4-bit saturating confidence counter. A hit adds 7, a miss subtracts 1, and
# at 0 the next symbol replaces the successor.
_CONFIDENCE_BITS = 4
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_INITIAL_CONFIDENCE = 3


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _ContextMixingModel:
    """The mixture distribution of each lane's next symbol, as intervals of `[0, 2 ** bits)`.

    Arrays with two rows hold order 1 and order 2. Lookups use `mode="wrap"` only because it is
    NumPy's fastest mode; no index is out of range.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        self._order_0_bits = min(max(n_symbols.bit_length() + 4, 12), 20)
        self.bits = self._order_0_bits + _WEIGHT_BITS
        self._counts = np.ones(n_symbols, np.int64)
        # Successor table: hashed symbol pairs (order 2) first, then single symbols (order 1).
        self._successors = np.zeros(_N_PAIRS + n_symbols, np.int32)
        self._contexts = np.tile([[_N_PAIRS], [0]], n_lanes)
        # Hit counts per confidence pair: neither, order 1 only, order 2 only, both.
        self._outcomes = np.tile([8, 1, 1, 0], ((_MAX_CONFIDENCE + 1) ** 2, 1))
        self._pending: list[tuple[np.ndarray, np.ndarray]] = []
        self._n_steps = 0
        self._rescale()

    def _rescale(self) -> None:
        total = 1 << self._order_0_bits
        widths = 1 + self._counts * (total - len(self._counts)) // self._counts.sum()
        widths[widths.argmax()] += total - widths.sum()
        self._widths, self._starts = widths.astype(np.int32), sizes_to_offsets(
            widths
        ).astype(np.int32)
        self._symbol_at = None
        _, order_1_only, order_2_only, both = self._outcomes.T
        weights = np.array([order_1_only, order_2_only + both]) * (
            (1 << _WEIGHT_BITS) - 1
        )
        self._weights = (weights // self._outcomes.sum(axis=1)).astype(np.int32)

    def predict(self) -> None:
        self._entries = self._successors.take(self._contexts, mode="wrap")
        self._guesses = self._entries >> _CONFIDENCE_BITS
        self._confidences = self._entries & _MAX_CONFIDENCE
        self._state = (self._confidences[0] << _CONFIDENCE_BITS) + self._confidences[1]
        weights = self._weights.take(self._state, axis=1, mode="wrap")
        self._weight_0 = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._masses = weights << self._order_0_bits

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Find the symbols whose intervals contain `points` by subtracting both predictions' mass."""
        if self._symbol_at is None:
            symbols = np.arange(
                len(self._widths), dtype=np.min_scalar_type(len(self._widths))
            )
            self._symbol_at = symbols.repeat(self._widths)
        starts = self._weight_0 * self._starts.take(self._guesses, mode="wrap")
        starts[0] += self._masses[1] * (self._guesses[1] < self._guesses[0])
        for start, mass in zip(starts, self._masses):
            points = np.minimum(points, np.maximum(points - mass, start))
        return self._symbol_at.take(points // self._weight_0, mode="wrap")

    def accept(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and width of each symbol's interval, then update the model."""
        indices = symbols.astype(np.int64)
        hits = (self._guesses == symbols).astype(np.int32)
        mass_below = self._masses * (self._guesses < symbols)
        hit_mass = self._masses * hits
        start = (
            self._weight_0 * self._starts.take(indices, mode="wrap")
            + mass_below[0]
            + mass_below[1]
        )
        width = (
            self._weight_0 * self._widths.take(indices, mode="wrap")
            + hit_mass[0]
            + hit_mass[1]
        )
        self._learn_successors(symbols, hits)
        self._learn_weights(indices, hits)
        np.bitwise_and(
            self._contexts[0] * 162_013 + indices, _N_PAIRS - 1, out=self._contexts[1]
        )
        np.add(indices, _N_PAIRS, out=self._contexts[0])
        return start.astype(np.uint64), width.astype(np.uint64)

    def _learn_successors(self, symbols: np.ndarray, hits: np.ndarray) -> None:
        entries = np.minimum(
            self._entries + (hits << 3) - 1, self._entries | _MAX_CONFIDENCE
        )
        new_entries = (symbols << _CONFIDENCE_BITS) + _INITIAL_CONFIDENCE
        entries += (new_entries - entries) * (self._confidences == 0)
        # When lanes share a context, the last lane overwrites the others.
        self._successors[self._contexts.ravel()] = entries.ravel()

    def _learn_weights(self, symbols: np.ndarray, hits: np.ndarray) -> None:
        """Sample a rotating subset of lanes, and rebuild the tables when the sample grows by 50%."""
        self._n_steps += 1
        first_lane = self._n_steps * _COUNTED_LANES % len(symbols)
        lanes = slice(first_lane, first_lane + _COUNTED_LANES)
        outcomes = (self._state[lanes] << 2) + (hits[1, lanes] << 1) + hits[0, lanes]
        self._pending.append((symbols[lanes].copy(), outcomes))
        if len(self._pending) >= self._n_steps // 3:
            sampled_symbols, outcomes = map(np.concatenate, zip(*self._pending))
            self._counts += 4 * np.bincount(
                sampled_symbols, minlength=len(self._counts)
            )
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._pending.clear()
            self._rescale()


def compress(ids: np.ndarray) -> bytes:
    """Compress any number of token ids below `MAX_VOCABULARY` into one self-contained block."""
    ids = np.ascontiguousarray(ids, TOKEN_ID_DTYPE)
    if ids.max(initial=0) >= MAX_VOCABULARY:
        raise ValueError(f"Token ids must be below {MAX_VOCABULARY:,}.")
    is_used = np.zeros(ids.max(initial=0) + 1, bool)
    is_used[ids] = is_used[0] = True
    n_lanes = min(max(len(ids) // _MIN_LANE_IDS, 1), _MAX_LANES)
    symbols = np.zeros((n_lanes, -(-len(ids) // n_lanes)), np.int32)
    symbols.ravel()[: len(ids)] = (np.cumsum(is_used, dtype=np.int32) - 1)[ids]

    encoded = _encode_lanes(symbols, _ContextMixingModel(int(is_used.sum()), n_lanes))
    alphabet = zlib.compress(np.packbits(is_used))
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(ids), n_lanes, len(alphabet), zlib.crc32(ids)
    )
    body = header + alphabet + encoded
    return body + struct.pack("<I", zlib.crc32(body))


def decompress(block: bytes) -> np.ndarray:
    """Decode a block's token ids. Raises `CorruptBlockError` on a byte or id checksum mismatch."""
    body, checksum = block[:-4], block[-4:]
    if not body.startswith(_MAGIC) or struct.pack("<I", zlib.crc32(body)) != checksum:
        raise CorruptBlockError(
            "A token block is damaged: its bytes fail their checksum."
        )
    _, n_ids, n_lanes, alphabet_size, ids_checksum = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    payload_offset = _HEADER_BYTES + alphabet_size
    bitmap = np.frombuffer(
        zlib.decompress(body[_HEADER_BYTES:payload_offset]), np.uint8
    )
    alphabet = np.flatnonzero(np.unpackbits(bitmap)).astype(TOKEN_ID_DTYPE)

    model = _ContextMixingModel(len(alphabet), n_lanes)
    symbols = _decode_lanes(body[payload_offset:], n_lanes, -(-n_ids // n_lanes), model)
    ids = alphabet[symbols.ravel()[:n_ids]]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError(
            "A token block is damaged: its ids fail their checksum."
        )
    return ids


def _encode_lanes(symbols: np.ndarray, model: _ContextMixingModel) -> bytes:
    """Encode one row of `symbols` per lane.

    The first pass narrows each lane's 64-bit range, renormalising by one word when it gets too
    small. The second sums the range offsets in reverse order, so carries propagate automatically
    and the words of all lanes are interleaved in the order the decoder reads them.
    """
    range_size = np.full(len(symbols), _WORD_RADIX * _WORD_RADIX - 1, np.uint64)
    steps = []
    for step_symbols in _blocked_transpose(symbols):
        model.predict()
        start, width = model.accept(step_symbols)
        scale = range_size >> model.bits
        range_size = scale * width
        (renorm_lanes,) = (range_size < _WORD_RADIX).nonzero()
        range_size[renorm_lanes] <<= 32
        steps.append((scale * start, renorm_lanes))

    code = np.zeros(len(symbols), np.uint64)
    words = []
    for offset, renorm_lanes in reversed(steps):
        renorm_codes = code[renorm_lanes]
        words.append(renorm_codes.astype("<u4"))
        code[renorm_lanes] = renorm_codes >> 32
        code += offset
    return b"".join([code.astype("<u8"), *reversed(words)])


def _decode_lanes(
    encoded: bytes, n_lanes: int, n_steps: int, model: _ContextMixingModel
) -> np.ndarray:
    """Decode the output of `_encode_lanes` into one row of symbols per lane."""
    code = np.frombuffer(encoded, "<u8", n_lanes).copy()
    words = np.frombuffer(encoded, "<u4", offset=code.nbytes)
    range_size = np.full(n_lanes, _WORD_RADIX * _WORD_RADIX - 1, np.uint64)
    symbols = np.empty((n_steps, n_lanes), np.int32)
    for step_symbols in symbols:
        model.predict()
        scale = range_size >> model.bits
        step_symbols[:] = model.symbols_at((code // scale).astype(np.int32))
        start, width = model.accept(step_symbols)
        code -= scale * start
        range_size = scale * width
        (renorm_lanes,) = (range_size < _WORD_RADIX).nonzero()
        range_size[renorm_lanes] <<= 32
        code[renorm_lanes] = (code[renorm_lanes] << 32) | words[: len(renorm_lanes)]
        words = words[len(renorm_lanes) :]
    return _blocked_transpose(symbols)


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, processing rows in blocks that fit the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for row_slice in iter_slices(len(matrix), 16):
        result[:, row_slice] = matrix[row_slice].T
    return result
