"""Cache token ids so that each distinct word is encoded only once.

Subword tokenizers pre-tokenize a text into words before applying merges, and words repeat
frequently in a corpus. Caching each word's ids is several times faster than encoding every
occurrence, and produces the same ids.
"""

import itertools
import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formlearn.llm.batches import to_binary_array, flatten_bytes, sizes_to_offsets
from formlearn.operators.matrices import iter_slices

TOKEN_ID_DTYPE = np.dtype("<u4")
# Target number of text bytes per `PieceCache.encode` call.
BATCH_BYTES = 16 << 20
# Whitespace and punctuation characters before which a text may be split.
GAPS, MARKS = " \n", ".,;:!?#$%&*、。！，？"
# Non-ASCII code points classified as whitespace in any Unicode version.
_MULTIBYTE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
]
_MULTIBYTE_SPACES += [0x205F, 0x3000]
# Code point ranges of hiragana, katakana and the common Han characters. All are letters.
_CJK_LETTER_BOUNDS = [0x3041, 0x3097, 0x30A1, 0x30FB, 0x4E00, 0x9FA6]

_OTHER, _GAP, _VISIBLE, _MARK, _LETTER = range(5)
_CHAR_CLASSES = {
    **dict.fromkeys(string.digits + string.punctuation, _VISIBLE),
    **dict.fromkeys(string.ascii_letters, _LETTER),
    **dict.fromkeys(GAPS, _GAP),
    **dict.fromkeys(MARKS, _MARK),
}
_BYTE_CLASS_TABLE = bytes(_CHAR_CLASSES.get(chr(byte), _OTHER) for byte in range(256))


class PieceCache:
    """Encodes texts by concatenating the cached token ids of their pieces.

    Texts are split before a `GAPS` character that follows a visible character, before a `MARKS`
    character that follows a letter, and between a single newline and a letter. `encode_pieces`
    must use a tokenizer that never looks across those boundaries. The cache is limited to about
    `max_bytes`.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], list[Sequence[int]]],
        max_bytes: int = 64 << 20,
    ):
        self._encode_pieces = encode_pieces
        self._max_bytes = max_bytes
        self._pieces = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and per-text offsets."""
        content, text_starts = flatten_bytes(texts)
        piece_starts = _find_piece_starts(content, text_starts)
        pieces = to_binary_array(content, piece_starts).dictionary_encode()
        packed, id_starts = flatten_bytes(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        first_pieces = np.searchsorted(piece_starts, text_starts)
        return (
            packed.view(TOKEN_ID_DTYPE),
            id_starts[first_pieces] // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, unique_pieces: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        query_idx = pc.index_in(self._pieces, value_set=unique_pieces)
        cache_idx = np.full(len(unique_pieces), -1)
        cache_idx[query_idx.drop_null().to_numpy()] = np.flatnonzero(
            query_idx.is_valid()
        )
        misses = unique_pieces.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._pieces) + np.arange(len(misses))
        encoded = [
            self._packed_ids(misses[batch]) for batch in iter_slices(len(misses), 1024)
        ]
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        # The pool would otherwise retain the cache's old buffers, which are too small to reuse.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_idx)

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        encoded = self._encode_pieces(
            list(pieces.cast(pa.large_string()).to_numpy(False))
        )
        ids = np.fromiter(itertools.chain.from_iterable(encoded), TOKEN_ID_DTYPE)
        return to_binary_array(ids, sizes_to_offsets(list(map(len, encoded))))


def _find_piece_starts(content: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    byte_classes = np.frombuffer(
        content.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )
    prev_class = byte_classes[:-1]
    curr_class = byte_classes[1:]
    follows_letter = prev_class == _LETTER
    # Characters À to ÿ share a UTF-8 lead byte, and all but × and ÷ are letters.
    follows_letter[1:] |= (content[:-2] == 0xC3) & (content[1:-1] | 0x20 != 0xB7)
    follows_visible = follows_letter | (prev_class >= _VISIBLE)
    is_start = np.zeros(len(content) + 1, bool)
    is_start[1:-1] = ((curr_class == _GAP) & follows_visible) | (
        (curr_class == _MARK) & follows_letter
    )
    is_start[_find_multibyte_boundaries(content)] = True
    is_start[2:-1] |= (
        is_start[1:-2] & (content[1:-1] == ord("\n")) & (byte_classes[2:] == _LETTER)
    )
    is_start[text_starts] = True
    return np.flatnonzero(is_start)


def _find_multibyte_boundaries(content: np.ndarray) -> np.ndarray:
    """Return the byte offsets of `GAPS` and `MARKS` boundaries that follow multibyte characters."""
    is_multibyte = content >= 0x80
    code_points = np.frombuffer(
        content[is_multibyte].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    starts = np.flatnonzero(content >= 0xC0)
    ends = starts + 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    next_byte = content.take(ends, mode="clip")
    next_code_point = np.where(
        np.roll(starts, -1) == ends, np.roll(code_points, -1), next_byte
    )
    before_space, before_punct = (
        np.isin(next_code_point, [*map(ord, chars)]) for chars in (GAPS, MARKS)
    )
    is_letter = np.searchsorted(_CJK_LETTER_BOUNDS, code_points, "right") % 2 == 1
    return ends[
        before_space & ~np.isin(code_points, _MULTIBYTE_SPACES)
        | before_punct & is_letter
    ]
