"""Split a slice of texts into words and hash them, without allocating a Python object per word.

Splitting uses a byte translation table that maps every separator to a space. All separators are
ASCII, so a multi-byte UTF-8 character is never split. Words are compared by 64-bit hashes.
"""

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spokewise.llm.batches import sizes_to_offsets, concat_ranges

SPACE = ord(" ")

# Split on ASCII whitespace and preserve case.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
# Split on ASCII whitespace and lowercase A-Z.
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.translate(
    bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
)
# Split on any non-alphanumeric ASCII character and lowercase A-Z.
ALPHANUMERIC_LOWER_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in WHITESPACE_LOWER_TABLE
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 64
_UTF8_CHAR_LENGTHS = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), "right")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * _HASH_MULTIPLIER + second)


def encode_texts(texts: pa.Array, ending: str = " ") -> tuple[bytes, np.ndarray]:
    """Return one UTF-8 buffer of all texts, each followed by `ending`, and their byte offsets."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", ending
    )
    offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def find_word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of space-separated words. `data` must end with a space."""
    bounds = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
    )
    return bounds[0::2].copy(), bounds[1::2].copy()


def hash_words(
    texts: pa.Array, translation_table: bytes, stem_chars: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into it.

    If `stem_chars` is set, longer words are split into a stem of that many characters and a suffix.
    """
    data, offsets = encode_texts(texts)
    data = data.translate(translation_table) + b" " * 8
    starts, ends = find_word_bounds(data)
    if stem_chars:
        starts, ends = _split_stems_and_suffixes(data, starts, ends, stem_chars)
    sizes = ends - starts
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = combine_hashes(
        sizes.view(np.uint64), blocks[starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)]
    )
    pending = np.flatnonzero(sizes > 8)
    for bytes_hashed in range(8, _LONG_WORD_BYTES, 8):
        remaining = sizes[pending] - bytes_hashed
        next_blocks = (
            blocks[starts[pending] + bytes_hashed]
            & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = combine_hashes(hashes[pending], next_blocks)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes, np.searchsorted(starts, offsets)


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` words, indexed by the position of its first word."""
    width = 1
    while width < length:
        step = min(width, length - width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def add_boundary_markers(
    values: np.ndarray, offsets: np.ndarray, prefix: list[int], suffix: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text's values with `prefix` and `suffix`, and return the new values and offsets."""
    sizes = np.diff(offsets)
    padded_offsets = sizes_to_offsets(sizes + len(prefix) + len(suffix))
    result = np.empty(padded_offsets[-1], values.dtype)
    result[concat_ranges(padded_offsets[:-1] + len(prefix), sizes)] = values
    for i, marker in enumerate(prefix):
        result[padded_offsets[:-1] + i] = marker
    for i, marker in enumerate(suffix):
        result[padded_offsets[1:] - len(suffix) + i] = marker
    return result, padded_offsets


def _split_stems_and_suffixes(
    data: bytes, starts: np.ndarray, ends: np.ndarray, stem_chars: int
) -> np.ndarray:
    byte_values, splits = np.frombuffer(data, np.uint8), starts
    for _ in range(stem_chars):
        splits = np.minimum(splits + _UTF8_CHAR_LENGTHS[byte_values[splits]], ends)
    spans = np.array(
        [np.column_stack(pair).ravel() for pair in ((starts, splits), (splits, ends))]
    )
    return spans.compress(spans[0] < spans[1], axis=1)
