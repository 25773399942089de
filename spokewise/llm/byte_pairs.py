"""Tokenize batches of text with byte-level BPE, encoding each distinct word only once."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from spokewise.llm.batches import binary_array, sizes_to_offsets, concat_ranges
from spokewise.llm.words import SPACE, encode_texts

# The regex that a byte-level pre-tokenizer uses to split text before BPE merges are applied.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tiktoken fast path handles words up to this size made of ASCII and Latin characters (below
# U+0180), where it cannot disagree with the tokenizer about what is a letter or whitespace.
_PLAIN_BYTES = 256
_LAST_PLAIN_LEAD_BYTE = 0xC5


def read_tokenizer(path: str) -> tuple[str, dict[bytes, int]]:
    """Read a `tokenizers` file and return its JSON text and a mapping from token bytes to ids.

    The mapping is empty unless the file is a standard byte-level BPE with ids in merge order.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_standard_bpe = (
        model["type"] == "BPE"
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t["lstrip"] or t["rstrip"] or " " in t["content"] for t in added_tokens
        )
    )
    if not is_standard_bpe:
        return tokenizer_json, {}
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        return tokenizer_json, {}
    # The file stores printable bytes as themselves and maps the rest to code points from U+0100 up.
    printable = [b for b in range(256) if chr(b).isprintable() and b != SPACE]
    non_printable = [b for b in range(256) if b not in printable]
    byte_decoder = {256 + index: byte for index, byte in enumerate(non_printable)}
    added_contents = {token["content"] for token in added_tokens}
    return tokenizer_json, {
        piece.translate(byte_decoder).encode("latin-1"): token_id
        for piece, token_id in model["vocab"].items()
        if piece not in added_contents
    }


class BytePairEncoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)` several times faster."""

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int]):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = None
        if ranks:
            self._merger = tiktoken.Encoding(
                "merger",
                pat_str=PRETOKENIZER_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))
            added_tokens = self._tokenizer.get_added_tokens_decoder().values()
            added_lead_bytes = {token.content.encode()[0] for token in added_tokens}
            self._unusual = bytes(
                b > _LAST_PLAIN_LEAD_BYTE or b in added_lead_bytes for b in range(256)
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._merger is None:
            ids, sizes = self._by_tokenizer(texts.fill_null(""))
            return ids, sizes_to_offsets(sizes)
        data, text_offsets = encode_texts(texts, ending="")
        word_offsets = _find_word_boundaries(
            np.frombuffer(data, np.uint8), text_offsets
        )
        words = binary_array(
            word_offsets, np.frombuffer(data, np.uint8)
        ).dictionary_encode()
        ids, starts, sizes = self._distinct_words(words.dictionary.view(pa.string()))
        word_indices = words.indices.to_numpy()
        sizes = sizes[word_indices]
        return (
            ids[concat_ranges(starts[word_indices], sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _distinct_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct words, returning flat token ids and each word's start and token count."""
        data, offsets = encode_texts(words, ending="")
        word_bytes = np.frombuffer(data + b"  ", np.uint8)
        use_fast_path = _is_word_start(word_bytes, offsets[:-1]) & (
            np.diff(offsets) > 1
        )
        use_fast_path &= np.diff(offsets) <= _PLAIN_BYTES
        unsupported_positions = np.flatnonzero(
            np.frombuffer(data.translate(self._unusual), bool)
        )
        use_fast_path[np.searchsorted(offsets, unsupported_positions, "right") - 1] = (
            False
        )

        # Fast-path words tokenize the same when concatenated, so one call encodes them all.
        concatenated, byte_offsets = encode_texts(
            words.filter(use_fast_path), ending=""
        )
        fast_ids = self._merger.encode_to_numpy(
            concatenated.decode(), disallowed_special=()
        )
        fast_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[fast_ids]), byte_offsets
        )
        slow_ids, slow_sizes = self._by_tokenizer(words.filter(~use_fast_path))
        starts, sizes = np.empty((2, len(words)), np.int64)
        starts[use_fast_path], sizes[use_fast_path] = fast_offsets[:-1], np.diff(
            fast_offsets
        )
        starts[~use_fast_path], sizes[~use_fast_path] = (
            len(fast_ids) + sizes_to_offsets(slow_sizes)[:-1],
            slow_sizes,
        )
        return np.concatenate([fast_ids, slow_ids]), starts, sizes

    def _by_tokenizer(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            self._tokenizer.encode(t, add_special_tokens=False).ids
            for t in texts.to_pylist()
        ]
        ids = np.array(
            [token_id for token_ids in ids_per_text for token_id in token_ids],
            np.uint32,
        )
        return ids, np.array(list(map(len, ids_per_text)), np.int64)


def _find_word_boundaries(
    text_bytes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the offsets that no token crosses: text boundaries and the space before a word."""
    spaces = np.flatnonzero(text_bytes[:-1] == SPACE)
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[
        spaces[_is_word_start(text_bytes, spaces) & ~is_boundary[spaces + 1]]
    ] = True
    return np.flatnonzero(is_boundary)


def _is_word_start(text_bytes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether each position holds a space followed by a byte that cannot start whitespace."""
    is_non_whitespace = np.arange(256) > SPACE
    is_non_whitespace[[0xC2, 0xE1, 0xE2, 0xE3]] = False
    return (text_bytes[positions] == SPACE) & is_non_whitespace[
        text_bytes[positions + 1]
    ]
