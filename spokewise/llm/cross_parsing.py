"""Split texts into the longest phrases found in a sample, using the sample's suffix automaton."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokewise.llm.words import SPACE, encode_texts

# This byte never occurs in UTF-8, so it is a safe delimiter between texts.
END_OF_TEXT = 0xFF

_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else SPACE for b in range(256))
_LANE_BYTES = 1000


def normalize_texts(texts: pa.Array) -> bytes:
    """Return lowercase words separated by single spaces, with `END_OF_TEXT` after each text."""
    data, offsets = encode_texts(pc.utf8_lower(texts))
    letters = np.frombuffer(bytearray(data.translate(_LETTERS)), np.uint8)
    is_space = letters == SPACE
    keep_mask = ~(is_space & np.roll(is_space, 1))
    letters[offsets[1:] - 1], keep_mask[offsets[1:] - 1] = END_OF_TEXT, True
    return letters[keep_mask].tobytes()


def suffix_automaton(sample: bytes) -> np.ndarray:
    """Build the automaton matching exactly the sample's substrings, as (state, byte, target) edges.

    State 0 is the initial state. There are at most two states and three edges per sample byte.
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[last] = suffix_links[target] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    edges = [
        (state, *transition)
        for state, row in enumerate(transitions)
        for transition in row.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


def count_phrases(edges: np.ndarray, text_bytes: bytes) -> np.ndarray:
    """Count the longest matches needed to cover each text. An unknown byte counts as one phrase.

    The input is split into fixed-size lanes that are parsed in lockstep, assuming each one starts a
    phrase. The parse is then continued across each lane boundary until it converges with that
    lane's speculative parse, which usually takes a few bytes.
    """
    table, byte_to_column = _build_transition_table(edges)
    padded = text_bytes + bytes([END_OF_TEXT]) * (-len(text_bytes) % _LANE_BYTES)
    symbols = padded.translate(byte_to_column)
    symbols_by_step = np.frombuffer(symbols, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
    trace = np.empty(symbols_by_step.shape, np.int32)
    entries = 0
    for step, step_symbols in enumerate(symbols_by_step):
        trace[step] = entries = table.take((entries >> 1) + step_symbols)
    trace = trace.T.ravel()
    trace_view = memoryview(trace)
    table_view = memoryview(table)
    for lane_start in range(_LANE_BYTES, len(text_bytes), _LANE_BYTES):
        entry = trace_view[lane_start - 1]
        for position in range(lane_start, len(text_bytes)):
            entry = table_view[(entry >> 1) + symbols[position]]
            if entry == trace_view[position]:
                break
            trace_view[position] = entry
    text_ends = np.flatnonzero(np.frombuffer(text_bytes, np.uint8) == END_OF_TEXT)
    return np.add.reduceat(trace & 1, np.append(0, text_ends[:-1] + 1), dtype=np.int32)


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Build a dense transition table and the mapping from each byte to its column.

    An entry is twice the offset of the next state's row, plus one if the byte starts a phrase.
    Column 0 is for `END_OF_TEXT` and column 1 is for bytes that do not occur in the sample.
    """
    state, byte, target = edges[edges[:, 1] != END_OF_TEXT].T
    alphabet = np.flatnonzero(np.bincount(byte))
    byte_to_column = np.ones(256, np.uint8)
    byte_to_column[END_OF_TEXT], byte_to_column[alphabet] = (
        0,
        np.arange(len(alphabet)) + 2,
    )
    width = len(alphabet) + 2
    restart_row = np.ones(width, np.int32)
    restart_row[0] = 0
    restart_row[byte_to_column[byte[state == 0]]] += 2 * width * target[state == 0]
    table = np.tile(restart_row, edges[:, 2].max(initial=0) + 1)
    table[state * width + byte_to_column[byte]] = 2 * width * target + (state == 0)
    return table, byte_to_column.tobytes()
