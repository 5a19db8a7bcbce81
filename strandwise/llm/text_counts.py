"""Exact, vectorised text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strandwise.llm.texts import Tokens, extract_byte_runs, flatten_bytes

WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"
COUNT_DESCRIPTIONS = {
    "n_words": "runs of anything but a space and the controls from tab to carriage return",
    "word_chars": "code points in words",
    "n_symbols": "characters of SYMBOLS",
    "n_capitals": "letters from A to Z",
    "n_lines": "lines, split at line feeds, that have a word",
    "n_dup_lines": "those of them that equal an earlier line",
    "n_repeat_words": "words in a window of WINDOW_WORDS words that the text has twice or more",
    "n_stutters": "words that equal the word before",
}

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def count_texts(texts: pa.Array) -> pa.StructArray:
    """Compute the counts listed in ``COUNT_DESCRIPTIONS`` for each UTF-8 text."""
    data, offsets = flatten_bytes(texts)
    in_word = _IS_WORD_BYTE[data]
    words = extract_byte_runs(data, offsets, in_word)
    lines = extract_byte_runs(data, offsets, data != ord("\n"))

    has_word = np.asarray(
        pc.match_substring_regex(lines.distinct, r"[^\x20\x09-\x0D]")
    )[lines.ids]
    is_duplicate = has_word.copy()
    is_duplicate[np.unique(_per_text_token_ids(lines), return_index=True)[1]] = False

    masks = {
        "word_chars": (in_word & (data & 0xC0 != 0x80), offsets),
        "n_symbols": (_IS_SYMBOL[data], offsets),
        "n_capitals": ((data >= ord("A")) & (data <= ord("Z")), offsets),
        "n_lines": (has_word, lines.bounds),
        "n_dup_lines": (is_duplicate, lines.bounds),
        "n_repeat_words": (_in_repeated_window(words), words.bounds),
        "n_stutters": (
            np.diff(_per_text_token_ids(words), prepend=-1) == 0,
            words.bounds,
        ),
    }
    totals = {
        name: np.searchsorted(np.flatnonzero(mask), bounds)
        for name, (mask, bounds) in masks.items()
    }
    totals["n_words"] = words.bounds
    return pa.StructArray.from_arrays(
        [np.diff(totals[name]) for name in COUNT_DESCRIPTIONS], list(COUNT_DESCRIPTIONS)
    )


def _per_text_token_ids(tokens: Tokens) -> np.ndarray:
    """Return an id for each token that is shared only by equal tokens in the same text."""
    return tokens.text_numbers * len(tokens.distinct) + tokens.ids


def _in_repeated_window(words: Tokens) -> np.ndarray:
    """Flag words in a repeated window, grouping windows by prefix and pruning unique ones instead of hashing."""
    text_indices = words.text_numbers
    starts = np.flatnonzero(
        np.arange(len(words.ids)) + WINDOW_WORDS <= words.bounds[1:][text_indices]
    )
    group_ids = text_indices[starts]
    for offset in range(WINDOW_WORDS):
        prefix_keys = group_ids * len(words.distinct) + words.ids[starts + offset]
        _, group_ids, group_sizes = np.unique(
            prefix_keys, return_inverse=True, return_counts=True
        )
        is_repeated = group_sizes[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    covered = np.zeros(len(words.ids), bool)
    for offset in range(WINDOW_WORDS):
        covered[starts + offset] = True
    return covered
