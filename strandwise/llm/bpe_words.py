"""Pre-tokenization: split texts into the words that byte-pair encoding processes independently."""

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = CONTRACTIONS + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Merging in Spark is quadratic in word length, so longer words are split into tokens here instead.
LONG_WORD_BYTES = 256

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASS_TESTS = {
    _LETTER: (r"\p{L}+", pc.utf8_is_alpha),
    _NUMBER: (r"\p{N}+", pc.utf8_is_numeric),
    _SPACE: (r"\s+", pc.utf8_is_space),
}


class WordSplitter:
    """Splits texts into words using a regex pattern.

    ``regex`` adopts new Unicode versions long before tokenizers do, so with ``SPLIT_PATTERN`` a character only
    counts as a letter or digit if Arrow's Unicode tables agree. Other patterns rely on ``regex`` alone.
    """

    def __init__(self, pattern: str, ranks: Mapping[bytes, int]):
        self._pattern = regex.compile(pattern)
        self._ranks = ranks
        self._classes = np.full(0x110000, _OTHER, np.int8)
        all_chars = (
            np.arange(len(self._classes), dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        for char_class, (class_pattern, is_member) in _CLASS_TESTS.items():
            for match in regex.finditer(class_pattern, all_chars):
                self._classes[
                    match.start()
                    + np.flatnonzero(is_member(pa.array(list(match[0]), pa.string())))
                ] = char_class

    def split(self, texts: pa.Array) -> pa.Array:
        """Return the list of words in each text, as bytes."""
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        if self._pattern.pattern == SPLIT_PATTERN:
            words = self._split_by_classes(decoded)
        else:
            words = pa.array(map(self._pattern.findall, decoded), pa.list_(pa.binary()))
        if (pc.max(pc.binary_length(words.values)).as_py() or 0) <= LONG_WORD_BYTES:
            return words
        return pa.array(
            (
                [part for word in text.as_py() for part in self._shorten(word)]
                for text in words
            ),
            words.type,
        )

    def _split_by_classes(self, texts: list[str]) -> pa.Array:
        """Apply ``SPLIT_PATTERN`` with vectorized operations, which is many times faster than matching word by word."""
        joined = "".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        char_classes = self._classes[code_points]
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[text_offsets] = True

        # A word starts at each character class change (except after a space) and at the last whitespace before a word.
        is_word_start = is_text_boundary.copy()
        is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_word_start[:-2] |= (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_text_boundary[1:-1]
        )
        for text_start, text in zip(text_offsets.tolist(), texts):
            for match in regex.finditer(CONTRACTIONS, text) if "'" in text else ():
                if is_word_start[text_start + match.start()]:
                    (
                        is_word_start[text_start + match.start() + 1],
                        is_word_start[text_start + match.end()],
                    ) = (False, True)

        utf8_bytes = joined.encode()
        byte_offsets = np.flatnonzero(
            np.frombuffer(utf8_bytes + b" ", np.uint8) & 0xC0 != 0x80
        )[is_word_start].astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(byte_offsets) - 1,
            [None, *map(pa.py_buffer, (byte_offsets, utf8_bytes))],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(np.flatnonzero(is_word_start), text_offsets), words
        )

    def _shorten(self, word: bytes) -> list[bytes]:
        """Split a long word into tokens, using a heap to apply the same merges in the same order as in Spark."""
        if len(word) <= LONG_WORD_BYTES or word in self._ranks:
            return [word]
        end_by_start = {start: start + 1 for start in range(len(word))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        merge_heap = []

        def push_candidate(start: int | None, middle: int, end: int | None) -> None:
            if start is not None and end is not None and word[start:end] in self._ranks:
                heapq.heappush(
                    merge_heap, (self._ranks[word[start:end]], start, middle, end)
                )

        for middle in range(1, len(word)):
            push_candidate(middle - 1, middle, middle + 1)
        while merge_heap:
            _, start, middle, end = heapq.heappop(merge_heap)
            if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
                del end_by_start[middle], start_by_end[middle]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start_by_end.get(start), start, end)
                push_candidate(start, end, end_by_start.get(end))
        return [word[start:end] for start, end in end_by_start.items()]
