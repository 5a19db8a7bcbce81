"""Encoding with a byte-level BPE tokenizer (A) and a SentencePiece BPE model (B), cached per distinct word.

A *word* starts at a *split point*: between two bytes that are not adjacent in any token of either vocabulary. No
BPE merge crosses a split point, so encoding word by word gives the same tokens as encoding the whole text. Split
points are common in all scripts, including those written without spaces.
"""

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strandwise.llm.texts import unflatten_bytes, flatten_bytes

# Memory limit for each task's cache of encoded words.
MEMORY_BYTES = 24 << 20

# B prepends a space to its input. This prefix stops that space from merging with the word.
_TEXT_PREFIX = "\n"
# Used to detect normalisation: common normalisers would change this text.
_PROBE_TEXT = "e\u0301  \ufb01 "


class TokenizerPair(NamedTuple):
    """Both tokenizers, their token id to bytes mappings, and the split point lookup table (``seams``)."""

    byte_level: Tokenizer
    pieces: SentencePieceProcessor
    a_bytes: pa.Array
    b_bytes: pa.Array
    seams: np.ndarray

    @classmethod
    def read(cls, byte_level_path: str, pieces_path: str) -> "TokenizerPair":
        """Load a ``tokenizers`` JSON file and a SentencePiece model. Only the driver needs the files."""
        byte_level = Tokenizer.from_file(byte_level_path)
        pieces = SentencePieceProcessor(model_file=pieces_path)
        a_bytes = _byte_level_bytes(byte_level)
        b_bytes = _piece_bytes(pieces)
        if (
            byte_level.normalizer
            or pieces.decode(pieces.encode(_PROBE_TEXT)) != _PROBE_TEXT
        ):
            raise ValueError(
                "a tokenizer that normalises its text cannot be aligned in chunks"
            )
        if any(_TEXT_PREFIX.encode() in piece for piece in b_bytes if len(piece) > 1):
            raise ValueError(
                "a model whose pieces span lines cannot be aligned in chunks"
            )
        vocabs = [pa.array(tokens, pa.large_binary()) for tokens in (a_bytes, b_bytes)]
        return cls(
            byte_level,
            pieces,
            *vocabs,
            _build_split_point_table(pa.concat_arrays(vocabs)),
        )

    def word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each word's start offset in :func:`flatten_bytes` output, followed by the final end offset."""
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self.seams[byte_pairs]
        is_start[2:-1] &= ~_IS_MULTIBYTE_SPACE_SUFFIX[byte_pairs[:-1]]
        is_start[offsets] = True
        return np.flatnonzero(is_start)


class EncodedTexts(NamedTuple):
    """One tokenizer's concatenated output for several texts: token ``ids`` and their end byte offsets (``ends``)."""

    ids: np.ndarray
    ends: np.ndarray


class PairEncoder:
    """Encodes slices of texts with both tokenizers, caching encoded words within a task."""

    def __init__(self, pair: TokenizerPair):
        # Disable parallelism because a task has one core, and treat special token strings as plain text.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        pair.byte_level.encode_special_tokens = True
        self._pair = pair
        self._spellings = {"a": pair.a_bytes, "b": pair.b_bytes}
        self._known = self._encode_words(pa.array([], pa.large_binary()))

    def encode(self, texts: pa.Array) -> tuple[EncodedTexts, EncodedTexts, np.ndarray]:
        """Return A's tokens, B's tokens and the text offsets. Texts that either fails to round-trip become empty."""
        data, offsets = flatten_bytes(texts)
        starts = self._pair.word_starts(data, offsets)
        words = unflatten_bytes(data, starts).dictionary_encode()
        cache_rows = self._learn(words.dictionary)[words.indices.to_numpy()]

        word_bounds = np.searchsorted(starts, offsets)
        lossy_words = np.flatnonzero(~np.asarray(self._known["faithful"])[cache_rows])
        is_lossless = np.diff(np.searchsorted(lossy_words, word_bounds)) == 0
        cache_rows = cache_rows[np.repeat(is_lossless, np.diff(word_bounds))]
        encodings = []
        for name, vocab in self._spellings.items():
            ids = self._known[name].take(cache_rows).flatten().to_numpy()
            encodings.append(
                EncodedTexts(ids, pc.binary_length(vocab).to_numpy()[ids].cumsum())
            )
        return *encodings, np.append(0, np.cumsum(np.diff(offsets) * is_lossless))

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache row, encoding misses. Evicts the newest rows, as frequent words are seen early."""
        while self._known.nbytes > MEMORY_BYTES:
            self._known = self._known.slice(0, len(self._known) // 2)
        # Build the hash table on the input words, the smaller side, and probe it with the cached words.
        word_indices = pc.index_in(self._known["word"], words)
        cache_rows = np.full(len(words), -1)
        cache_rows[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        misses = np.flatnonzero(cache_rows < 0)
        cache_rows[misses] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_batches(
            [self._known, self._encode_words(words.take(misses))]
        )
        return cache_rows

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        strings = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        a_ids = [
            enc.ids
            for enc in self._pair.byte_level.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        b_ids = self._pair.pieces.encode(
            [_TEXT_PREFIX + string for string in strings], num_threads=1
        )
        a_ids, b_ids = (
            pa.array(id_lists, pa.list_(pa.int32())) for id_lists in (a_ids, b_ids)
        )
        columns = {
            "word": words,
            "a": a_ids,
            "b": pc.list_slice(b_ids, len(self._pair.pieces.encode(_TEXT_PREFIX))),
        }
        is_lossless = np.ones(len(words), bool)
        for name, vocab in self._spellings.items():
            ids = columns[name]
            data, offsets = flatten_bytes(vocab.take(ids.values))
            is_lossless &= np.asarray(
                pc.equal(unflatten_bytes(data, offsets[ids.offsets.to_numpy()]), words)
            )
        return pa.record_batch(columns | {"faithful": is_lossless})


def _build_split_point_table(tokens: pa.Array) -> np.ndarray:
    """Build a table of whether text can be split between two bytes, indexed by ``256 * first + second``."""
    data, offsets = flatten_bytes(tokens)
    interior = np.setdiff1d(np.arange(len(data)), offsets)
    can_split = np.ones((256, 256), bool)
    can_split[data[interior - 1], data[interior]] = False
    # A's pre-tokenizer regex depends on what follows whitespace or precedes an apostrophe. Keep UTF-8 sequences intact.
    can_split[: ord(" ") + 1] = can_split[:, ord("'")] = can_split[:, 0x80:0xC0] = False
    return can_split.ravel()


# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]
_IS_MULTIBYTE_SPACE_SUFFIX = np.isin(np.arange(1 << 16), _MULTIBYTE_SPACE_SUFFIXES)


def _byte_level_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Decode each token to bytes. Visible Latin-1 characters are their own byte; other bytes are mapped from U+0100."""
    visible = [
        value for value in range(256) if chr(value).isprintable() and value != ord(" ")
    ]
    codepoint_to_byte = dict(enumerate(sorted(set(range(256)) - set(visible)), 0x100))
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [
        (token or "").translate(codepoint_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]


def _piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )
        for piece_id, piece in enumerate(
            model.id_to_piece(list(range(model.get_piece_size())))
        )
    ]
