"""Partial token alignments for byte ranges of a text, which can be merged with those of adjacent ranges.

A *cut* is a byte offset where tokenizers A and B both end a token, and a *group* is the tokens between two cuts.
A range contains the tokens that end within it, so its first and last groups may extend into other ranges.
"""

from typing import NamedTuple

import numpy as np

_EMPTY_ARRAY = np.zeros(0, np.int32)


class Groups(NamedTuple):
    """Consecutive groups, stored as the concatenated token IDs ``a`` and ``b`` and each group's token counts."""

    a: np.ndarray = _EMPTY_ARRAY
    b: np.ndarray = _EMPTY_ARRAY
    a_sizes: np.ndarray = _EMPTY_ARRAY
    b_sizes: np.ndarray = _EMPTY_ARRAY

    def then(self, *others: "Groups") -> "Groups":
        return Groups(*map(np.concatenate, zip(self, *others)))


class OpenGroup(NamedTuple):
    """The token IDs of a partial group, which may be missing its start or its end."""

    a: np.ndarray = _EMPTY_ARRAY
    b: np.ndarray = _EMPTY_ARRAY

    def then(self, other: "OpenGroup") -> "OpenGroup":
        return OpenGroup(*map(np.concatenate, zip(self, other)))

    def closed(self) -> Groups:
        return Groups(self.a, self.b, np.int32([len(self.a)]), np.int32([len(self.b)]))


class Fragment(NamedTuple):
    """A range's alignment: the ``prefix`` up to its first cut, the ``closed`` groups, and the ``suffix`` after its last.

    A range with no cut has only a prefix. Fragments form a monoid under :meth:`then`, with ``Fragment()`` as the
    identity. ``faithful`` is false if a tokenizer altered the text, and any merge with such a fragment inherits that.
    """

    prefix: OpenGroup = OpenGroup()
    closed: Groups = Groups()
    suffix: OpenGroup = OpenGroup()
    has_cut: bool = False
    faithful: bool = True

    @classmethod
    def of(
        cls, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray
    ) -> "Fragment":
        """Build a fragment from the IDs of the tokens that end in a range and the cumulative token counts at each cut."""
        if not len(a_cuts):
            return cls(OpenGroup(a, b))
        a_first = a_cuts[0]
        a_last = a_cuts[-1]
        b_first = b_cuts[0]
        b_last = b_cuts[-1]
        closed = Groups(
            a[a_first:a_last],
            b[b_first:b_last],
            a_cuts[1:] - a_cuts[:-1],
            b_cuts[1:] - b_cuts[:-1],
        )
        return cls(
            OpenGroup(a[:a_first], b[:b_first]),
            closed,
            OpenGroup(a[a_last:], b[b_last:]),
            True,
        )

    def then(self, other: "Fragment") -> "Fragment":
        """Merge this fragment with that of the range immediately after it."""
        if not (self.faithful and other.faithful):
            return Fragment(faithful=False)
        if not self.has_cut:
            return other._replace(prefix=self.prefix.then(other.prefix))
        if not other.has_cut:
            return self._replace(suffix=self.suffix.then(other.prefix))
        boundary_group = self.suffix.then(other.prefix).closed()
        return Fragment(
            self.prefix,
            self.closed.then(boundary_group, other.closed),
            other.suffix,
            True,
        )

    def groups(self) -> Groups:
        """Return all groups. The fragment must cover a whole text, whose start closes the prefix and whose end is a cut."""
        return self.prefix.closed().then(self.closed) if self.has_cut else Groups()

    def pack(self) -> bytes:
        arrays = [*self.prefix, *self.closed, *self.suffix]
        return (
            np.concatenate([[self.has_cut, self.faithful, *map(len, arrays)], *arrays])
            .astype("<i4")
            .tobytes()
        )

    @classmethod
    def unpack(cls, packed: bytes) -> "Fragment":
        flags, sizes, values = np.split(np.frombuffer(packed, "<i4"), [2, 10])
        arrays = np.split(values, np.cumsum(sizes)[:-1])
        return cls(
            OpenGroup(*arrays[:2]),
            Groups(*arrays[2:6]),
            OpenGroup(*arrays[6:]),
            *map(bool, flags)
        )
