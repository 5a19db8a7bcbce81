"""What the words around a span say about it, learned from the examples rather than listed by hand."""

import math
import operator
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    transform,
    translate,
    zip_with,
)

from strandwise.llm.expressions import literal

# How much each word before, inside and after a span counts, from the nearest on.
PROXIMITY_WEIGHTS = {"before": (6, 5, 4, 3, 2, 1), "inside": (1,), "after": (2, 1)}
STEM_LENGTH = 6
# The model keeps this many stems at most, each seen at least ``MIN_COUNT`` times.
MAX_CUES = 2_000
MIN_COUNT = 4
# A weight is a log odds ratio in quarters, and no larger than this.
MAX_WEIGHT = 12

Context = Sequence[Sequence[str]]


def context(kind: Column, before: Column, inside: Column, after: Column) -> Column:
    """For each side of ``CLOSENESS``, the stems of its nearest words, each marked with that side and the ``kind``."""

    def stems(side: str, text: Column) -> Column:
        plain = translate(lower(text), "áàâäéèêíîóôöúûüñç", "aaaaeeeiiooouuunc")
        found = regexp_extract_all(
            plain, lit(rf"(\p{{L}}{{1,{STEM_LENGTH}}})\p{{L}}*+"), 1
        )
        nearest = F.slice(
            reverse(found) if side == "before" else found,
            1,
            len(PROXIMITY_WEIGHTS[side]),
        )
        return transform(nearest, lambda stem: concat_ws(" ", stem, lit(side), kind))

    return array(*map(stems, PROXIMITY_WEIGHTS, (before, inside, after)))


@dataclass(frozen=True)
class Cues:
    """How strongly each marked stem speaks for a candidate, or against it if negative."""

    weights: dict[str, int]

    @classmethod
    def fit(
        cls, contexts: Sequence[Context], kinds: np.ndarray, right: np.ndarray
    ) -> "Cues":
        """Compare the odds of the candidates near a stem with those of all candidates of their kind."""
        rates = {
            kind: (right[kinds == kind].sum() + 1) / ((kinds == kind).sum() + 2)
            for kind in set(kinds.tolist())
        }
        seen, confirmed = Counter(), Counter()
        for sides, kind, is_right in zip(contexts, kinds.tolist(), right):
            stems = [(stem, kind) for side in sides for stem in side]
            seen.update(stems)
            confirmed.update(stems if is_right else ())
        weights = {}
        for (stem, kind), count in seen.most_common(MAX_CUES):
            ones, rate = confirmed[stem, kind], rates[kind]
            weight = round(
                4 * math.log((ones / rate + 1) / ((count - ones) / (1 - rate) + 1))
            )
            if weight and count >= MIN_COUNT:
                weights[stem] = max(-MAX_WEIGHT, min(weight, MAX_WEIGHT))
        return cls(weights)

    def features(self, contexts: Sequence[Context]) -> np.ndarray:
        """One number per candidate and side: the sum of its weights by closeness, shifted so that none is negative."""

        def score(stems: Sequence[str], closeness: Sequence[int]) -> int:
            return sum(
                (self.weights.get(it, 0) + MAX_WEIGHT) * near
                for it, near in zip_longest(stems, closeness)
            )

        scores = [
            list(map(score, sides, PROXIMITY_WEIGHTS.values())) for sides in contexts
        ]
        return np.array(scores, int).reshape(-1, len(PROXIMITY_WEIGHTS))

    def column(self, sides: Column) -> Column:
        """:meth:`features` for one :func:`context`."""
        weights = literal(self.weights, "map<string, int>")

        def term(stem: Column, near: Column) -> Column:
            return (coalesce(weights[stem], lit(0)) + MAX_WEIGHT) * near

        def score(stems: Column, closeness: Column) -> Column:
            return aggregate(zip_with(stems, closeness, term), lit(0), operator.add)

        return zip_with(
            sides, literal(list(PROXIMITY_WEIGHTS.values()), "array<array<int>>"), score
        )
