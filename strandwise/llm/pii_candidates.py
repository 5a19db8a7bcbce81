"""Candidate span generation and feature extraction for the PII classifier.

Each generator scans the text independently, so spans from different generators may overlap. The patterns
use possessive quantifiers and match only from the start of a run, which keeps scans linear and avoids stack
overflows on arbitrarily long runs of letters or digits.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    coalesce,
    concat,
    forall,
    isnotnull,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from strandwise.llm.expressions import let, cumulative_scan
from strandwise.llm.pii_cues import context

PII_KINDS = ("email", "ip", "card", "phone")
# Maximum characters used for features: on each side of a span, and from the span itself.
CONTEXT_CHARS = 56
MAX_VALUE_CHARS = 256


def kind_name(kind: Column) -> Column:
    return lit(list(PII_KINDS))[kind].alias("kind")


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and passes the Luhn checksum used by payment cards."""

    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    return length(extract_digits(value)).between(14, 19) & (
        aggregate(terms, lit(0), operator.add) % 10 == 0
    )


def parts_fit_bytes(value: Column) -> Column:
    """Check that no number in the value exceeds 255."""
    parts = regexp_extract_all(value, lit("[0-9]+"), 0)
    return forall(parts, lambda part: coalesce(part.try_cast("int") <= 255, lit(False)))


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping matches of ``pattern``.

    ``clue`` is a cheaper prefilter regex that every match contains. A match that satisfies ``certain`` is PII by
    format alone; the rest are left to the classifier. If ``digits`` is set, a match's digit count must be in that range.
    """

    kind: str
    clue: str
    pattern: str
    certain: Callable[[Column], Column] = lambda value: lit(False)
    digits: tuple[int, int] | None = None


_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_AT_WORD = "(?i:[aä]t|arobase|arroba|chez)"
_DOT_WORD = "(?i:dot|punkt|point|punto)"
_AT_PATTERN = rf"(?: ?@ ?| ?[\[({{<](?:@|{_AT_WORD})[\])}}>] ?| -?{_AT_WORD}-? )"
_DOT_PATTERN = rf"(?:\.| ?[\[({{<](?:\.|{_DOT_WORD})[\])}}>] ?| {_DOT_WORD} )"
_PHONE_CLUE, _PHONE_DIGITS = "[0-9]{2}", (7, 15)
GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", parts_fit_bytes
    ),
    CandidateGenerator(
        "card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", passes_luhn, (14, 19)
    ),
    CandidateGenerator("phone", r"\+", r"\+[0-9][ ().0-9-]+[0-9]", isnotnull, (10, 15)),
    # Spelled-out or defanged addresses, and IPv6.
    CandidateGenerator(
        "email",
        rf"@ | @|[ \[({{<-](?:@|{_AT_WORD})[ \])}}>-]",
        rf"(?<![\w.+-])[\w.+-]++{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[A-Za-z][\w-]++)++",
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        rf"(?<![0-9])[0-9]{{1,3}}+(?:{_DOT_PATTERN}[0-9]{{1,3}}+){{3}}(?![0-9])",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])"
    ),
    # Card numbers adjacent to other digit groups.
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<![0-9])[0-9]{4}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
    ),
    # Any sequence of digit groups may be a phone number, as may a subsequence that has a trunk prefix of 0 or the
    # North American format.
    CandidateGenerator(
        "phone",
        _PHONE_CLUE,
        r"\+?(?:\([0-9][0-9 ]{0,5}+\) ?)?[0-9]++(?:(?: ?[/-] ?|[ .]| ?\([0-9]{1,4}+\) ?)[0-9]++)*+",
        digits=_PHONE_DIGITS,
    ),
    CandidateGenerator(
        "phone", _PHONE_CLUE, r"(?<![0-9(])0[1-9](?:[ ./-]?[0-9]){8,9}(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        _PHONE_CLUE,
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
)

_YEAR = "(1[5-9]|20)[0-9]{2}"
_MONTH = "(0?[1-9]|1[0-2])"
_DAY = "(0?[1-9]|[12][0-9]|3[01])"
_TIME_PATTERN = r"[012]?[0-9]\.?[0-5][0-9]"
# Each pattern below is a binary feature, matched against the value, the preceding text or the following text.
_SHAPE_PATTERNS = {
    "country code": r"^(\+|00[1-9])",
    "letters": "[A-Za-z]",
    "at sign": "@",
    "shortened IPv6": "::",
    "spoken at": f" {_AT_WORD} ",
    "spoken dot": rf"\b{_DOT_WORD}\b",
    "mailbox with more than letters": r"^[A-Za-z]*+[._0-9]",
    "web address": r"(?i)\bwww\.",
    "common domain": r"(?i)\W(com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|be|ch|at|ca|au|mx)\z",
    "date": rf"^({_DAY}[ ./-]{_DAY}[ ./-]{_YEAR}|{_YEAR}[ ./-]?{_MONTH}[ ./-]?{_DAY}|{_DAY}\.{_MONTH}\.[0-9]{{2}} -)\b",
    "years": rf"^{_YEAR}( ?[ /-] ?{_YEAR})+\z",
    "starts with a year": rf"^{_YEAR}\b",
    "hours": rf"^{_TIME_PATTERN} ?- ?{_TIME_PATTERN}\z",
    "thousands": r"^[1-9][0-9]{0,2}([ .][0-9]{3})++\z",
    "decimal": r"^\+?[0-9 ]++\.[0-9]++\z",
    "round": r"000\z",
}
_GLUED_BEFORE = r"[\p{L}0-9_]\z"
_GLUED_AFTER = r"^[\p{L}0-9_]"
_PREFIX_PATTERNS = (
    _GLUED_BEFORE,
    r"[/=#-]\z",
    r"[0-9][.,:]\z",
    r"[0-9)] ?[ /-] ?\z",
    r"[$€£] ?\z",
    r"\+\z",
)
_SUFFIX_PATTERNS = (
    _GLUED_AFTER,
    r"^[/-]\p{L}",
    "^[.,:/-][0-9]",
    "^ ?[ /-] ?[0-9]",
    "^ ?[$€£%]",
)


def find_candidates(text: Column) -> Column:
    """Return all candidate spans with ``start``, ``end``, ``kind`` (a ``PII_KINDS`` index), ``features`` and ``context``.

    A candidate is ``certain`` if it is valid in a standard format. It is ``refuted`` if it is embedded in a longer
    token, or is a card number that fails the Luhn check.
    """

    def build_candidate(match: Column) -> Column:
        kind, before, value, after = (
            match[name] for name in ("kind", "before", "value", "after")
        )
        is_invalid_card = (kind == PII_KINDS.index("card")) & ~passes_luhn(value)
        return struct(
            *[match[name].alias(name) for name in ("start", "end", "kind", "certain")],
            (
                before.rlike(_GLUED_BEFORE)
                | after.rlike(_GLUED_AFTER)
                | is_invalid_card
            ).alias("refuted"),
            _extract_features(match).alias("features"),
            context(kind, before, value, after).alias("context"),
        )

    return transform(
        concat(*[_find_matches(text, index) for index in range(len(GENERATORS))]),
        build_candidate,
    )


def _find_matches(text: Column, generator_index: int) -> Column:
    """Find one generator's matches. Spark does not report their offsets, so accumulate match and gap lengths."""
    generator = GENERATORS[generator_index]

    def locate_matches(segments: Column) -> Column:
        values = segments["values"]
        gaps = segments["gaps"]

        def build_match(end: Column, i: Column) -> Column:
            return struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                lit(PII_KINDS.index(generator.kind)).alias("kind"),
                generator.certain(values[i]).alias("certain"),
                lit(generator_index).alias("generator"),
                left(values[i], lit(MAX_VALUE_CHARS)).alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        offset_deltas = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        matches = transform(cumulative_scan(offset_deltas, operator.add), build_match)
        if generator.digits:
            return F.filter(
                matches,
                lambda _, i: length(extract_digits(values[i])).between(
                    *generator.digits
                ),
            )
        return matches

    values = regexp_extract_all(text, lit(generator.pattern), 0).alias("values")
    segments = struct(values, split(text, generator.pattern).alias("gaps"))
    return when(text.rlike(generator.clue), let(segments, locate_matches)).otherwise(
        array()
    )


def _extract_features(match: Column) -> Column:
    value = match["value"]

    def build_features(digit_groups: Column) -> Column:
        group_lengths = transform(digit_groups, length)
        digits = array_join(digit_groups, "")
        counts = [
            length(value),
            length(digits),
            size(digit_groups),
            *[try_element_at(group_lengths, lit(position)) for position in (1, 2, -1)],
            array_min(group_lengths),
            array_max(group_lengths),
            *[
                substring(digits, position, 1).try_cast("int") + 1
                for position in (1, 2)
            ],
            *[
                regexp_count(value, lit(separator))
                for separator in (" ", r"\.", "-", "/", ":", r"[(\[{<]")
            ],
        ]
        flags = [
            passes_luhn(value),
            parts_fit_bytes(value),
            digit_groups == sort_array(digit_groups),
            *map(value.rlike, _SHAPE_PATTERNS.values()),
            *map(match["before"].rlike, _PREFIX_PATTERNS),
            *map(match["after"].rlike, _SUFFIX_PATTERNS),
        ]
        features = [
            match["kind"],
            match["generator"],
            *[coalesce(count, lit(0)) for count in counts],
            *flags,
        ]
        return array(*[feature.cast("int") for feature in features])

    return let(regexp_extract_all(value, lit("[0-9]+"), 0), build_features)
