"""Scalar functions, as native expressions. Each argument is a column name or SQL expression."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, translate

# Characters that make trouble in motif names, and what each one becomes.
UNSAFE_CHARACTERS = "/&{}"
SAFE_CHARACTERS = "__[]"
# Logarithms closer to 0 than this are numerical noise.
LOG_TOLERANCE = 1e-6


def clean_motif_name(name: str) -> Column:
    """A motif's id or alternative id, made safe for file names."""
    return translate(expr(name), UNSAFE_CHARACTERS, SAFE_CHARACTERS)


def motif_label(alt_id: str = "motif_alt_id", motif_id: str = "motif_id") -> Column:
    """The name to show for a motif: its alternative id if it has one."""
    return expr(f"coalesce({alt_id}, {motif_id})")


def orient_to_strand(letters: str, strand: str) -> Column:
    """Upper-case ``letters`` as read on ``strand``: their reverse complement on ``-``."""
    return expr(
        f"if({strand} = '-', reverse(translate({letters}, 'ACGT', 'TGCA')), {letters})"
    )


def neg_log10(value: str) -> Column:
    """``-log10``, with infinity for 0 and never a negative zero."""
    return expr(f"if(({value}) = 0, double('inf'), 0D - log10({value}))")


def log2_effect(ratio: str) -> Column:
    """``log2`` of a ratio, with minus infinity for 0 and exactly 0 for a ratio of about 1."""
    return expr(f"""
        CASE WHEN ({ratio}) = 0 THEN double('-inf')
             WHEN abs(log2({ratio})) < {LOG_TOLERANCE} THEN 0D
             ELSE log2({ratio}) END""")


def zero_below(value: str, floor: float = LOG_TOLERANCE) -> Column:
    """``value``, or 0 where it is under ``floor``."""
    return expr(f"if(({value}) < {floor}, 0D, {value})")


def round_significant(value: str, digits: int = 3) -> Column:
    """Round to significant digits, halves to even. Zero and infinities pass through."""
    shift = f"({digits - 1} - floor(log10(abs({value}))))"
    # Only positive powers of ten are exact doubles, so large values are divided instead.
    return expr(f"""
        CASE WHEN abs({value}) IN (0D, double('inf')) THEN {value}
             WHEN {shift} >= 0 THEN rint(({value}) * pow(10, {shift})) / pow(10, {shift})
             ELSE rint(({value}) / pow(10, -{shift})) * pow(10, -{shift}) END""")


def decode_kmer(code: str, length: str | int) -> Column:
    """The word with a base-4 ``code``, A being 0 and the first letter the highest digit."""
    return expr(f"translate(lpad(conv({code}, 10, 4), {length}, '0'), '0123', 'ACGT')")
