"""Lossless TSV field encoding that keeps every record on exactly one line.

Readers can therefore start after any line feed, and ``cut`` or ``sort`` see the right columns. Null is written as an
empty field, and ordinary text is written unchanged. Text that would not round-trip is wrapped in double quotes, with
embedded quotes doubled and tab, line feed, carriage return, NUL and ``%`` percent-encoded as in GFF3.
"""

from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructType

from strandwise import schemas

# The null marker used by statistics packages. This encoding only reserves it in the alt id column.
MISSING = "NA"

# Make Spark's CSV reader split on tabs only, leaving quote handling to :func:`decode_sql`.
CSV_OPTIONS = {"sep": "\t", "quote": "", "escape": "", "mode": "FAILFAST"}

# SQL literals for the control characters that readers treat as delimiters, mapped to their escape sequences.
_CONTROL_CHAR_ESCAPES = {r"\t": "%09", r"\n": "%0A", r"\r": "%0D", r"\0": "%00"}
_ESCAPES = {"%": "%25", **_CONTROL_CHAR_ESCAPES, '"': '""'}


def encode_sql(column: str) -> str:
    """Return SQL that encodes a string column as a TSV field."""
    null_markers = f"'', '{MISSING}'" if column == "motif_alt_id" else "''"
    # Quote values that start with a byte order mark, which readers strip at the start of a file.
    quote_conditions = [
        f"{column} IN ({null_markers})",
        f"startswith({column}, '\"')",
        rf"startswith({column}, '\ufeff')",
    ]
    quote_conditions += [
        f"contains({column}, '{char}')" for char in _CONTROL_CHAR_ESCAPES
    ]
    return f"""if({" OR ".join(quote_conditions)}, concat('"', {_replace_all_sql(column, _ESCAPES)}, '"'), {column})"""


def decode_sql(column: str) -> str:
    """Return SQL that decodes a column encoded by :func:`encode_sql`."""
    is_quoted_sql = (
        f"""startswith({column}, '"') AND endswith({column}, '"') AND {column} != '"'"""
    )
    replacements = {escape: char for char, escape in reversed(_ESCAPES.items())}
    null_markers = f"'', '{MISSING}'" if column == "motif_alt_id" else "''"
    unquoted_sql = _replace_all_sql(
        f"substring({column}, 2, length({column}) - 2)", replacements
    )
    return f"CASE WHEN {is_quoted_sql} THEN {unquoted_sql} WHEN {column} NOT IN ({null_markers}) THEN {column} END"


def decode(values: pa.Array, column: str) -> pa.Array:
    """Decode the values of ``column`` on an executor. This is the Arrow equivalent of :func:`decode_sql`."""
    is_null = pc.equal(values, "")
    is_quoted = pc.starts_with(values, '"')
    if column == "motif_alt_id":
        is_null = pc.or_(is_null, pc.equal(values, MISSING))
    if is_quoted.true_count:
        quoted = values.filter(is_quoted).dictionary_encode()
        unquoted = pa.array(
            map(_unquote_field, quoted.dictionary.to_pylist()), pa.string()
        )
        values = pc.replace_with_mask(values, is_quoted, unquoted.take(quoted.indices))
    return pc.if_else(is_null, None, values) if is_null.true_count else values


def escape_control_chars_sql(expr: str) -> str:
    """Return SQL that percent-encodes only tab, line feed, carriage return and NUL, for formats without quoting."""
    return _replace_all_sql(expr, _CONTROL_CHAR_ESCAPES)


def tsv_line_sql(
    schema: StructType, null_value: str = "", infinity: str | None = None
) -> str:
    """Return SQL that formats a row as a TSV line, using the given representations of null and infinity."""

    def field_sql(column: str) -> str:
        if schema[column].dataType == schemas.STRING:
            return encode_sql(column)
        return (
            f"replace(string({column}), 'Infinity', '{infinity}')"
            if infinity
            else f"string({column})"
        )

    return rf"concat_ws('\t', {', '.join(f'coalesce({field_sql(column)}, {null_value!r})' for column in schema.names)})"


def _unquote_field(field: str) -> str:
    return unquote(field[1:-1].replace('""', '"')) if field.endswith('"', 1) else field


def _replace_all_sql(expr: str, replacements: dict[str, str]) -> str:
    for old, new in replacements.items():
        expr = f"replace({expr}, '{old}', '{new}')"
    return expr
