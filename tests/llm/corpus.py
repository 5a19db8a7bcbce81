"""Small synthetic corpora for testing the text operators."""

import random

import pyarrow as pa

from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
# Names that collide with the operators' internal columns and lambda variables.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "digest",
    "salt",
    "count",
    "keep",
    "found",
    "original",
    "it",
    "words",
    "odd.name",
]

_rng = random.Random(7)
WORDS = [
    "".join(_rng.choices("aeioulnrstéß", k=_rng.randint(2, 8))) for _ in range(400)
]


def prose(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


# Nulls, empty and whitespace-only texts, duplicate rows and ids, extreme ids, special characters and a very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "Two WORDS"),
    (6, prose(1)),
    (6, prose(1)),
    (6, prose(2)),
    (7, prose(1).upper()),
    (None, prose(2)),
    (None, prose(3)),
    (None, None),
    (-(2**63), "﻿😀 ÉCOLE İstanbul\x00\x1c\x85   中文字 it's  42\r\n\n"),
    (2**63 - 2, prose(4, 30_000)),
]


def make_documents_df(spark, rows, clashing: bool = True):
    """Build a multi-partition DataFrame of ``doc_id`` and ``text``, adding ``CONFLICTING_COLUMNS`` by default."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def assert_extra_columns_preserved(df) -> None:
    assert set(
        collect_sorted_rows(df.select(*[f"`{name}`" for name in CONFLICTING_COLUMNS]))
    ) == {tuple(CONFLICTING_COLUMNS)}


def assert_no_python_udfs(df) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Pandas", "InArrow"))
