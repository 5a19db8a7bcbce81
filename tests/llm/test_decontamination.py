import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from strandwise.llm import decontamination, jobs, jobs_sql
from strandwise.llm.automaton import Automaton
from strandwise.llm.decontamination import (
    MAX_AUTOMATON_NODES,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    prose,
)
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan

# Synthetic benchmark questions and answers.
BENCHMARK_ITEMS = [
    (10, "Which river flows past the old mill?", "The Élan"),
    (10, "Which river flows past the old mill?", "The Élan"),
    (9, "past the old mill stands a tower", None),
    (None, "a nameless item", "?!"),
    (3, None, ""),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    schema = pa.schema(
        {"item_id": pa.int64(), "question": pa.string(), "answer": pa.string()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, item)) for item in items], schema)
    )


@pytest.fixture
def automata(monkeypatch):
    """Capture the automata built during a test, one per pass over the documents."""
    captured = []
    original_build_matcher = decontamination._build_matcher

    def spy_build_matcher(*args):
        matcher = original_build_matcher(*args)
        captured.append(Automaton(*matcher.automaton))
        return matcher

    monkeypatch.setattr(decontamination, "_build_matcher", spy_build_matcher)
    return captured


def test_report_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.benchmark_overlap(spark, data_dir), jobs_sql.BENCHMARK_OVERLAP, data_dir
    )


@pytest.mark.parametrize("automaton_nodes, passes", [(MAX_AUTOMATON_NODES, 1), (16, 3)])
def test_span_offsets_index_original_text(spark, automata, automaton_nodes, passes):
    overlapping = "RIVER, flows\n past the_old mill: stands"
    cases = {
        f"😀 é {overlapping} still": (7, ["10", "9"], [overlapping]),
        "the Élan and THE Élan, but not the élan or the Élans": (
            4,
            ["10"],
            ["the Élan", "THE Élan"],
        ),
        "which river flows": (0, [], []),
        "sandwhich river flows past": (0, [], []),
        f"{prose(0, 50_000)} A nameless item": (3, [], ["A nameless item"]),
    }
    docs_df = make_documents_df(
        spark, [(1, text) for text in [*cases, *cases]]
    ).withColumn("n_hit", lit("replaced"))
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark), ["question", "answer"], 4, automaton_nodes
    )
    rows = result_df.collect()
    assert len(rows) == 2 * len(cases) and len(automata) == passes
    for row in rows:
        assert (
            row.n_hit,
            row.item_ids,
            [row.text[span.start : span.end] for span in row.spans],
        ) == cases[row.text]
    assert_extra_columns_preserved(result_df)


def test_many_long_words_yield_compact_automaton_without_false_positives(
    spark, automata
):
    rng = random.Random(0)
    words = [f"{'語' * 20}{i}" for i in range(6000)]
    pairs = dict(enumerate(zip(words[:5000:2], words[1:5000:2])))
    token_lists = [
        rng.choices(words, k=2000) + list(pairs[i]) + words[5000:]
        for i in range(0, 2500, 250)
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in enumerate(token_lists)]
    )
    benchmark_df = make_benchmark_df(
        spark, [(item_id, " ".join(pair), None) for item_id, pair in pairs.items()]
    )

    item_ids_by_doc = dict(
        find_contamination(docs_df, benchmark_df, ["question"])
        .select("doc_id", "item_ids")
        .collect()
    )
    for doc_id, tokens in enumerate(token_lists):
        bigrams = set(zip(tokens, tokens[1:]))
        assert item_ids_by_doc[doc_id] == sorted(
            str(item_id) for item_id, pair in pairs.items() if pair in bigrams
        )
    assert len(automata[0].edges) <= 4 * len(pairs)


def test_report_matches_brute_force_10_gram_search(spark, tmp_path):
    rng = random.Random(1)

    def generate_text(n_words):
        return "".join(
            rng.choice("abAB") + rng.choice([" ", ", ", "\n"]) for _ in range(n_words)
        )

    def tokenize(content):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (content or "").encode().lower()
        )

    items = dict(
        enumerate(
            [
                *map(generate_text, [0, 7, 8, 9, 10, 11, 14, 25, 12, 12]),
                "two words",
                "ONE",
                prose(2),
            ]
        )
    )
    rows = EDGE_CASE_ROWS + [(size, generate_text(size)) for size in range(400)]
    expected = []
    tokens_by_item = {
        str(item_id): tokenize(content) for item_id, content in items.items()
    }
    ngrams = [
        (item_id, tokens[start : start + 10])
        for item_id, tokens in tokens_by_item.items()
        if tokens
        for start in range(max(len(tokens) - 9, 1))
    ]
    for doc_id, content in rows:
        doc_tokens = tokenize(content)
        matches = [
            (item_id, start, len(ngram))
            for item_id, ngram in ngrams
            for start in range(len(doc_tokens))
            if doc_tokens[start : start + len(ngram)] == ngram
        ]
        hit_positions = {
            start + offset for _, start, size in matches for offset in range(size)
        }
        item_ids = sorted({item_id for item_id, *_ in matches})
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(doc_tokens),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = make_documents_df(spark, items.items()).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert_same_rows(jobs.benchmark_overlap(spark, str(tmp_path)), expected)


def test_million_ngrams_use_single_automaton_and_scan(spark, automata):
    benchmark_df = make_benchmark_df(
        spark, [(item_id, prose(item_id, 81), None) for item_id in range(14_000)]
    )
    docs_df = make_documents_df(
        spark, [(1, prose(13_999, 30)), (2, prose(14_000, 500))]
    )
    result_df = find_contamination(docs_df, benchmark_df, ["question"]).select(
        "doc_id", "n_hit", "item_ids"
    )
    assert len(automata) == get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Join" not in get_physical_plan(result_df)
    assert sum(values.nbytes for values in automata[0][:3]) < 140 << 20
    assert_same_rows(result_df, [(1, 30, ["13999"]), (2, 0, [])])


def test_drops_only_contaminated_rows(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (6, "see the Élan"), (None, "The Élan")]
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark), fields=["answer"])
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), EDGE_CASE_ROWS)


def test_handles_empty_inputs(spark):
    clean_df = drop_contaminated(
        make_documents_df(spark, EDGE_CASE_ROWS),
        make_benchmark_df(spark, []),
        fields=["answer"],
    )
    assert clean_df.count() == len(EDGE_CASE_ROWS)
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark), ["answer"]
        ).collect()
        == []
    )
