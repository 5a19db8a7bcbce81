"""Tests for the corpus pipeline. The corpus, its nonsense insults and the benchmark are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from strandwise.llm import jobs
from strandwise.sources.workspace import scratch_table
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, prose
from tests.llm.test_bpe import make_reference_encoder
from tests.llm.test_classifiers import insulting
from tests.support import assert_same_rows, collect_sorted_rows, get_scratch_file_sizes

CLEAN_ROWS = [(doc_id, prose(doc_id, doc_id - 90)) for doc_id in range(100, 300)]
TOXIC_ROWS = [(doc_id, insulting(doc_id)) for doc_id in range(300, 400)]
PLANTED_ROWS = [
    (401, f"{prose(401)}\nA footer of two documents"),
    (402, f"A footer of two documents\n{prose(402)}"),
    (403, prose(403, 3000)),
    (404, f"{prose(403, 3000)} {prose(404, 1)}"),
    (405, f"{prose(405)} {prose(999, 12)} {prose(406)}"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    ids, texts = zip(*EDGE_CASE_ROWS, *CLEAN_ROWS, *TOXIC_ROWS, *PLANTED_ROWS)
    extra_columns = {
        name: [None, *[name] * (len(ids) - 1)]
        for name in ["lang", *CONFLICTING_COLUMNS, "n_lines"]
    }
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "n_chars": [len(text or "") for text in texts],
            **extra_columns,
        },
        "labels": {
            "doc_id": range(100, 380),
            "toxic": [int(doc_id >= 300) for doc_id in range(100, 380)],
        },
        "benchmark": {"item_id": [1], "text": [prose(999, 30)]},
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def test_each_stage_removes_expected_content(spark, folder, tmp_path):
    result_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    input_df = jobs.load(spark, folder, "documents")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)
    non_toxic, line_deduped, near_deduped, decontaminated = (
        collect_sorted_rows(df.select("doc_id", "text")) for df in stage_dfs
    )

    assert_same_rows(non_toxic, [*EDGE_CASE_ROWS, *CLEAN_ROWS, *PLANTED_ROWS])
    assert len(line_deduped) == len(non_toxic) and set(line_deduped) - set(
        non_toxic
    ) == {(402, prose(402)), (None, "")}
    assert stage_dfs[1].filter("n_chars != length(text)").isEmpty()
    blank_duplicates = {row for row in line_deduped if not (row[1] or "").strip()} - {
        (1, None)
    }
    assert_same_rows(
        near_deduped, set(line_deduped) - blank_duplicates - {PLANTED_ROWS[3]}
    )
    assert_same_rows(decontaminated, set(near_deduped) - {PLANTED_ROWS[4]})

    encode = make_reference_encoder(jobs.load_vocabulary())
    assert_same_rows(
        result_df,
        [
            (doc_id, encode(text), len(encode(text)), True)
            for doc_id, text in decontaminated
        ],
    )


def test_each_stage_handles_empty_input(spark, folder):
    empty_df = jobs.load(spark, folder, "documents").limit(0)
    assert [
        stage(spark, empty_df, folder).collect() for _, stage in corpus_pipeline.STAGES
    ] == [[]] * 5


def test_supports_string_doc_ids(spark, folder):
    rows = [
        ("doc-b", f"{prose(1)}\nA shared footer"),
        ("doc-a", "A shared footer"),
        (None, prose(1)),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id string, text string")
    line_deduped_df = corpus_pipeline.remove_repeated_lines(spark, docs_df, folder)
    assert_same_rows(line_deduped_df, [rows[1], ("doc-b", prose(1)), (None, "")])
    duplicates_df = docs_df.selectExpr("doc_id", "'the same text' AS text")
    assert_same_rows(
        corpus_pipeline.remove_near_duplicates(spark, duplicates_df, folder),
        [("doc-a", "the same text")],
    )


def test_failed_run_resumes_and_cleans_up_scratch_files(
    spark, folder, data_dir, tmp_path, monkeypatch
):
    input_counts = []
    initial_scratch_files = get_scratch_file_sizes(spark)

    def run_flaky_stage(spark, docs_df, sf_dir):
        input_counts.append(docs_df.count())
        filtered_df = scratch_table(
            docs_df.filter(f"doc_id >= {400 + len(input_counts)} AND doc_id < 500")
        )
        return (
            filtered_df.filter("raise_error('stopped on purpose') IS NULL")
            if len(input_counts) == 2
            else filtered_df
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", run_flaky_stage), ("second", run_flaky_stage)],
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    assert corpus_pipeline.run(
        spark, folder, str(tmp_path)
    ).count() == 3 and input_counts[1:] == [5, 5]
    assert get_scratch_file_sizes(spark).keys() <= initial_scratch_files.keys()
    with pytest.raises(ValueError, match="was begun from"):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
