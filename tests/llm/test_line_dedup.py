import math
import random
import zlib

from strandwise.llm import jobs, jobs_sql
from strandwise.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    prose,
)
from tests.support import assert_matches_sql, assert_same_rows, configured

SMALL_PARTITIONS_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def reference_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    ranked_docs = [
        (math.inf if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    min_rank_by_line = {
        normalize(line): rank
        for rank, lines in sorted(ranked_docs, reverse=True)
        for line in lines
    }
    for (doc_id, text), (rank, lines) in zip(rows, ranked_docs):
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or min_rank_by_line[normalize(line)] == rank
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_report_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.repeated_lines(spark, data_dir), jobs_sql.REPEATED_LINES, data_dir
    )


def test_deduplicates_skewed_lines_and_edge_case_rows(spark, either_size):
    rng = random.Random(0)
    lines = ["A shared footer"] * 9 + [
        "\t a SHARED footer\r",
        "é" * 9,
        "é" * 10,
        "É" * 10,
        "",
        "too short",
    ]
    rows = [
        (doc_id, "\n".join(rng.choices([*lines, prose(1), prose(doc_id)], k=12)))
        for doc_id in range(10, 90)
    ]
    rows += [*EDGE_CASE_ROWS, (9, "A shared footer\n" * 400), (99, "A shared footer")]
    with configured(spark, SMALL_PARTITIONS_CONFIG):
        deduplicated_df = drop_repeated_lines(make_documents_df(spark, rows))
        assert_same_rows(
            deduplicated_df.select("doc_id", "text", "n_lines", "n_dropped"),
            reference_dedup(rows),
        )
    assert_extra_columns_preserved(deduplicated_df)


def test_builds_compact_bitmaps_only_for_documents_with_dropped_lines(spark):
    rows = [
        (1, "a repeated line"),
        (2, "short\n" * 80_001 + "a repeated line\nthe end"),
    ]
    [bitmap] = build_keep_bitmaps(make_documents_df(spark, rows)).collect()
    assert (bitmap.key.id, bitmap.n_dropped) == (2, 1) and len(bitmap.keep) < 50
    assert zlib.decompress(bitmap.keep) == b"\xff" * 10_000 + bytes([0b10111111])


def test_build_keep_bitmaps_scans_input_once(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS, clashing=False)
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert build_keep_bitmaps(docs_df.mapInArrow(count_reads, docs_df.schema)).collect()
    assert rows_read.value == len(EDGE_CASE_ROWS)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).collect() == []
