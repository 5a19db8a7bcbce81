import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lower

from strandwise.llm import jobs, jobs_sql
from strandwise.llm.exact_dedup import exact_duplicate_groups, sha256
from tests.llm.corpus import EDGE_CASE_ROWS, assert_no_python_udfs, make_documents_df
from tests.support import assert_matches_sql, assert_same_rows

# Skewed data: a third of the rows share one text. Many distinct texts share a length, so length-based digests collide.
ROWS = [
    *EDGE_CASE_ROWS,
    *[
        (doc_id, "hot" if doc_id % 3 == 0 else f"{doc_id // 2}")
        for doc_id in range(200, 800)
    ],
]


def reference_groups(rows, normalize=lambda text: text, select_keep_id=max):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if normalize(other_text or "") == normalize(text or "")
        ]
        keep_id = select_keep_id(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id


def test_report_matches_reference_sql(spark, data_dir):
    report_df = jobs.exact_duplicates(spark, data_dir)
    assert_no_python_udfs(report_df)
    assert_matches_sql(report_df, jobs_sql.EXACT_DUPLICATES, data_dir)


@pytest.mark.parametrize(
    "digest", [sha256, lambda text: length(text) % 50], ids=["strong", "colliding"]
)
def test_groups_only_identical_content_despite_hash_collisions(spark, digest):
    assert_same_rows(
        exact_duplicate_groups(make_documents_df(spark, ROWS), digest=digest).drop(
            "digest"
        ),
        reference_groups(ROWS),
    )


def test_normalizes_text_and_keeps_lowest_id(spark):
    rows = [(3, "Text"), (1, "tEXT"), (2, "text "), (None, "text")]
    groups_df = exact_duplicate_groups(make_documents_df(spark, rows), lower, F.min)
    assert_same_rows(groups_df.drop("digest"), reference_groups(rows, str.lower, min))


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicate_groups(make_documents_df(spark, [])).count() == 0
