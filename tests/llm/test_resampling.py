import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from strandwise.llm import jobs, jobs_sql, resampling
from strandwise.llm.radix_sort import radix_rank
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    prose,
)
from tests.support import assert_matches_sql, collect_sorted_rows

RESULT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def reference_sample(rows, targets, max_ngram_size=1, num_buckets=10_000, percent=10):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        tokens = tokenize(text)
        ngrams = [
            tokens[i : i + size]
            for size in range(1, max_ngram_size + 1)
            for i in range(len(tokens) - size + 1)
        ]
        return [zlib.crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]

    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    n_source = source_counts.total() + num_buckets
    n_target = target_counts.total() + num_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_source / ((source_counts[b] + 1) * n_target)
            )
        )
        for b in source_counts
    }
    eligible, ineligible = [], []
    for doc_id, text in rows:
        id_hash = int(
            hashlib.sha256(
                f"2024:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(log_ratios[bucket] for bucket in hash_ngrams(text))
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        (eligible if len(tokenize(text)) >= 20 else ineligible).append(
            (doc_id, len(hash_ngrams(text)), weight, score)
        )
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    sample_size = percent * len(eligible) // 100
    ranked = [
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(eligible, 1)
    ]
    return collect_sorted_rows(ranked + [(*row, None) for row in ineligible])


def test_report_matches_reference_and_sql(spark, data_dir):
    docs, benchmark = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    result_df = jobs.importance_sample(spark, data_dir)
    assert result_df.dtypes == [(name, "bigint") for name in RESULT_COLUMNS]
    assert collect_sorted_rows(result_df) == reference_sample(
        list(zip(docs["doc_id"], docs["text"])), benchmark["text"]
    )
    assert_matches_sql(result_df, jobs_sql.IMPORTANCE_SAMPLE, data_dir)


def test_edge_cases_and_longer_ngrams_match_reference(spark):
    rows = EDGE_CASE_ROWS + [(100 + seed, prose(seed, 15 + seed)) for seed in range(40)]
    targets = [prose(9, 500), None]
    docs_df = make_documents_df(spark, rows).withColumns(
        {name: lit("replaced") for name in RESULT_COLUMNS[1:]}
    )
    log_ratios = resampling.fit_log_ratios(
        docs_df,
        make_documents_df(spark, list(enumerate(targets))),
        resampling.HashedNgramFeatures(3, 97),
    )
    result_df = resampling.draw(
        resampling.add_importance_weights(docs_df, log_ratios).drop("text"), percent=60
    )
    assert collect_sorted_rows(result_df.select(RESULT_COLUMNS)) == reference_sample(
        rows, targets, 3, 97, 60
    )
    assert_extra_columns_preserved(result_df)


def test_samples_documents_similar_to_target_with_string_ids(spark):
    rows = [
        (f"doc-{seed}", prose(seed, 30) + " made up topic" * 9 * (seed < 10))
        for seed in range(100)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id string, text string")
    target_df = make_documents_df(spark, [(1, rows[0][1] * 99)])
    sampled_df = resampling.draw(
        resampling.add_importance_weights(
            docs_df, resampling.fit_log_ratios(docs_df, target_df)
        )
    ).filter("rank IS NOT NULL")
    assert collect_sorted_rows(sampled_df.select("doc_id")) == [
        (f"doc-{seed}",) for seed in range(10)
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    log_ratios = resampling.fit_log_ratios(docs_df, docs_df)
    assert (
        not log_ratios.values.any()
        and collect_sorted_rows(
            resampling.draw(resampling.add_importance_weights(docs_df, log_ratios))
        )
        == []
    )


@pytest.mark.parametrize(
    ("values", "digit_bits"),
    [(range(-40, 40), 4), ([-(2**63), -1, 0, 7, 2**63 - 1], 17)],
)
def test_radix_rank_sorts_signed_keys_and_spreads_ties_across_partitions(
    spark, values, digit_bits
):
    rng = random.Random(digit_bits)
    keys = [(rng.randrange(-3, 4), rng.choice(values)) for _ in range(2000)] + [
        (0, 0)
    ] * 1000
    keys_df = spark.createDataFrame(keys, "position long, row long")
    ranked_df = radix_rank(
        keys_df, [col("position"), col("row")], digit_bits=digit_bits
    )
    actual = collect_sorted_rows(
        ranked_df.selectExpr("rank", "position", "row", "input_file_name()")
    )
    assert [row[:3] for row in actual] == [
        (rank, *key) for rank, key in enumerate(sorted(keys), 1)
    ]
    assert max(Counter(row[3] for row in actual).values()) <= len(keys) // 8 + 1
