import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from strandwise import schemas
from strandwise.operators.sampling import sample_sites
from strandwise.plans import annotation, archive, hit_store, scanning
from strandwise.plans.annotation_sql import GC_STRATA
from strandwise.sources import bed
from strandwise.sources.lines import read_lines
from strandwise.sources.tables import load
from tests import naive
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def assert_count_near_expected(count, expected):
    assert abs(count - expected) <= 4 * math.sqrt(expected) + 3


def test_control_sites_are_uniform_over_known_bases(spark, data_dir, tmp_path):
    sequences = naive.assemble_chromosomes(load(spark, data_dir, "genome").collect())
    sites = collect_sorted_rows(
        scanning.sample_control_sites(spark, data_dir, str(tmp_path))
    )
    assert len({site[:2] for site in sites}) == len(sites) == 6000
    assert all(
        sequences[chrom][start] != "N" and end == start + 1
        for chrom, start, end, _ in sites
    )
    assert_count_near_expected(sum(strand == "+" for *_, strand in sites), 3000)
    known_positions = [
        (chrom, start)
        for chrom, seq in sequences.items()
        for start, base in enumerate(seq)
        if base != "N"
    ]
    for bucket_fn in (
        lambda chrom, start: (chrom, start // 10_000),
        lambda chrom, start: start % 8,
    ):
        eligible_counts = Counter(bucket_fn(*position) for position in known_positions)
        sampled_counts = Counter(bucket_fn(*site[:2]) for site in sites)
        for key, count in eligible_counts.items():
            assert_count_near_expected(
                sampled_counts[key], 6000 * count / eligible_counts.total()
            )
    written = bed.parse_regions(read_lines(spark, f"{tmp_path}/control_sites.bed"))
    assert_same_rows(written.select(*schemas.REGION_KEY), sites)


def test_control_sites_depend_on_seed_but_not_on_chunking(spark, awkward):
    sequences = naive.assemble_chromosomes(awkward["genome"])
    chunked = spark.createDataFrame(awkward["genome"], schemas.GENOME).repartition(5)
    unchunked = spark.createDataFrame(
        [(chrom, 0, seq) for chrom, seq in sequences.items()], schemas.GENOME
    )
    assert collect_sorted_rows(
        sample_sites(chunked, 50, seed=3)
    ) == collect_sorted_rows(sample_sites(unchunked, 50, seed=3))
    assert collect_sorted_rows(
        sample_sites(unchunked, 50, seed=3)
    ) != collect_sorted_rows(sample_sites(unchunked, 50, seed=-4))


def test_sample_larger_than_genome_returns_all_known_bases(spark):
    genome = spark.createDataFrame([("a", 5, "AcNRt"), ("b", 0, "NN")], schemas.GENOME)
    assert [site[:2] for site in collect_sorted_rows(sample_sites(genome, 10))] == [
        ("a", 5),
        ("a", 6),
        ("a", 9),
    ]
    assert sample_sites(genome, 0).count() == 0


def test_matched_controls_follow_condition_strata(spark, any_dir):
    pools = defaultdict(list)
    for comparison, grp, *region, stratum in run_sql(GC_STRATA, any_dir).fetchall():
        pools[comparison, stratum, grp].append((comparison, *region, stratum))
    sampled = collect_sorted_rows(annotation.sample_matched_controls(spark, any_dir))
    expected_sizes = Counter()
    expected_distribution = Counter()
    for (comparison, stratum, grp), pool in pools.items():
        if grp == "control":
            condition_regions = pools.get((comparison, stratum, "condition"), [])
            size = expected_sizes[comparison, stratum] = min(
                len(pool), len(condition_regions)
            )
            assert len(set(pool) & set(sampled)) == size
            for region in pool:
                expected_distribution.update(
                    {
                        region[:2]: size / len(pool),
                        (comparison, region[4]): size / len(pool),
                    }
                )
    assert Counter((region[0], region[-1]) for region in sampled) == expected_sizes
    actual_distribution = Counter(
        key for region in sampled for key in (region[:2], (region[0], region[4]))
    )
    for key, expected in expected_distribution.items():
        assert_count_near_expected(actual_distribution[key], expected)


def test_matched_controls_depend_on_seed_but_not_on_query_plan(
    spark, awkward_dir, request
):
    seed1_sample, seed2_sample = (
        collect_sorted_rows(
            annotation.sample_matched_controls(spark, awkward_dir, seed)
        )
        for seed in (1, 2)
    )
    request.getfixturevalue("as_if_large")
    assert (
        collect_sorted_rows(annotation.sample_matched_controls(spark, awkward_dir, 1))
        == seed1_sample
        != seed2_sample
    )


def test_approx_region_counts_are_within_tolerance(spark, any_dir):
    expected = run_sql(
        """SELECT comparison, grp, motif_id, count(*), count(DISTINCT (chrom, region_start, region_end, region_strand))
           FROM archived_region_hits WHERE motif_start >= 0 GROUP BY ALL""",
        any_dir,
    )
    actual, expected = collect_sorted_rows(
        archive.approx_region_counts(spark, any_dir)
    ), collect_sorted_rows(expected.fetchall())
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    estimated, exact = (
        np.array([row[4] for row in rows]) for rows in (actual, expected)
    )
    assert estimated.min() >= 1
    assert (abs(estimated - exact) <= np.maximum(0.05 * exact, 2)).mean() >= 0.99
    assert (abs(estimated - exact) <= np.maximum(0.15 * exact, 4)).all()


def test_approx_hit_quantiles_are_within_rank_tolerance(spark, any_dir):
    logpvals_by_motif = dict(
        run_sql(
            "SELECT motif_id, list(motif_logpval) FROM stored_hits GROUP BY ALL",
            any_dir,
        ).fetchall()
    )
    quantiles = collect_sorted_rows(hit_store.approx_hit_quantiles(spark, any_dir))
    expected = [
        (name, percentile, len(logpvals_by_motif[name]))
        for name in sorted(logpvals_by_motif)
        for percentile in (25, 50, 75, 90, 99)
    ]
    assert [row[:3] for row in quantiles] == expected
    for motif_id, percentile, _, value in quantiles:
        logpvals = np.array(logpvals_by_motif[motif_id])
        assert value in logpvals
        assert (
            (logpvals < value).mean() - 0.001
            <= percentile / 100
            <= (logpvals <= value).mean() + 0.001
        )
