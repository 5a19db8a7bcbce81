"""Tests comparing fitted models with brute-force references on single-block and multi-block inputs."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException

from strandwise import schemas
from strandwise.models import (
    blocks,
    classifier,
    clusters,
    cooccurrence,
    permutation,
    score_regression,
    stepwise,
)
from strandwise.plans import modelling
from strandwise.plans.archive import contingency_tables
from strandwise.plans.inputs import DataFolder
from strandwise.schemas import GROUP_NAMES
from tests import naive
from tests.support import assert_same_rows


@pytest.fixture
def archive(odd):
    return odd.archive


def make_region_hits(spark, regions):
    """Build a region hits DataFrame for one comparison from a ``(grp, score, motif ids)`` tuple per region."""
    rows = [
        (
            "c",
            grp,
            "chr1",
            10 * i,
            10 * i + 9,
            None,
            score,
            "+",
            "chr1",
            0,
            1,
            motif,
            4.0,
            "+",
            None,
            "A",
        )
        for i, (grp, score, motifs) in enumerate(regions)
        for motif in motifs or [None]
    ]
    return spark.createDataFrame(rows, schemas.REGION_HITS)


def expected_selected_motifs(archive):
    profiles = naive.build_motif_profiles(
        archive.collect(), lambda row: (row.motif_id, row.motif_alt_id)
    )
    for comparison in {key[0] for key in profiles}:
        groups = [
            [
                profile
                for key, profile in profiles.items()
                if key[:2] == (comparison, grp)
            ]
            for grp in GROUP_NAMES
        ]
        for step in itertools.count(1):
            tables = {}
            for motif in set().union(*groups[0]) & set().union(*groups[1]):
                a, c = (sum(motif in profile for profile in group) for group in groups)
                tables[motif] = a, len(groups[0]) - a, c, len(groups[1]) - c
            pvalues = [naive.fisher_exact_pvalue(*table) for table in tables.values()]
            candidates = [
                (p, motif[0], motif[1] is not None, motif, (a, b, c, d), q)
                for (motif, (a, b, c, d)), p, q in zip(
                    tables.items(), pvalues, naive.benjamini_hochberg(pvalues)
                )
                if q < 0.01 and a * d > b * c
            ]
            if not candidates:
                break
            *_, motif, table, q = min(candidates)
            yield comparison, step, *motif, *table, naive.neg_log10(q)
            groups = [
                [profile for profile in group if motif not in profile]
                for group in groups
            ]


def test_stepwise_selection_skips_duplicate_of_selected_motif(archive, either_size):
    selected = stepwise.select_motifs_stepwise(archive).collect()
    assert_same_rows(selected, expected_selected_motifs(archive))
    assert [row.motif_id for row in sorted(selected) if row.comparison == "big é"] == [
        "up",
        "up too",
    ]


def test_stepwise_selection_on_test_dataset(spark, data_dir):
    selected_df = modelling.stepwise_motif_selection(spark, data_dir)
    assert_same_rows(
        selected_df, expected_selected_motifs(DataFolder(spark, data_dir).archive)
    )


def assert_maximum_likelihood(fits, archive):
    rows = archive.collect()
    scores = defaultdict(dict)
    profiles = naive.build_motif_profiles(rows)
    for row in sorted(
        (row for row in rows if row.region_score is not None),
        key=lambda row: row.region_score,
    ):
        scores[row.comparison, row.grp][
            tuple(row[name] for name in schemas.REGION_KEY)
        ] = row.region_score
    fits = {fit[:3]: fit for fit in fits.collect()}
    for group, regions in scores.items():
        x, group_profiles = np.array(list(regions.values())), [
            profiles[group + region] for region in regions
        ]
        for motif in set().union(*group_profiles):
            y = np.array([motif in profile for profile in group_profiles])
            if y.all() or x[y].max() <= x[~y].min() or x[~y].max() <= x[y].min():
                continue
            fit = fits.pop((*group, motif))
            logits = fit.intercept + fit.slope * x
            features = np.stack([np.ones(len(x)), x - np.median(x)])
            probs = (1 + np.tanh(logits / 2)) / 2
            newton_step = np.linalg.solve(
                features * probs * (1 - probs) @ features.T, features @ (y - probs)
            )
            assert np.abs(newton_step).max() < 1e-8
            assert (fit.region_count, fit.regions_with_motif) == (len(x), y.sum())
            assert fit.log_likelihood == pytest.approx(
                (y * logits - np.logaddexp(0, logits)).sum(), rel=1e-8
            )
    assert not fits


def test_score_regression_maximizes_likelihood(archive, either_size):
    assert_maximum_likelihood(score_regression.regress_on_scores(archive), archive)


def test_score_regression_on_test_dataset(spark, data_dir):
    assert_maximum_likelihood(
        modelling.score_logistic_regression(spark, data_dir),
        DataFolder(spark, data_dir).archive,
    )


def test_score_regression_with_outliers_offsets_and_near_separation(spark):
    regions = [
        ("condition", 1e6 + n, ["steep"] * (n > 100 or n == 99) + ["split"] * (n > 50))
        for n in range(200)
    ]
    regions += [
        (
            "control",
            n / 7,
            ["a"] * (n % 3 == 0 or n > 30) + ["b"] * (n % 4 == 0 and n < 25),
        )
        for n in range(40)
    ]
    region_hits_df = make_region_hits(
        spark, [*regions, ("control", 1e12, ["a"]), ("control", None, ["unscored"])]
    )
    fits_df = score_regression.regress_on_scores(region_hits_df)
    assert sorted(fit.motif_id for fit in fits_df.collect()) == ["a", "b", "steep"]
    assert_maximum_likelihood(fits_df, region_hits_df)


def assert_valid_clusters(clusters_df, archive):
    condition_profiles = naive.build_motif_profiles(
        archive.filter("grp = 'condition'").collect()
    )
    profiles = {
        key[:1] + key[2:]: profile for key, profile in condition_profiles.items()
    }
    rows = sorted(clusters_df.collect())
    assert [(*row[:5], row.motif_count) for row in rows] == sorted(
        (*key, len(profile)) for key, profile in profiles.items()
    )

    def compute_inertia(vectors, labels):
        return sum(
            vectors[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    for _, comparison_rows in itertools.groupby(rows, key=lambda row: row.comparison):
        region_profiles, labels = zip(
            *[(profiles[row[:5]], row.cluster_no) for row in comparison_rows]
        )
        motifs, labels = sorted(set().union(*region_profiles)), np.array(labels)
        vectors = np.array(
            [[motif in profile for motif in motifs] for profile in region_profiles],
            float,
        )
        num_distinct = len(set(map(frozenset, region_profiles)))
        assert set(labels) == set(range(1, min(4, num_distinct) + 1))
        assert len(set(zip(map(frozenset, region_profiles), labels))) == num_distinct
        centroids = np.array(
            [vectors[labels == label].mean(axis=0) for label in sorted(set(labels))]
        )
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        assert (
            distances[np.arange(len(labels)), labels - 1]
            <= distances.min(axis=1) + 1e-9
        ).all()
        assert all(
            compute_inertia(vectors, labels) <= compute_inertia(vectors, column) + 1e-9
            for column in vectors.T
        )


def test_clusters_are_a_local_optimum(archive, either_size):
    assert_valid_clusters(clusters.cluster_regions(archive), archive)


def test_clusters_on_test_dataset(spark, data_dir):
    assert_valid_clusters(
        modelling.cluster_regions(spark, data_dir), DataFolder(spark, data_dir).archive
    )


def area_under_curve(scores):
    positive, negative = (
        np.array([s for key, s in scores.items() if key[1] == grp])
        for grp in GROUP_NAMES
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def test_classifier_matches_log_odds_baseline_on_held_out_regions(spark, data_dir):
    profiles = naive.build_motif_profiles(DataFolder(spark, data_dir).archive.collect())
    scored = modelling.condition_classifier(spark, data_dir).collect()
    predicted = {row[:6]: row.condition_probability for row in scored}
    assert all(0 <= probability <= 1 for probability in predicted.values())
    expected_keys, auc_deltas = set(), []
    for comparison in {key[0] for key in profiles}:
        held_out = [key for key in profiles if key[0] == comparison and key[3] % 5 == 0]
        conditions, controls = (
            [
                profile
                for key, profile in profiles.items()
                if key[:2] == (comparison, grp) and key[3] % 5
            ]
            for grp in GROUP_NAMES
        )
        if conditions and controls:
            expected_keys.update(held_out)
        if min(sum(key[1] == grp for key in held_out) for grp in GROUP_NAMES) >= 40:
            weights = {}
            for motif in set().union(*[profiles[key] for key in held_out]):
                a, c = (
                    sum(motif in profile for profile in group)
                    for group in (conditions, controls)
                )
                weights[motif] = math.log(
                    (a + 1)
                    * (len(controls) - c + 1)
                    / ((len(conditions) - a + 1) * (c + 1))
                )
            baseline = {
                key: math.fsum(weights[motif] for motif in profiles[key])
                for key in held_out
            }
            auc_deltas.append(
                area_under_curve({key: predicted[key] for key in held_out})
                - area_under_curve(baseline)
            )
    assert set(predicted) == expected_keys
    assert np.mean(auc_deltas) > -0.01


def test_classifier_does_not_double_count_duplicate_motifs(spark, either_size):
    regions = [("condition", None, ["m", "copy"] * (n % 4 > 0)) for n in range(2000)]
    regions += [("control", None, ["m", "copy"] * (n % 4 == 0)) for n in range(2000)]
    weights = classifier.train_classifier(make_region_hits(spark, regions))
    unseen = [
        ("control", None, ["m", "copy", "new"]),
        ("condition", None, []),
        ("condition", None, ["copy", "m", "m"]),
    ]
    scored = (
        classifier.score_regions(make_region_hits(spark, unseen), weights)
        .orderBy("region_start")
        .collect()
    )
    assert [row.condition_probability for row in scored] == pytest.approx(
        [0.75, 0.25, 0.75], abs=0.03
    )
    assert scored[0].condition_probability == scored[2].condition_probability


def test_classifier_raises_on_non_convergence(archive, monkeypatch):
    monkeypatch.setattr(classifier, "MAX_PASSES", 1)
    with pytest.raises(PythonException, match="did not converge"):
        classifier.train_classifier(archive).collect()


def test_clustering_and_cooccurrence_with_many_motifs_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_REGIONS", 300)
    monkeypatch.setattr(blocks, "FAN_IN", 4)
    # Each region has its class's ten motifs plus five random ones. Two of the four classes form the condition group.
    motifs_expr = "transform(sequence(0, 14), n -> if(n < 10, id % 4 * 10 + n, 40 + pmod(xxhash64(id, n), 1000)))"
    group_exprs = (
        "'c' AS comparison",
        "if(id % 4 < 2, 'condition', 'control') AS grp",
        "'chr1' AS chrom",
    )
    region_exprs = (
        "id AS region_start",
        "id + 1 AS region_end",
        "'+' AS region_strand",
        "0D AS region_score",
    )
    df = spark.range(4000).selectExpr(
        *group_exprs,
        *region_exprs,
        f"explode(CAST({motifs_expr} AS ARRAY<STRING>)) AS motif_id",
    )

    assignments = (
        clusters.cluster_regions(df, k=2)
        .selectExpr("region_start % 4", "cluster_no")
        .distinct()
        .collect()
    )
    assert sorted(cluster_no for _, cluster_no in assignments) == [1, 2]

    control_profiles = [
        sorted(motifs)
        for key, motifs in naive.build_motif_profiles(df.collect()).items()
        if key[1] == "control"
    ]
    expected = Counter(
        pair
        for motifs in control_profiles
        for pair in itertools.combinations(motifs, 2)
    )
    pairs_df = (
        cooccurrence.compute_motif_cooccurrence(df)
        .filter("grp = 'control'")
        .select("motif_a", "motif_b", "regions_both")
    )
    assert {(a, b): count for a, b, count in pairs_df.collect()} == expected


@pytest.mark.parametrize("block_regions", [1000, 3])
def test_permutation_pvalues_approximate_full_enumeration(
    spark, monkeypatch, block_regions
):
    monkeypatch.setattr(permutation, "SHUFFLE_BLOCK_REGIONS", block_regions)
    monkeypatch.setattr(permutation, "FAN_OUT", 3)
    regions_by_motif = {
        "a": {0, 1, 2, 3, 4, 6},
        "b": {0, 1, 2, 3, 7, 8},
        "c": {1, 5, 6, 7, 9, 10, 11},
        "all": set(range(13)),
    }
    all_motifs = regions_by_motif | {"in one group only": {0, 1}}
    regions = [
        (
            GROUP_NAMES[n >= 5],
            None,
            [motif for motif in all_motifs if n in all_motifs[motif]],
        )
        for n in range(13)
    ]

    def compute_chi2(motif_regions, condition_regions):
        a = len(motif_regions & condition_regions)
        c = len(motif_regions - condition_regions)
        divisor = 5 * 8 * len(motif_regions) * (13 - len(motif_regions))
        return 13 * (a * (8 - c) - (5 - a) * c) ** 2 / divisor if divisor else 0.0

    assignments = map(set, itertools.combinations(range(13), 5))
    max_chi2 = np.array(
        [
            max(compute_chi2(ids, assignment) for ids in regions_by_motif.values())
            for assignment in assignments
        ]
    )
    result = permutation.run_permutation_tests(
        make_region_hits(spark, regions), shuffles=5000
    ).collect()
    assert sorted(row.motif_id for row in result) == sorted(regions_by_motif)
    for row in result:
        observed = compute_chi2(regions_by_motif[row.motif_id], set(range(5)))
        exact_p = (max_chi2 >= observed).mean()
        assert row.chi2 == pytest.approx(observed)
        assert row.adjusted_p == pytest.approx(
            exact_p, abs=4 * math.sqrt(exact_p * (1 - exact_p) / 5000) + 1e-3
        )


def test_permutation_results_cover_tested_motifs_with_monotonic_pvalues(
    spark, data_dir
):
    result = modelling.permutation_adjusted_tests(spark, data_dir).collect()
    expected = [
        (
            *keys,
            (a + b + c + d)
            * (a * d - b * c) ** 2
            / max((a + b) * (c + d) * (a + c) * (b + d), 1),
        )
        for *keys, a, b, c, d in contingency_tables(spark, data_dir).collect()
    ]
    assert_same_rows([row[:4] for row in result], expected)
    for weaker, stronger in itertools.pairwise(
        sorted(result, key=lambda row: (row.comparison, row.chi2))
    ):
        assert (
            0
            < stronger.adjusted_p
            <= (weaker.adjusted_p if weaker.comparison == stronger.comparison else 1)
        )
