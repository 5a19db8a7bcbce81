"""Tests for mapping enriched motifs to the sites that contain them."""

from strandwise.plans import comparison, comparison_sql
from tests.support import assert_matches_sql, get_physical_plan


def test_site_hit_pairs_are_shuffled_once(spark, data_dir):
    targets = comparison.enriched_motif_targets(spark, data_dir)
    assert get_physical_plan(targets).partition("Join")[0].count("Exchange") == 1
    assert_matches_sql(targets, comparison_sql.ENRICHED_MOTIF_TARGETS, data_dir)
