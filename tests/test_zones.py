"""Tests for the zone partition layout of streaming tables."""

import pytest

from strandwise.stores import zones
from strandwise.stores.batches import BatchStore


def test_many_short_contigs_are_bucketed_into_few_zones(spark):
    contigs = spark.range(20_000).selectExpr(
        "'ctg' || id AS chrom", "5L AS region_start", "900L AS region_end"
    )
    assert 16 < zones.with_zones(contigs).select("zone").distinct().count() <= 32


def test_long_region_is_assigned_to_every_zone_it_spans(spark):
    region = spark.sql(
        f"SELECT 'chr1' AS chrom, 5L AS region_start, {300 * zones.ZONE_SPAN}L AS region_end"
    )
    expected_zones = (
        spark.range(300)
        .selectExpr(zones.zone_sql("'chr1'", f"id * {zones.ZONE_SPAN}"))
        .collect()
    )
    assert (
        zones.with_zones(region).select("zone").collect() == expected_zones
        and len(set(expected_zones)) == 300
    )


def test_rejects_store_with_mismatched_layout(spark, tmp_path, monkeypatch):
    zones.check_layout(store := BatchStore(spark, str(tmp_path)))
    store.commit({"numbers": spark.range(1)})
    zones.check_layout(store)
    monkeypatch.setattr(zones, "FIRST_ZONES", 7)
    with pytest.raises(ValueError, match="another layout"):
        zones.check_layout(store)
