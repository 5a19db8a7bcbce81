"""Partition tables into zones (buckets of fixed-width genomic bins), so a small batch reads only nearby data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from strandwise.sources.files import FileSystem
from strandwise.sources.workspace import output_folder
from strandwise.stores.batches import BatchStore

ZONE_SPAN = 1 << 22
# Bins beyond this number wrap around and share zones, which caps the partition count for any genome assembly.
NUM_ZONES = 1 << 12
# Each chromosome's first bin hashes to one of this many zones, so thousands of short contigs do not get a
# partition each. The value is odd (coprime with NUM_ZONES), so a long chromosome can reach every zone.
FIRST_ZONES = 31


def zone_sql(chrom: str, position: str) -> str:
    """Return a SQL expression for a position's zone. Consecutive bins are ``FIRST_ZONES`` zones apart."""
    return f"int(pmod(pmod(hash({chrom}), {FIRST_ZONES}) + ({position}) div {ZONE_SPAN} * {FIRST_ZONES}, {NUM_ZONES}))"


def check_layout(store: BatchStore) -> None:
    """Write a zone layout marker for a new store, or validate the marker of an existing one.

    Raise ``ValueError`` on a mismatch, because reads would look for rows in the wrong partitions.
    """
    fs = FileSystem(store.spark, store.root)
    marker = f"{store.root}/_zones-{ZONE_SPAN}-{FIRST_ZONES}-{NUM_ZONES}"
    if not fs.exists(marker):
        if store.latest():
            raise ValueError(
                f"{store.root} has another layout of zones: replay its stream into a new store"
            )
        fs.write_text(marker, "")


def with_zones(regions: DataFrame) -> DataFrame:
    """Explode each region into one row per ``zone`` that it overlaps."""
    max_offset_sql = f"least((region_end - 1) div {ZONE_SPAN} - region_start div {ZONE_SPAN}, {NUM_ZONES - 1})"
    exploded = regions.selectExpr(
        "*", f"explode(sequence(0, int({max_offset_sql}))) AS zone"
    )
    return exploded.withColumn(
        "zone",
        expr(
            f"({zone_sql('chrom', 'region_start')} + zone * {FIRST_ZONES}) % {NUM_ZONES}"
        ),
    )


def zone_filter(rows: DataFrame) -> Column:
    """Return a predicate matching the zones in ``rows``, for partition pruning."""
    return col("zone").isin(_collect_zones(rows))


def zone_glob(rows: DataFrame) -> str:
    """Return the glob equivalent of :func:`zone_filter`, to avoid relisting a store that changes with every batch."""
    return f"zone={{{','.join(map(str, _collect_zones(rows)))}}}"


def _collect_zones(rows: DataFrame) -> list[int]:
    return [row.zone for row in rows.select("zone").distinct().collect()]


def write_partitioned_by_zone(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet partitioned by ``zone``, and return the written table."""
    rows.hint("rebalance", "zone").write.partitionBy("zone").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_by_zone(rows: DataFrame) -> DataFrame:
    """Write a static table to the shared directory, partitioned by ``zone``, for reuse across micro-batches."""
    return write_partitioned_by_zone(
        rows, output_folder(rows.sparkSession, None, "zones")
    )
