"""Stored region files that support upserts and deletes by region id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from strandwise import schemas
from strandwise.operators.distribution import prepare_lookup
from strandwise.stores.claimed import GroupOverwriteTable

_KEY = ["file_path", "region_id"]


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each region, breaking ties by highest ``update_id``. Tombstones are kept."""
    columns = schemas.REGION_UPDATES.names
    non_key_sql = ", ".join(name for name in columns if name not in _KEY)
    latest_updates = updates.groupBy("region_id", "file_path").agg(
        expr(f"max_by(struct({non_key_sql}), struct(updated_at, update_id)) AS winner")
    )
    return latest_updates.selectExpr(
        *[name if name in _KEY else f"winner.{name}" for name in columns]
    )


def get_active_regions(df: DataFrame) -> DataFrame:
    """Return the regions that are not deleted, each with its latest ``update_id``, if any."""
    return df.filter("removed IS NOT TRUE").selectExpr(
        *schemas.REGIONS.names, "update_id"
    )


def apply_updates(regions: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply upserts and deletes to ``regions``. The latest update replaces all rows with the same file and id."""
    return get_active_regions(
        _merge_updates(_with_null_update_columns(regions), updates)
    )


def _with_null_update_columns(regions: DataFrame) -> DataFrame:
    null_columns = [
        "bigint(NULL) AS update_id",
        "timestamp(NULL) AS updated_at",
        "boolean(NULL) AS removed",
    ]
    return regions.selectExpr(*null_columns, *schemas.REGIONS.names)


def _merge_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
    unchanged = existing.filter("update_id IS NULL").join(
        prepare_lookup(updates.selectExpr(*_KEY).distinct()), _KEY, "left_anti"
    )
    return get_latest_updates(
        existing.filter("update_id IS NOT NULL").unionByName(updates)
    ).unionByName(unchanged)


class RegionTable(GroupOverwriteTable):
    """Stores each region with its latest update, including tombstones, so late-arriving older updates are ignored."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, schemas.REGION_UPDATES, ["file_path"])

    def load(self, regions: DataFrame) -> None:
        """Store region files, overwriting any with the same path and discarding their updates."""
        self._replace(
            regions.select("file_path").distinct(), _with_null_update_columns(regions)
        )

    def merge(self, updates: DataFrame) -> None:
        """Merge updates into the table, rewriting only the affected region files."""
        file_paths = prepare_lookup(updates.select("file_path").distinct())
        self._replace(
            file_paths,
            _merge_updates(
                super().rows().join(file_paths, "file_path", "left_semi"), updates
            ),
        )

    def rows(self) -> DataFrame:
        """Return the active regions, each with its latest ``update_id``, if any."""
        return get_active_regions(super().rows())
