"""A hit table in which the latest scan for each motif and chromosome supersedes all older scans."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from strandwise import schemas
from strandwise.operators.distribution import prepare_lookup, sort_with_salt
from strandwise.operators.hits import aggregate_by_hit
from strandwise.sources.workspace import write_table
from strandwise.stores.batches import BatchStore, Commit

_SCAN_KEY = ["motif_id", "motif_chrom"]
_CLAIMS_SCHEMA = schemas.struct(
    motif_id=schemas.STRING,
    motif_chrom=schemas.STRING,
    written_at=schemas.TIMESTAMP,
    scan_id=schemas.LONG,
)


class LatestHits:
    """Hits from the latest scans, chosen by ``written_at`` and then ``scan_id``, regardless of batch order.

    Each batch stores its hits in ``rows``, lists their scans in ``claims``, and records the ``run`` that wrote it.
    Loads can run concurrently with each other and with a compaction.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.batches = BatchStore(spark, root)

    def rows(self) -> DataFrame:
        """Return the deduplicated hits of the latest scans, with their ``scan_id``."""
        return self._current(self.batches.commits()).drop("written_at")

    def load(self, scans: DataFrame, run: str | None = None) -> None:
        """Ingest full or partial scans in any order, skipping superseded scans and rows that are already stored.

        Existing hits are read only when a scan that is already the latest is delivered again.
        """
        scans = scans.select(*schemas.STORED_HITS.names)
        existing = self.batches.read("claims", _CLAIMS_SCHEMA).drop("version")
        incoming = scans.select(*_CLAIMS_SCHEMA.names).distinct()
        latest_claims = prepare_lookup(
            _get_latest_claims(incoming.union(existing)).join(
                incoming, _CLAIMS_SCHEMA.names, "left_semi"
            )
        )
        new_hits = _filter_by_claims(scans, latest_claims).distinct()
        if not _filter_by_claims(existing, latest_claims).isEmpty():
            new_hits = new_hits.subtract(
                _filter_by_claims(self.stored_rows().drop("version"), latest_claims)
            )
        self._commit(latest_claims, new_hits, run)

    def append(self, scans: DataFrame, run: str | None = None) -> None:
        """Append rows without reading the table. Readers and :meth:`compact` drop duplicate and superseded rows."""
        scans = scans.select(*schemas.STORED_HITS.names)
        self._commit(scans.select(*_CLAIMS_SCHEMA.names).distinct(), scans, run)

    def compact(self, run: str | None = None) -> None:
        """Compact the active batches into one, sorted by position. Batches loaded concurrently remain active."""
        commits = self.batches.commits()

        def write_compacted(batch_dir: str) -> None:
            hits = write_table(
                sort_with_salt(self._current(commits), ["motif_chrom", "motif_start"]),
                f"{batch_dir}/rows",
            )
            hits.select(*_CLAIMS_SCHEMA.names).distinct().write.parquet(
                f"{batch_dir}/claims"
            )

        if commits and not _is_compacted(commits):
            self.batches.commit_in_any_order(
                write_compacted, {"run": run}, folds=commits[-1].version
            )

    def last_folded(self) -> list[Commit]:
        """Return the commits merged by the latest compaction, excluding those superseded by earlier compactions."""
        superseded = self.batches.superseded()
        prev_compacted_version = max((commit.folds for commit in superseded), default=0)
        return [
            commit for commit in superseded if commit.version > prev_compacted_version
        ]

    def stored_rows(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Return all rows in ``commits``, including superseded and duplicate rows, with their batch ``version``."""
        return self.batches.read("rows", schemas.STORED_HITS, commits)

    def mark_current(self, rows: DataFrame) -> DataFrame:
        """Add ``is_current``: whether a row's scan is the latest for its motif and chromosome in this table."""
        latest_claims = prepare_lookup(
            _get_latest_claims(self.batches.read("claims", _CLAIMS_SCHEMA)).withColumn(
                "is_current", lit(True)
            )
        )
        return rows.join(latest_claims, _CLAIMS_SCHEMA.names, "left").fillna(
            {"is_current": False}
        )

    def _commit(self, claims: DataFrame, rows: DataFrame, run: str | None) -> None:
        write_batch = partial(
            self.batches.write_tables, {"claims": claims, "rows": rows}
        )
        self.batches.commit_in_any_order(write_batch, {"run": run})

    def _current(self, commits: Sequence[Commit]) -> DataFrame:
        hits = self.stored_rows(commits).drop("version")
        if _is_compacted(commits):
            return hits
        latest_claims = prepare_lookup(
            _get_latest_claims(self.batches.read("claims", _CLAIMS_SCHEMA, commits))
        )
        return aggregate_by_hit(
            _filter_by_claims(hits, latest_claims), lambda df: df.distinct()
        )


def _is_compacted(commits: Sequence[Commit]) -> bool:
    return len(commits) == 1 and commits[0].folds > 0


def _get_latest_claims(claims: DataFrame) -> DataFrame:
    return (
        claims.groupBy(*_SCAN_KEY)
        .agg(expr("max(struct(written_at, scan_id)) AS scan"))
        .select(*_SCAN_KEY, "scan.*")
    )


def _filter_by_claims(rows: DataFrame, claims: DataFrame) -> DataFrame:
    return rows.join(claims, _CLAIMS_SCHEMA.names, "left_semi").select(*rows.columns)
