"""A hit store that tracks which motifs have been scanned, so a scan can be resumed or extended."""

from collections.abc import Iterator
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from strandwise import schemas
from strandwise.operators.distribution import add_global_row_number
from strandwise.operators.genome import compute_base_frequencies
from strandwise.operators.scan import scan_genome
from strandwise.session import run_concurrently
from strandwise.settings import FORWARD, ScanSettings
from strandwise.sources.digests import table_digest
from strandwise.stores.batches import BatchStore, Commit

MOTIFS_PER_BATCH = 500

_MOTIF_DIGEST = "sha2(to_json(struct(motif_alt_id, nsites, probs)), 256)"


class ScanStore:
    """Stores the hits for one genome and scan configuration. Each batch commits its hits and motifs atomically.

    The store records digests of the genome's chunks and of each motif, and raises ``ValueError`` on a mismatch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        genome: DataFrame,
        settings: ScanSettings = FORWARD,
    ):
        self.batches = BatchStore(spark, root)
        self._genome = genome.select(*schemas.GENOME.names)
        self._settings = settings
        self._background, digest = run_concurrently(
            spark,
            lambda: compute_base_frequencies(genome),
            lambda: table_digest(self._genome),
        )
        self._identity = {**asdict(settings), "genome": digest}
        latest = self.batches.latest()
        if latest and latest.note != self._identity:
            raise ValueError(
                f"{root} was scanned with {latest.note}, not {self._identity}"
            )

    def hits(self) -> DataFrame:
        """Return all committed hits, with the ``version`` that added them."""
        return self.batches.read("hits", schemas.HITS)

    def covered_motifs(self) -> DataFrame:
        """Return all scanned motifs, including those without hits, with their ``digest`` at scan time."""
        return self.batches.read(
            "motifs", schemas.struct(motif_id=schemas.STRING, digest=schemas.STRING)
        )

    def scan(
        self, catalog: DataFrame, motifs_per_batch: int = MOTIFS_PER_BATCH
    ) -> list[Commit]:
        """Scan the motifs not yet in the store. Raise ``ValueError`` if a previously scanned motif has changed."""
        return list(self.scan_in_steps(catalog, motifs_per_batch))

    def add(self, catalog: DataFrame) -> list[Commit]:
        """Scan an additional motif database, skipping motif ids that are already in the store."""
        return self.scan(catalog.join(self.covered_motifs(), "motif_id", "left_anti"))

    def scan_in_steps(
        self, catalog: DataFrame, motifs_per_batch: int = MOTIFS_PER_BATCH
    ) -> Iterator[Commit]:
        """Like :meth:`scan`, but yield each commit so a caller with a deadline can stop between batches."""
        existing = self.covered_motifs()
        if (
            changed := catalog.join(existing, "motif_id")
            .filter(f"digest != {_MOTIF_DIGEST}")
            .first()
        ):
            raise ValueError(
                f"{self.batches.root} was scanned with another version of motif {changed.motif_id!r}"
            )
        pending = add_global_row_number(
            catalog.join(existing, "motif_id", "left_anti"), ["motif_id"], "place"
        )
        for offset in range(0, pending.count(), motifs_per_batch):
            motifs = pending.filter(
                f"place > {offset} AND place <= {offset + motifs_per_batch}"
            )
            hits = scan_genome(self._genome, motifs, self._settings, self._background)
            motif_digests = motifs.selectExpr("motif_id", f"{_MOTIF_DIGEST} AS digest")
            yield self.batches.commit(
                {"hits": hits, "motifs": motif_digests}, self._identity
            )

    def summary(self) -> DataFrame:
        """Return the hit count, distinct chromosome count, and max and mean ``motif_logpval`` per scanned motif."""
        return (
            self.hits()
            .unionByName(self.covered_motifs(), allowMissingColumns=True)
            .groupBy("motif_id")
            .agg(
                expr("count(motif_start) AS hit_count"),
                expr("count(DISTINCT motif_chrom) AS chrom_count"),
                expr("max(motif_logpval) AS best_logpval"),
                expr("avg(motif_logpval) AS mean_logpval"),
            )
        )
