"""End-to-end study pipeline, from FASTA, MEME and BED inputs to all output files.

The pipeline runs in stages, each with its own store under the output directory. Each stage records a
fingerprint of its inputs and settings, so a rerun recomputes only the stages, region files and
comparisons that are incomplete or stale. ``manifest.tsv`` lists the current location of each output.
"""

import hashlib
import json
from collections import defaultdict
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from functools import cached_property, partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2
from pyspark.sql.types import StructType

from strandwise import schemas
from strandwise.operators.counting import count_regions
from strandwise.operators.distribution import broadcast_if_small
from strandwise.operators.enrichment import build_volcano_calls
from strandwise.operators.genome import compute_base_frequencies, chrom_sizes
from strandwise.operators.regions import Design, merge_regions
from strandwise.operators.scan import scan_genome
from strandwise.plans import ingest
from strandwise.plans.annotation import join_and_export_region_hits
from strandwise.plans.comparison import compute_enrichment_from_counts
from strandwise.plans.scanning import export_hits
from strandwise.plans.study_inputs import Group, StudyInputs, StudyTables
from strandwise.session import execute, run_concurrently
from strandwise.settings import (
    FALSE_DISCOVERY_RATE,
    FORWARD,
    ScanSettings,
    check_probability,
)
from strandwise.sources import bed, meme, tsv
from strandwise.sources.digests import value_digest
from strandwise.sources.files import FileSystem
from strandwise.sources.region_hits import GroupFileWriter
from strandwise.sources.tables import create_small_table
from strandwise.sources.workspace import materialize, output_folder, scratch_scope
from strandwise.stores.batches import BatchStore
from strandwise.stores.hit_index import hit_file_source
from strandwise.stores.parts import PartitionedStore

_CALLS_CSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "escape": '"',
    "escapeQuotes": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CHROM_SIZES_SCHEMA = schemas.struct(chrom=schemas.STRING, chrom_size=schemas.LONG)


class Export(NamedTuple):
    """A text output, with its stable ``output_path`` and the ``folder`` that currently holds its part files."""

    output_path: str
    comparison: str | None
    grp: str | None
    folder: str


@dataclass
class StudyOutputs:
    """Results of a study run.

    ``folders`` maps each stage to its latest output directory, and ``redone`` holds the recomputed stages.
    ``index`` maps each comparison to the ``folder`` containing its current files.
    """

    folders: dict[str, str] = field(default_factory=dict)
    redone: set[str] = field(default_factory=set)
    exports: list[Export] = field(default_factory=list)
    hits: DataFrame | None = None
    enrichment: DataFrame | None = None
    calls: DataFrame | None = None
    index: DataFrame | None = None


def run_study(
    inputs: StudyInputs,
    output: str,
    settings: ScanSettings = FORWARD,
    fdr: float = FALSE_DISCOVERY_RATE,
) -> StudyOutputs:
    """Incrementally update the study at ``output`` for these inputs and settings, then clean up scratch tables."""
    with scratch_scope(inputs.spark):
        return _StudyRun(inputs, output, settings, check_probability("fdr", fdr)).run()


def run_study_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ScanSettings = FORWARD,
    fdr: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Run a study from the raw text tables in ``data_dir``, and return each comparison's ranked enrichment."""
    return run_study(
        StudyTables(spark, data_dir),
        output_folder(spark, output, "study"),
        settings,
        fdr,
    ).enrichment


def scan_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ScanSettings = FORWARD,
) -> DataFrame:
    """Run a study from FASTA and MEME text without comparisons, and return the genome-wide hits."""
    inputs = StudyTables(spark, data_dir, with_comparisons=False)
    return run_study(inputs, output_folder(spark, output, "study"), settings).hits


class _StudyRun:
    """A single pipeline run that checks each stage's fingerprint and recomputes stale stages."""

    def __init__(
        self, inputs: StudyInputs, root: str, settings: ScanSettings, fdr: float
    ):
        self.inputs = inputs
        self.root = root
        self.settings = settings
        self.fdr = fdr
        self.spark = inputs.spark
        self.files = FileSystem(inputs.spark, root)
        self.outputs = StudyOutputs()
        self.fingerprints: dict[str, Any] = {}

    def run(self) -> StudyOutputs:
        if self.inputs.comparisons is None:
            self._import_scan_inputs()
        else:
            groups = _validate_groups(self.inputs.comparisons)
            _, regions = run_concurrently(
                self.spark, self._import_scan_inputs, self._import_regions
            )
            self._report(groups, self._compare(groups, regions))
        hits_export = Export("motifs/allmotifs.bed", None, None, self._hit_file)
        database_export = Export(
            "motifs/allmotifs.meme",
            None,
            None,
            f"{self.outputs.folders['database']}/motifs.meme",
        )
        self.outputs.exports[:0] = database_export, hits_export
        manifest = tsv.format_lines(Export._fields, self.outputs.exports)
        self.files.publish_text(
            f"{self.root}/manifest.tsv", manifest, f"{self.root}/earlier"
        )
        return self.outputs

    def _is_current(self, stage: str, fingerprint: Any) -> bool:
        store = BatchStore(self.spark, f"{self.root}/{stage}")
        commit, self.fingerprints[stage] = store.latest(), fingerprint
        if commit and commit.note == fingerprint and store.is_intact(commit):
            self.outputs.folders[stage] = store.folder(commit)
        return stage in self.outputs.folders

    def _redo(self, stage: str, write_fn: Callable[[str], Any]) -> None:
        store = BatchStore(self.spark, f"{self.root}/{stage}")
        self.outputs.folders[stage] = store.folder(
            store.commit_folder(write_fn, self.fingerprints[stage], snapshot=True)
        )
        self.outputs.redone.add(stage)

    def _table(self, stage: str, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.outputs.folders[stage]}/{name}"
        )

    def _import(
        self, stage: str, source_table: str, write_fn: Callable[[str], Any]
    ) -> None:
        if not self._is_current(stage, self.inputs.fingerprint(source_table)):
            self._redo(stage, write_fn)

    def _import_motifs(self, output_dir: str) -> None:
        ingest.import_motifs(self.inputs.meme_files(), output_dir)

    def _import_genome(self, output_dir: str) -> None:
        """Write genome chunks, precomputing chromosome sizes and base frequencies to save later stages a read."""
        genome = ingest.import_genome(self.inputs.fasta(), output_dir)
        run_concurrently(
            self.spark,
            lambda: chrom_sizes(genome)
            .select(*_CHROM_SIZES_SCHEMA.names)
            .write.parquet(f"{output_dir}/sizes"),
            lambda: self.files.write_text(
                f"{output_dir}/background.json",
                json.dumps(compute_base_frequencies(genome)),
            ),
        )

    def _import_regions(self) -> DataFrame:
        """Parse new or modified BED files, and return the regions from all files."""
        self.fingerprints["regions"] = fingerprints = self.inputs.bed_fingerprints()
        # Partition by the path's hash, since the path itself may be too long for a directory name.
        paths_by_hash = {
            hashlib.sha256(path.encode()).hexdigest(): path for path in fingerprints
        }

        def ingest_bed_files(stale_hashes: list[str], output_dir: str) -> None:
            lines = self.inputs.bed_lines(
                [paths_by_hash[path_hash] for path_hash in stale_hashes]
            )

            def write_partitioned(table_name: str, df: DataFrame) -> None:
                df = df.withColumn("source", sha2("file_path", 256))
                df.write.partitionBy("source").parquet(f"{output_dir}/{table_name}")

            tables = {
                "regions": bed.parse_regions(lines),
                "rejected_lines": bed.get_rejected_lines(lines),
            }
            run_concurrently(
                self.spark,
                *[partial(write_partitioned, *table) for table in tables.items()],
            )

        store = PartitionedStore(self.spark, f"{self.root}/regions", "source")
        if store.update(
            {
                path_hash: fingerprints[path]
                for path_hash, path in paths_by_hash.items()
            },
            ingest_bed_files,
        ):
            self.outputs.redone.add("regions")
        if paths_by_hash:
            *_, self.outputs.folders["regions"] = store.folders().values()
        return store.read(
            "regions", schemas.struct(schemas.REGIONS, source=schemas.STRING)
        ).drop("source")

    def _import_scan_inputs(self) -> None:
        run_concurrently(
            self.spark,
            partial(self._import, "genome", "fasta_lines", self._import_genome),
            partial(self._import, "motifs", "meme_files", self._import_motifs),
        )
        input_fingerprints = [self.fingerprints["genome"], self.fingerprints["motifs"]]
        self.fingerprints |= {
            "database": input_fingerprints,
            "scan": [*input_fingerprints, asdict(self.settings)],
        }

    @cached_property
    def _hit_file(self) -> str:
        """Path to ``hits.bed``. The scan runs lazily so that regions can be extended and merged concurrently."""
        stage_dirs = self.outputs.folders
        stale_stages = [
            stage
            for stage in ("database", "scan")
            if not self._is_current(stage, self.fingerprints[stage])
        ]
        if stale_stages:
            genome = self._table("genome", "genome", schemas.GENOME)
            catalog = self._table("motifs", "catalog", schemas.MOTIFS)
            background = tuple(
                json.loads(
                    self.files.read_text(f"{stage_dirs['genome']}/background.json")
                )
            )
            write_fns = {
                "database": lambda output_dir: meme.write_meme(
                    catalog, background, f"{output_dir}/motifs.meme"
                ),
                "scan": lambda output_dir: export_hits(
                    scan_genome(genome, catalog, self.settings, background), output_dir
                ),
            }
            run_concurrently(
                self.spark,
                *[
                    partial(self._redo, stage, write_fns[stage])
                    for stage in stale_stages
                ],
            )
        self.outputs.hits = self._table("scan", "hits", schemas.HITS)
        return f"{stage_dirs['scan']}/hits.bed"

    def _compare(
        self, groups: dict[str, list[Group]], regions: DataFrame
    ) -> dict[str, str]:
        """Recompute corrupt or stale comparisons in one batch, and return every comparison's output directory."""

        def get_group_fingerprint(group: Group) -> tuple:
            return group._replace(group_label=""), self.fingerprints["regions"].get(
                group.file_path
            )

        scan_fingerprint = self.fingerprints["scan"]
        fingerprints = {
            name: value_digest([scan_fingerprint, *map(get_group_fingerprint, pair)])
            for name, pair in groups.items()
        }
        store = PartitionedStore(self.spark, f"{self.root}/comparisons", "comparison")
        if store.update(fingerprints, partial(self._write_comparisons, regions)):
            self.outputs.redone.add("comparisons")
        self.outputs.enrichment = store.read("enrichment", schemas.ENRICHMENT)

        for name in groups:
            path_prefix = f"comparisons/{name}/{name}"
            self.outputs.exports += [
                Export(
                    f"{path_prefix}_{grp}_{kind}.tsv.gz",
                    name,
                    grp,
                    f"{store.part(name, f'{kind}_region_hits')}/grp={grp}",
                )
                for grp in schemas.GROUP_NAMES
                for kind in ("unmerged", "merged")
            ]
            self.outputs.exports.append(
                Export(
                    f"{path_prefix}_results.tsv",
                    name,
                    None,
                    store.part(name, "results"),
                )
            )
        return store.folders()

    def _write_comparisons(
        self, regions: DataFrame, stale_comparisons: list[str], output_dir: str
    ) -> None:
        comparisons = self.inputs.comparisons.filter(
            col("comparison").isin(stale_comparisons)
        )
        design = Design(
            comparisons,
            broadcast_if_small(self._table("genome", "sizes", _CHROM_SIZES_SCHEMA)),
        )
        merged_writer, unmerged_writer = (
            GroupFileWriter(self.spark, f"{output_dir}/{kind}_region_hits")
            for kind in ("merged", "unmerged")
        )

        def extend_and_merge() -> tuple[DataFrame, DataFrame]:
            extended_regions = materialize(design.extended_sets(regions))
            return extended_regions, merge_regions(
                extended_regions, schemas.REGION_SET_KEY
            )

        hit_source, (extended_regions, merged_regions), groups = run_concurrently(
            self.spark,
            lambda: hit_file_source(
                self.spark, self._hit_file, f"{self.root}/hit_index"
            ),
            extend_and_merge,
            design.groups_of_sets,
        )

        def write_partitioned(table_name: str, df: DataFrame) -> None:
            df.write.partitionBy("comparison").parquet(f"{output_dir}/{table_name}")

        def write_merged_hits_and_enrichment() -> None:
            region_hits = join_and_export_region_hits(
                merged_regions, groups, hit_source, merged_writer, counted=True
            )
            enrichment = materialize(
                compute_enrichment_from_counts(
                    design,
                    materialize(count_regions(region_hits, schemas.REGION_SET_KEY)),
                )
            )
            write_tsv = partial(
                tsv.write_enrichment, enrichment, comparisons, f"{output_dir}/results"
            )
            run_concurrently(
                self.spark,
                write_tsv,
                partial(write_partitioned, "enrichment", enrichment),
            )

        run_concurrently(
            self.spark,
            write_merged_hits_and_enrichment,
            lambda: execute(
                join_and_export_region_hits(
                    extended_regions, groups, hit_source, unmerged_writer
                )
            ),
            lambda: write_partitioned("rejected_regions", design.rejected(regions)),
            *[
                partial(writer.write_headers, comparisons)
                for writer in (merged_writer, unmerged_writer)
            ],
        )

    def _report(
        self, groups: dict[str, list[Group]], comparison_dirs: dict[str, str]
    ) -> None:
        self.outputs.index = create_small_table(
            self.spark, list(comparison_dirs.items()), ["comparison", "folder"]
        )
        calls = self.outputs.calls = build_volcano_calls(
            self.outputs.enrichment, self.inputs.comparisons, self.fdr
        )
        if not self._is_current(
            "report", value_digest([groups, comparison_dirs, self.fdr])
        ):
            writer = calls.write.options(**_CALLS_CSV_OPTIONS)
            self._redo("report", lambda output_dir: writer.csv(f"{output_dir}/calls"))


def _validate_groups(comparisons: DataFrame) -> dict[str, list[Group]]:
    """Return the groups by comparison, validating that each has exactly one condition and one control."""
    groups = defaultdict(list)
    for row in sorted(comparisons.collect()):
        groups[row.comparison].append(Group(*row))
    for name, pair in groups.items():
        if tuple(group.grp for group in pair) != schemas.GROUP_NAMES:
            raise ValueError(
                f"comparison {name!r} needs exactly one condition and one control"
            )
    return groups
