"""Command-line interface: run a study from its settings file, or a single step on external files."""

import argparse
import json
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from strandwise.plans.annotation import annotate_files
from strandwise.plans.archive import compare_region_files
from strandwise.plans.hit_store import gather
from strandwise.plans.publishing import publish
from strandwise.plans.study import StudyOutputs, run_study
from strandwise.plans.study_inputs import Group, StudyFiles
from strandwise.schemas import GROUP_NAMES
from strandwise.session import build_session
from strandwise.settings import FALSE_DISCOVERY_RATE, PVALUE_THRESHOLD, ScanSettings
from strandwise.sources.bed import read_hits


def read_settings(path: str) -> Mapping[str, Any]:
    """Read a study's settings from JSON, or from YAML if PyYAML is installed."""
    text = Path(path).read_text(encoding="utf-8")
    if path.endswith(".json"):
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ValueError(
            f"reading {path} needs PyYAML; the same settings can be given as JSON"
        ) from error
    return yaml.safe_load(text)


def parse_study_files(spark: SparkSession, settings: Mapping[str, Any]) -> StudyFiles:
    """Parse the input files and comparisons from ``settings``. See the README for the format."""
    groups = [
        Group(
            str(name),
            group_name,
            str(group.get("label", group_name)),
            group["path"],
            group["upstream"],
            group["dnstream"],
        )
        for name, comparison in (settings.get("comparisons") or {}).items()
        for group_name, group in comparison.items()
    ]
    return StudyFiles(
        spark, settings["genome"]["fasta"], settings["motif_databases"], groups
    )


def run_configured_study(
    spark: SparkSession, settings: Mapping[str, Any], output: str
) -> StudyOutputs:
    """Run the study defined by ``settings``."""
    scan_settings = ScanSettings(
        float(settings.get("fimo-pval", PVALUE_THRESHOLD)),
        bool(settings.get("find-revcomp")),
    )
    fdr = float(settings.get("enrichment-fdr", FALSE_DISCOVERY_RATE))
    return run_study(parse_study_files(spark, settings), output, scan_settings, fdr)


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    if args.command == "study":
        outputs = run_configured_study(spark, read_settings(args.settings), args.output)
        for stage, folder in outputs.folders.items():
            print(
                stage,
                "done" if stage in outputs.redone else "up to date",
                folder,
                sep="\t",
            )
        if outputs.index is not None:
            for comparison, folder in outputs.index.orderBy(
                "comparison"
            ).toLocalIterator():
                print("comparison", comparison, folder, sep="\t")
        if args.publish:
            publish(spark, outputs.exports, args.publish)
    elif args.command == "annotate":
        inputs = parse_study_files(
            spark, {"motif_databases": [], **read_settings(args.settings)}
        )
        if inputs.comparisons is None:
            raise ValueError(f"{args.settings} has no comparison to annotate")
        annotate_files(inputs, args.hits, args.output, args.merge, args.index)
    elif args.command == "compare":
        groups = zip(GROUP_NAMES, args.labels, (args.condition, args.control))
        compare_region_files(
            spark, [(args.name, *group) for group in groups], args.output, args.fdr
        )
    else:
        gather(read_hits(spark, args.hit_files), args.output)


def _parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--output", required=True, help="folder for the results")
    common_parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser = argparse.ArgumentParser(prog="strandwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    study_parser = subparsers.add_parser(
        "study", parents=[common_parser], help="bring a whole study up to date"
    )
    study_parser.add_argument("settings", help="YAML or JSON file")
    study_parser.add_argument(
        "--publish",
        metavar="FOLDER",
        help="also copy the text outputs to fixed paths in this folder",
    )

    annotate_parser = subparsers.add_parser(
        "annotate",
        parents=[common_parser],
        help="list the hits of an earlier scan in each region",
    )
    annotate_parser.add_argument(
        "settings", help="YAML or JSON file with the genome and the comparisons"
    )
    annotate_parser.add_argument(
        "--hits",
        nargs="+",
        required=True,
        help="BED6+2 files or folders, best sorted by position",
    )
    annotate_parser.add_argument(
        "--merge",
        action="store_true",
        help="merge overlapping regions first, as the test needs",
    )
    annotate_parser.add_argument(
        "--index",
        metavar="FOLDER",
        help="where to keep the index of the hits between runs",
    )

    compare_parser = subparsers.add_parser(
        "compare", parents=[common_parser], help="test two groups of annotated regions"
    )
    compare_parser.add_argument("condition", help="14-column TSV file or folder")
    compare_parser.add_argument("control", help="14-column TSV file or folder")
    compare_parser.add_argument(
        "--name", default="condition-v-control", help="name of the comparison"
    )
    compare_parser.add_argument(
        "--labels", nargs=2, default=GROUP_NAMES, help="what to call the two groups"
    )
    compare_parser.add_argument(
        "--fdr",
        type=float,
        default=FALSE_DISCOVERY_RATE,
        help="false discovery rate of the calls",
    )

    gather_parser = subparsers.add_parser(
        "gather",
        parents=[common_parser],
        help="sort the hit files of several scans into one",
    )
    gather_parser.add_argument("hit_files", nargs="+", help="BED6+2 files or folders")
    return parser
