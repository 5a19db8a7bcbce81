"""Read and write TSV files with a header: per-comparison results and small tables such as manifests."""

import csv
import io
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from strandwise import schemas
from strandwise.operators.distribution import get_task_count
from strandwise.sources import fields
from strandwise.sources.files import Paths, normalize_paths


def write_enrichment(
    enrichment: DataFrame,
    comparisons: DataFrame,
    path: str,
    columns: Sequence[str] = schemas.ENRICHMENT_FILE.names,
) -> None:
    """Write one TSV file per comparison, sorted by rank. ``columns`` defaults to the 12 result columns.

    Output is partitioned into ``comparison=<name>`` directories. A comparison with no rows gets a header-only file.
    """
    line_sql = fields.tsv_line_sql(
        enrichment.select(*columns).schema, fields.MISSING, infinity="Inf"
    )
    lines = enrichment.selectExpr(
        "comparison", "motif_rank", f"{line_sql} AS line"
    ).union(
        comparisons.select("comparison", lit(0), lit("\t".join(columns))).distinct()
    )
    df = lines.repartition(get_task_count(lines.sparkSession), "comparison")
    df.sortWithinPartitions("comparison", "motif_rank").drop(
        "motif_rank"
    ).write.partitionBy("comparison").text(path)


def read_enrichment(
    spark: SparkSession, paths: Paths, partitioned: bool = True
) -> DataFrame:
    """Read a directory written by :func:`write_enrichment`, or individual result files if ``partitioned`` is false."""
    # Declare the partition column as a string, or type inference would read a comparison named 007 as the number 7.
    partition_cols = {"comparison": schemas.STRING} if partitioned else {}
    reader = spark.read.schema(
        schemas.struct(schemas.ENRICHMENT_FILE, **partition_cols)
    )
    df = reader.options(**fields.CSV_OPTIONS, header=True).csv(normalize_paths(paths))
    df = df.withColumns({name: expr(fields.decode_sql(name)) for name in schemas.MOTIF})
    return df.selectExpr(
        *[f"coalesce({name}, '') AS {name}" for name in partition_cols],
        *schemas.ENRICHMENT_FILE.names,
    )


def format_lines(header: Sequence[str], rows: Iterable[Sequence]) -> str:
    """Format a small table, such as a manifest, as TSV text."""
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="\t", lineterminator="\n").writerows([header, *rows])
    return buffer.getvalue()


def parse_lines(text: str) -> list[dict[str, str]]:
    """Parse TSV text with a header into one dict per row."""
    return list(csv.DictReader(io.StringIO(text), delimiter="\t"))
