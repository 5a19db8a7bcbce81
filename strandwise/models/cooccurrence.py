"""Find motifs that co-occur in regions more often than expected under independence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandwise.models import blocks
from strandwise.operators.distribution import prepare_lookup
from strandwise.schemas import GROUP_KEY
from strandwise.sources.workspace import materialize


def compute_motif_cooccurrence(region_hits: DataFrame) -> DataFrame:
    """Compute the marginal and joint region counts and the lift for each group's co-occurring pairs of motif ids.

    Pairs are never enumerated per region. A matrix product counts them for a whole block, and the counts are
    shuffled as one vector per motif and exploded only at the end.
    """
    matrix = blocks.RegionMatrix.of(region_hits, GROUP_KEY, dense=False)

    def compute_block_stats(block: blocks.Block, _: pa.RecordBatch) -> blocks.Vectors:
        return {
            "margins": np.append(len(block), block.per_motif(np.ones(len(block)))),
            "together": block.together(),
        }

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, totals in blocks.sum_within_task(
            batches, GROUP_KEY, compute_block_stats
        ):
            # Row -1 holds the group size and per-motif region counts; row a holds motif a's joint counts with later motifs.
            width = len(totals["margins"]) - 1
            upper_triangle = [
                row[a + 1 :]
                for a, row in enumerate(totals["together"].reshape(width, width))
            ]
            key_batch = pa.RecordBatch.from_pylist(
                [group | {"a": a} for a in range(-1, width)]
            )
            yield key_batch.append_column(
                "totals",
                blocks.pack_vectors(
                    [{"n": n} for n in (totals["margins"], *upper_triangle)]
                ),
            )

    partial_counts = matrix.blocks.mapInArrow(
        count_pairs,
        f"comparison string, grp string, a long, totals {blocks.VECTORS_SCHEMA}",
    )
    counts = materialize(blocks.sum_across_tasks(partial_counts, [*GROUP_KEY, "a"]))
    counts = counts.selectExpr(
        *GROUP_KEY, "int(a) AS a", "CAST(totals.n AS ARRAY<BIGINT>) AS shared"
    )
    motif_names = matrix.vocabulary.groupBy(*GROUP_KEY).agg(
        expr("sort_array(collect_list(motif_id)) AS names")
    )
    marginals = (
        counts.filter("a < 0")
        .selectExpr(*GROUP_KEY, "shared AS margins")
        .join(motif_names, list(GROUP_KEY))
    )
    pairs_sql = "arrays_zip(slice(names, a + 2, size(shared)), slice(margins, a + 3, size(shared)), shared)"
    return (
        counts.filter("a >= 0")
        .join(prepare_lookup(marginals), list(GROUP_KEY))
        .selectExpr(
            *GROUP_KEY,
            "names[a] AS motif_a",
            "margins[a + 1] AS regions_a",
            "margins[0] AS group_regions",
            f"{pairs_sql} AS partners",
        )
        .selectExpr(
            "* EXCEPT (partners)",
            "inline(partners) AS (motif_b, regions_b, regions_both)",
        )
        .filter("regions_both > 0")
        .selectExpr(
            *GROUP_KEY,
            "motif_a",
            "motif_b",
            "regions_a",
            "regions_b",
            "regions_both",
            "group_regions",
            "double(regions_both) * group_regions / (double(regions_a) * regions_b) AS lift",
        )
    )
