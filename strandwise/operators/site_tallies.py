"""Build score histograms of the regions' best sites without producing a row per region and motif."""

from collections.abc import Iterator, Mapping
from functools import cache
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType

from strandwise import schemas
from strandwise.functions.batches import split_batches_by_column
from strandwise.functions.letters import BASES, iter_encoded_batches
from strandwise.functions.matching import STACK_MOTIFS, MatrixStack, tail_probabilities
from strandwise.operators.genome import Background
from strandwise.operators.scan import Panel
from strandwise.operators.sequences import find_best_windows

# A task flushes its buffered counts once it has more than this many.
HELD_COUNTS = 1 << 24
# Each task emits a row per motif and score, so more tasks would only produce more rows.
TASKS_PER_CORE = 2

_SCORE_SCHEMA = schemas.struct(
    motif_id=schemas.STRING, total_score=schemas.INT, pvalue=schemas.DOUBLE
)
_Batches = Iterator[pa.RecordBatch]


def count_best_windows(
    sections: DataFrame,
    panel: Panel,
    background: Background,
    label: str,
    subset_filters: Mapping[str, str],
    spelled: str = "false",
    width: int = 0,
) -> DataFrame:
    """Count the rows of :func:`~strandwise.operators.sequences.find_best_windows` by ``label``, motif and score.

    ``subset_filters`` maps each output count column to a SQL predicate that selects its regions. The predicates must
    be mutually exclusive. ``bases`` counts A, C, G and T at the first ``width`` positions of the sites whose regions
    satisfy the SQL predicate ``spelled``. Every motif must be at least ``width`` positions wide.
    """
    when_clauses = " ".join(
        f"WHEN {predicate} THEN {i}"
        for i, predicate in enumerate(subset_filters.values())
    )
    tagged = sections.selectExpr(
        "*", f"CASE {when_clauses} END AS part_no", f"{spelled} AS spelled"
    )
    tagged = tagged.filter("part_no IS NOT NULL")
    whole_regions = tagged.filter(
        col(label).isin({label_value for _, label_value, _ in panel.motifs.value})
    ).filter("whole")
    partial_counts = _count_per_partition(
        whole_regions, panel, background, label, len(subset_filters), width
    )

    # The sections of a long region span several tasks, so finding its best site requires a shuffle.
    num_counters = len(subset_filters) + width * len(BASES)
    base_idx = f"(i - {len(subset_filters)})"
    base_matches = f"substring(match_sequence, int({base_idx} div 4) + 1, 1) = substring('{BASES}', {base_idx} % 4 + 1, 1)"
    indicators = f"transform(sequence(0, {num_counters - 1}), i -> bigint(if({base_idx} < 0, i = part_no, spelled AND {base_matches})))"
    multi_section_sites = find_best_windows(
        tagged.filter("NOT whole"), panel, background, label, spelled=True
    )
    sum_exprs = [f"sum(counts[{i}])" for i in range(num_counters)]
    return (
        partial_counts.unionByName(
            multi_section_sites.selectExpr(
                label, *_SCORE_SCHEMA.names, f"{indicators} AS counts"
            )
        )
        .groupBy(label, *_SCORE_SCHEMA.names)
        .agg(
            *[
                expr(f"{sum_expr} AS {name}")
                for sum_expr, name in zip(sum_exprs, subset_filters)
            ],
            expr(f"array({', '.join(sum_exprs[len(subset_filters) :])}) AS bases"),
        )
    )


def _count_per_partition(
    whole_regions: DataFrame,
    panel: Panel,
    background: Background,
    label: str,
    num_subsets: int,
    width: int,
) -> DataFrame:
    """Compute each partition's ``counts`` by motif and score: region counts per subset, followed by base counts."""
    schema = schemas.struct(whole_regions.select(label).schema, _SCORE_SCHEMA).add(
        "counts", ArrayType(schemas.LONG)
    )
    num_counters = num_subsets + width * len(BASES)
    base_offsets = num_subsets + np.arange(width) * len(BASES)

    def count_partition(batches: _Batches) -> _Batches:
        motifs, histograms = panel.motifs.value, {}
        max_scores = [int(scores.max(axis=1).sum()) for _, _, scores in motifs]

        @cache
        def get_stacks_for_label(
            label_value: str,
        ) -> list[tuple[tuple[int, ...], MatrixStack]]:
            selected = sorted(
                (len(motif[2]), i)
                for i, motif in enumerate(motifs)
                if motif[1] == label_value
            )
            indices_by_width = (
                [i for _, i in group]
                for _, group in groupby(selected, lambda entry: entry[0])
            )
            chunks = [
                chunk
                for indices in indices_by_width
                for chunk in batched(indices, STACK_MOTIFS)
            ]
            return [
                (chunk, MatrixStack([motifs[i][2] for i in chunk])) for chunk in chunks
            ]

        def flush_counts() -> _Batches:
            while histograms:
                motif_idx, counts = histograms.popitem()
                (motif_id, label_value, scores), counts = motifs[
                    motif_idx
                ], counts.reshape(-1, num_counters)
                score_deltas = np.flatnonzero(counts.any(axis=1))
                total_scores = (max_scores[motif_idx] - score_deltas).astype(np.int32)
                offsets = (
                    np.arange(len(score_deltas) + 1, dtype=np.int32) * num_counters
                )
                key_arrays = [
                    pa.repeat(key, len(score_deltas)) for key in (label_value, motif_id)
                ]
                count_lists = pa.ListArray.from_arrays(
                    offsets, counts[score_deltas].ravel()
                )
                pvalues = tail_probabilities(scores, background)[total_scores]
                yield pa.record_batch(
                    [*key_arrays, total_scores, pvalues, count_lists], schema.names
                )

        for batch, encoded in iter_encoded_batches(
            split_batches_by_column(batches, label), "region_strand"
        ):
            subset_idx = np.asarray(batch["part_no"])
            needs_base_counts = np.asarray(batch["spelled"])
            windows = sliding_window_view(np.pad(encoded.codes, (0, width)), width)
            for motif_indices, stack in get_stacks_for_label(batch[label][0].as_py()):
                for motif_idx, (row_idx, starts, total_scores) in zip(
                    motif_indices, stack.best(encoded)
                ):
                    if not len(row_idx):
                        continue
                    # Best sites score near the maximum, so indexing by distance from it keeps the histogram small.
                    score_offsets = (
                        max_scores[motif_idx] - total_scores
                    ) * num_counters
                    site_mask = needs_base_counts[row_idx]
                    base_indices = (
                        score_offsets[site_mask, None]
                        + base_offsets
                        + windows[starts[site_mask]]
                    )
                    previous_counts = histograms.get(motif_idx, np.zeros(0, np.int64))
                    size = max(len(previous_counts), score_offsets.max() + num_counters)
                    histograms[motif_idx] = np.bincount(
                        np.append(score_offsets + subset_idx[row_idx], base_indices),
                        minlength=size,
                    )
                    histograms[motif_idx][: len(previous_counts)] += previous_counts
            if sum(map(len, histograms.values())) > HELD_COUNTS:
                yield from flush_counts()
        yield from flush_counts()

    num_partitions = (
        TASKS_PER_CORE * whole_regions.sparkSession.sparkContext.defaultParallelism
    )
    return (
        whole_regions.select(label, "part_no", "spelled", "region_strand", "seq")
        .coalesce(num_partitions)
        .mapInArrow(count_partition, schema)
    )
