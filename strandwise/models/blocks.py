"""Block-partitioned region-by-motif matrices per group, and iterative model fitting over the bounded-size blocks.

All models here are fitted from statistics that are additive over regions. Each iteration computes them for
every block under the current model, aggregates them within each task and then per group, and updates the
model from the totals. A single-block group needs no aggregation, so all its iterations run in one task.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    first,
    spark_partition_id,
    xxhash64,
)

from strandwise.operators.distribution import (
    broadcast_if_small,
    prepare_lookup,
    get_task_count,
)
from strandwise.schemas import GROUP_KEY, REGION_KEY
from strandwise.sources.workspace import materialize

BLOCK_CELLS = 1 << 22
BLOCK_REGIONS = 1 << 17
# Maximum number of partial aggregates merged into one row.
FAN_IN = 32

Vectors = dict[str, np.ndarray]
VECTORS_SCHEMA = "map<string, array<double>>"


@dataclass(frozen=True)
class Block:
    """A subset of one group's regions as a sparse COO matrix: region ``rows[i]`` has a hit for motif ``motifs[i]``."""

    rows: np.ndarray
    motifs: np.ndarray
    width: int
    is_condition: np.ndarray
    scores: np.ndarray

    def __len__(self) -> int:
        return len(self.is_condition)

    def per_region(self, weights: np.ndarray) -> np.ndarray:
        """Sum the motif weights for each region (``X @ weights``)."""
        return np.bincount(self.rows, weights[self.motifs], len(self))

    def per_motif(self, weights: np.ndarray) -> np.ndarray:
        """Sum the region weights for each motif (``X.T @ weights``)."""
        return np.bincount(self.motifs, weights[self.rows], self.width)

    def together(self, motif_slice: slice = slice(None)) -> np.ndarray:
        """Count the regions in which each motif in ``motif_slice`` co-occurs with every motif."""
        chunk_size = max(BLOCK_CELLS // max(self.width, 1), 1)
        chunks = (
            self._dense(start, start + chunk_size, np.float32)
            for start in range(0, len(self), chunk_size)
        )
        return sum((chunk[:, motif_slice].T @ chunk).astype(float) for chunk in chunks)

    @cached_property
    def holds(self) -> np.ndarray:
        """The dense binary presence matrix. Its size is bounded only if the blocks were built with ``dense=True``."""
        return self._dense(0, len(self), float)

    def _dense(self, start: int, end: int, dtype: type) -> np.ndarray:
        entries = slice(*np.searchsorted(self.rows, [start, end]))
        presence = np.zeros((min(end, len(self)) - start, self.width), dtype)
        presence[self.rows[entries] - start, self.motifs[entries]] = 1
        return presence


class Solver(Protocol):
    """An iterative fitting algorithm. The first iteration receives an empty model."""

    def measure(self, block: Block, model: Vectors) -> Vectors:
        """Compute a block's statistics. They are summed across blocks, except ``max_*`` entries, which take the maximum."""

    def update(self, model: Vectors, totals: Vectors) -> tuple[Vectors, bool]:
        """Return the updated model and whether it is final."""


@dataclass(frozen=True)
class RegionMatrix:
    """A block matrix per group: ``vocabulary`` indexes motifs in name order; ``blocks`` stores regions as ``members``."""

    keys: list[str]
    vocabulary: DataFrame
    blocks: DataFrame

    @classmethod
    def of(
        cls,
        region_hits: DataFrame,
        keys: Sequence[str],
        motif: Sequence[str] = ("motif_id",),
        carry: Sequence[str] = (),
        max_regions: int | None = None,
        dense: bool = True,
    ) -> "RegionMatrix":
        """Hash-partition each group's regions into blocks. Members retain the region columns listed in ``carry``.

        Block size is bounded by the number of cells if ``dense`` is true, otherwise by the number of nonzeros.
        """
        keys = list(keys)
        hits = region_hits.selectExpr("*", f"struct({', '.join(motif)}) AS motif")
        vocabulary = prepare_lookup(
            _index_motifs(hits, keys, max_regions or BLOCK_REGIONS, dense)
        )
        block_cols = [*keys, "block_no", "block_count", "motif_total"]
        member_fields = ", ".join(
            ["motifs", "grp = 'condition' AS is_condition", "score", *carry]
        )
        blocks = (
            hits.join(vocabulary, [*keys, "motif"])
            .groupBy(
                "region_start",
                "region_end",
                "region_strand",
                "chrom",
                *GROUP_KEY,
                "block_count",
                "motif_total",
            )
            .agg(
                expr("sort_array(collect_set(motif_no)) AS motifs"),
                expr("max(region_score) AS score"),
            )
            .selectExpr(
                "*", f"pmod(xxhash64({', '.join(REGION_KEY)}), block_count) AS block_no"
            )
            .repartition(get_task_count(hits.sparkSession), *keys, "block_no")
            .groupBy(*block_cols)
            .agg(expr(f"sort_array(collect_list(struct({member_fields}))) AS members"))
            .sortWithinPartitions(*keys)
        )
        motif_lookup = vocabulary.filter("motif_no IS NOT NULL").selectExpr(
            *keys, "motif_no", "motif.*"
        )
        return cls(keys, motif_lookup, materialize(blocks))

    def with_names(self, rows: DataFrame) -> DataFrame:
        """Add the motif columns to ``rows`` by joining on the group keys and ``motif_no``."""
        return rows.join(self.vocabulary, [*self.keys, "motif_no"])

    def fit(self, solver: Solver) -> DataFrame:
        """Run ``solver`` to completion and return one ``model`` per group."""

        @arrow_udf(VECTORS_SCHEMA)
        def fit_single_block(members: pa.Array, motif_total: pa.Array) -> pa.Array:
            models = []
            for block in unpack_blocks(members, motif_total):
                model, is_final = {}, False
                while not is_final:
                    model, is_final = solver.update(
                        model, _flatten_vectors(solver.measure(block, model))
                    )
                    model = _flatten_vectors(model)
                models.append(model)
            return pack_vectors(models)

        single_block_df = self.blocks.filter("block_count = 1")
        multi_block_df = self.blocks.filter("block_count > 1")
        models = single_block_df.select(
            *self.keys, fit_single_block("members", "motif_total").alias("model")
        )
        return reduce(
            DataFrame.unionByName,
            _fit_across_blocks(multi_block_df, self.keys, solver),
            models,
        )


def _index_motifs(
    rows: DataFrame, keys: list[str], max_regions: int, dense: bool
) -> DataFrame:
    """Assign each group's motifs a ``motif_no`` (null for no hit) and add the group's ``motif_total`` and ``block_count``."""
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    motif_count_sql = "count(motif.motif_id)"
    indexed_motifs = (
        rows.selectExpr(*keys, "motif")
        .distinct()
        .selectExpr(
            "*",
            f"if(motif.motif_id IS NULL, NULL, int({motif_count_sql} OVER ({partition_clause} ORDER BY motif)) - 1) AS motif_no",
            f"{motif_count_sql} OVER ({partition_clause}) AS motif_total",
        )
    )
    region_count = approx_count_distinct(xxhash64("grp", *REGION_KEY)).alias("regions")
    group_sizes = rows.groupBy(*keys).agg(region_count, count("*").alias("hit_rows"))
    cell_count_sql = (
        "regions * motif_total" if dense else "least(regions * motif_total, hit_rows)"
    )
    block_count_sql = f"ceil(greatest({cell_count_sql} / {BLOCK_CELLS}, regions / {max_regions})) AS block_count"
    return indexed_motifs.join(group_sizes.hint("merge"), keys).selectExpr(
        "* EXCEPT (regions, hit_rows)", block_count_sql
    )


def _fit_across_blocks(
    blocks: DataFrame, keys: list[str], solver: Solver
) -> Iterator[DataFrame]:
    """Iterate until every group's model is final, yielding the models as they finish."""

    def compute_block_stats(block: Block, row: pa.RecordBatch) -> Vectors:
        return solver.measure(block, *unpack_vectors(row["model"]))

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group, totals in sum_within_task(batches, keys, compute_block_stats):
            yield pa.RecordBatch.from_pylist([group]).append_column(
                "totals", pack_vectors([totals])
            )

    @arrow_udf(f"struct<model: {VECTORS_SCHEMA}, final: boolean>")
    def update_models(models: pa.Array, partial_sums: pa.Array) -> pa.Array:
        updates = list(
            map(solver.update, unpack_vectors(models), _sum_vector_lists(partial_sums))
        )
        columns = [
            pack_vectors([model for model, _ in updates]),
            pa.array([bool(is_final) for _, is_final in updates]),
        ]
        return pa.StructArray.from_arrays(columns, ["model", "final"])

    active_models = materialize(
        blocks.selectExpr(*keys)
        .distinct()
        .selectExpr("*", f"CAST(map() AS {VECTORS_SCHEMA}) AS model")
    )
    active_count = active_models.count()
    stats_schema = active_models.withColumnRenamed("model", "totals").schema
    while active_count:
        partial_sums = blocks.join(broadcast_if_small(active_models), keys).mapInArrow(
            compute_partition_stats, stats_schema
        )
        updated_models = materialize(
            _tree_reduce(partial_sums, keys)
            .unionByName(active_models, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(
                first("model", True).alias("model"),
                collect_list("totals").alias("parts"),
            )
            .select(*keys, update_models("model", "parts").alias("step"))
            .selectExpr(*keys, "step.*")
        )
        active_models = updated_models.filter("NOT final").drop("final")
        previous_count = active_count
        active_count = active_models.count()
        if active_count < previous_count:
            yield updated_models.filter("final").drop("final")


def sum_within_task(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    compute_stats: Callable[[Block, pa.RecordBatch], Vectors],
) -> Iterator[tuple[dict, Vectors]]:
    """Yield the group keys and the sum of ``compute_stats(block, row)`` for each consecutive run of a group's blocks."""
    rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    for group, group_rows in groupby(rows, lambda row: row.select(keys).to_pylist()[0]):
        block_stats = (
            compute_stats(*unpack_blocks(row["members"], row["motif_total"]), row)
            for row in group_rows
        )
        yield group, reduce(_merge_vectors, map(_flatten_vectors, block_stats))


def sum_across_tasks(partial_sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``totals`` by key, given one row per key from each task."""
    return _sum_by_key(_tree_reduce(partial_sums, keys), keys)


def _tree_reduce(partial_sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tree-aggregate the partial sums until each key has at most about ``FAN_IN`` rows."""
    num_sources = get_task_count(partial_sums.sparkSession)
    partial_sums = partial_sums.withColumn("source", spark_partition_id())
    while num_sources > FAN_IN:
        num_sources = math.ceil(num_sources / FAN_IN)
        partial_sums = _sum_by_key(
            partial_sums.withColumn("source", col("source") % num_sources),
            [*keys, "source"],
        )
    return partial_sums.drop("source")


def _sum_by_key(partial_sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    @arrow_udf(VECTORS_SCHEMA)
    def sum_vectors(vector_lists: pa.Array) -> pa.Array:
        return pack_vectors(_sum_vector_lists(vector_lists))

    return (
        partial_sums.groupBy(*keys)
        .agg(collect_list("totals").alias("totals"))
        .withColumn("totals", sum_vectors("totals"))
    )


def _sum_vector_lists(vector_lists: pa.Array) -> list[Vectors]:
    return [
        reduce(_merge_vectors, unpack_vectors(vector_list.values))
        for vector_list in vector_lists
    ]


def _merge_vectors(left: Vectors, right: Vectors) -> Vectors:
    return {
        name: (np.maximum if name.startswith("max_") else np.add)(
            left[name], right[name]
        )
        for name in left
    }


def unpack_blocks(members: pa.Array, motif_total: pa.Array) -> Iterator[Block]:
    """Lazily deserialize blocks from the ``members`` and ``motif_total`` Arrow columns."""
    for block_members, width in zip(members, motif_total.to_pylist()):
        motifs, *region_fields = block_members.values.flatten()[:3]
        rows = np.repeat(np.arange(len(motifs)), motifs.value_lengths())
        yield Block(
            rows,
            motifs.flatten().to_numpy(),
            width,
            *[field.to_numpy(zero_copy_only=False) for field in region_fields],
        )


def unpack_vectors(column: pa.Array) -> list[Vectors]:
    entries = (zip(*row.values.flatten()) for row in column)
    return [
        {name.as_py(): np.array(vector.values) for name, vector in row}
        for row in entries
    ]


def pack_vectors(rows: Sequence[Vectors]) -> pa.Array:
    return pa.array(
        [list(_flatten_vectors(row).items()) for row in rows],
        pa.map_(pa.string(), pa.list_(pa.float64())),
    )


def _flatten_vectors(vectors: Vectors) -> Vectors:
    return {name: np.asarray(values, float).ravel() for name, values in vectors.items()}
