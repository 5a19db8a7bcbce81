"""K-means clustering of regions by motif content."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from strandwise.models.blocks import (
    Block,
    RegionMatrix,
    Vectors,
    unpack_blocks,
    unpack_vectors,
)
from strandwise.operators.distribution import prepare_lookup
from strandwise.schemas import REGION_KEY

# Clustering has converged when at most this fraction of the regions would be reassigned.
CONVERGENCE_FRACTION = 0.001
# Number of motif pairs counted per iteration while searching for the first split.
PAIRS_PER_PASS = 1 << 19


@dataclass(frozen=True)
class KMeans:
    """Lloyd's algorithm with deterministic initialization.

    The regions are first split on the single motif with the highest gain, and no later iteration increases the
    total squared distance. While there are fewer than ``k`` clusters, a cluster is split on the motif with the
    most within-cluster variation, which needs only the sums that every iteration already computes.
    """

    k: int

    def assign(
        self, block: Block, model: Vectors, centroids_key: str = "centres"
    ) -> np.ndarray:
        if not model:
            return np.zeros(len(block), int)
        centroids = model[centroids_key].reshape(len(model["sizes"]), block.width)
        distances = np.array(
            [
                centroid @ centroid - 2 * block.per_region(centroid)
                for centroid in centroids
            ]
        )
        return np.argmax(distances <= distances.min(axis=0) + 1e-11, axis=0)

    def measure(self, block: Block, model: Vectors) -> Vectors:
        if "searched" in model:
            return {"together": block.together(_next_motif_slice(model))}
        labels = self.assign(block, model)
        num_clusters = len(model.get("sizes", [0]))
        totals = {}
        if "previous" in model:
            totals["moved"] = (labels != self.assign(block, model, "previous")).sum()
        if "split" in model:
            cluster, motif = model["split"]
            labels[
                (labels == cluster)
                & (block.per_region(np.arange(block.width) == motif) > 0)
            ] = num_clusters
            num_clusters += 1
        cluster_masks = labels == np.arange(num_clusters)[:, None]
        return totals | {
            "sizes": cluster_masks.sum(axis=1),
            "sums": list(map(block.per_motif, cluster_masks)),
        }

    def update(self, model: Vectors, totals: Vectors) -> tuple[Vectors, bool]:
        if "searched" in model:
            return _search_first_split(model, totals["together"]), False
        if (
            "moved" in totals
            and totals["moved"][0] <= CONVERGENCE_FRACTION * totals["sizes"].sum()
        ):
            return {"sizes": model["sizes"], "centres": model["previous"]}, True

        non_empty = totals["sizes"] > 0
        width = len(totals["sums"]) // len(totals["sizes"])
        sizes = totals["sizes"][non_empty]
        sums = totals["sums"].reshape(len(non_empty), width)[non_empty]
        next_model = {"sizes": sizes, "centres": sums / sizes[:, None]}
        variation = sums * (1 - next_model["centres"])
        can_split = len(sizes) < self.k and variation.any()
        if not model:
            return (
                next_model
                | {"sums": sums, "searched": np.zeros(1), "gain": np.zeros(1)},
                not can_split,
            )
        if can_split:
            next_model["split"] = np.unravel_index(variation.argmax(), variation.shape)
        elif non_empty.all() and "split" not in model:
            next_model["previous"] = model["centres"]
        return next_model, False


def _next_motif_slice(model: Vectors) -> slice:
    start = int(model["searched"][0])
    return slice(start, start + max(PAIRS_PER_PASS // len(model["sums"]), 1))


def _search_first_split(model: Vectors, cooccurrence: np.ndarray) -> Vectors:
    """Evaluate the next batch of motifs as splits. After the last batch, the model holds the best split's two centroids."""
    [size], sums, motif_slice = model["sizes"], model["sums"], _next_motif_slice(model)
    cooccurrence = cooccurrence.reshape(-1, len(sums))
    support = sums[motif_slice]
    scatter = cooccurrence - np.outer(support, sums) / size
    variation = support * (1 - support / size)
    gains = np.divide(
        (scatter**2).sum(axis=1),
        variation,
        out=np.zeros_like(variation),
        where=variation > 0,
    )
    if gains[best := gains.argmax()] > model["gain"][0]:
        model = model | {
            "gain": gains[[best]],
            "holders": support[[best]],
            "held": cooccurrence[best],
        }
    if motif_slice.stop < len(sums):
        return model | {"searched": np.array([motif_slice.stop])}
    sizes = np.append(size - model["holders"], model["holders"])
    return {
        "sizes": sizes,
        "centres": np.stack([sums - model["held"], model["held"]]) / sizes[:, None],
    }


def cluster_regions(region_hits: DataFrame, k: int = 4) -> DataFrame:
    """Assign each condition region a ``cluster_no`` from 1 to ``k`` within its comparison."""
    solver = KMeans(k)
    matrix = RegionMatrix.of(
        region_hits.filter("grp = 'condition'"),
        ["comparison"],
        carry=REGION_KEY,
        dense=False,
    )

    @arrow_udf("array<int>")
    def assign_clusters(
        members: pa.Array, motif_total: pa.Array, models: pa.Array
    ) -> pa.Array:
        labels_per_block = map(
            solver.assign, unpack_blocks(members, motif_total), unpack_vectors(models)
        )
        return pa.array(
            [labels.astype(np.int32) for labels in labels_per_block],
            pa.list_(pa.int32()),
        )

    return (
        matrix.blocks.join(prepare_lookup(matrix.fit(solver)), "comparison")
        .withColumn("nearest", assign_clusters("members", "motif_total", "model"))
        .selectExpr(
            "comparison", "inline(arrays_zip(members, nearest)) AS (member, nearest)"
        )
        .selectExpr(
            "comparison",
            *[f"member.{name}" for name in REGION_KEY],
            "size(member.motifs) AS motif_count",
            "nearest + 1 AS cluster_no",
        )
    )
