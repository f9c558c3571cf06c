"""Connected components over integer node ids, with one shuffle per pass.

Each task runs union-find on the edges it reads and picks a root for each local component. A node in
several local components adds edges between their roots, and this much smaller edge set feeds the
next pass. A node is emitted only once per edge batch, so neither high-degree nodes nor giant
components overload a task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scene_ledger.llm.batches import iter_chunks, map_partitions
from scene_ledger.llm.checkpoints import checkpoint, checkpoint_with_metrics
from scene_ledger.llm.hashing import mix
from scene_ledger.operators.skew import salted_join

EDGES_PER_BATCH = 1 << 19


def label_connected_components(
    links: DataFrame, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return a component `label` for each `node` in `links`, an edge list of two long columns."""
    node_window = Window.partitionBy("node").orderBy("root")
    labels_by_pass = []
    remaining_edges = True
    is_edge = F.col("root") != F.col("label")
    while remaining_edges:
        find_local_roots = partial(_find_roots, len(labels_by_pass), edges_per_batch)
        components = map_partitions(
            links, find_local_roots, "node long, root long"
        ).withColumns(
            {
                "label": F.first("root").over(node_window),
                "turn": F.row_number().over(node_window),
            }
        )
        components, metrics = checkpoint_with_metrics(
            components, links=F.count_if(is_edge)
        )
        labels_by_pass.append(components.filter("turn = 1").select("node", "label"))
        links = components.filter(is_edge).select("root", "label")
        remaining_edges = metrics["links"]
    labels = labels_by_pass[-1]
    for previous_labels in reversed(labels_by_pass[:-1]):
        joined = salted_join(
            previous_labels, labels.toDF("label", "onward"), ["label"], "left"
        )
        labels = joined.select("node", F.coalesce("onward", "label").alias("label"))
    return checkpoint(labels) if len(labels_by_pass) > 1 else labels


def _find_roots(seed: int, most: int, links: Iterator[tuple]) -> Iterator[tuple]:
    """Yield nodes and their roots for each batch of up to `most` edges.

    A component's root is its lowest-hash node. Reseeding each pass lets even sorted chains contract.
    """
    for batch in iter_chunks(links, lambda edge: 1, most):
        edges = np.array(batch, np.int64)
        hashes = mix(mix(edges.view(np.uint64)) + seed)
        _, first_indices, ranks = np.unique(
            hashes.ravel(), return_index=True, return_inverse=True
        )
        parents, (left, right) = np.arange(len(first_indices)), ranks.reshape(-1, 2).T
        while (left != right).any():
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while (parents[parents] != parents).any():
                parents = parents[parents]
            left, right = parents[left], parents[right]
        nodes = edges.ravel()[first_indices]
        yield nodes, nodes[parents]
