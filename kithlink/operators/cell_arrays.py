"""Convert arrays of matrix cells to edges without first exploding them to one row per cell."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kithlink.schema import EDGES, PAIR_KEY
from kithlink.settings import num_tasks_for_rows

_ROWS_PER_BATCH = 8192


def chunks_to_edges(chunks: DataFrame, n_cells: int) -> DataFrame:
    """Vectorized :func:`kithlink.operators.graph.matrix_to_edges`. Each matrix must fit in a task.

    Each input row has a ``network`` and equal-length arrays ``row_idx``, ``col_idx`` and
    ``weight``, without nulls. ``n_cells`` is the approximate total cell count.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        network, *arrays = pa.concat_batches(batches).columns
        encoded = network.dictionary_encode()
        network_ids = encoded.indices.take(pc.list_parent_indices(arrays[0])).to_numpy()
        rows, columns, weights = (array.flatten().to_numpy() for array in arrays)
        keys = network_ids, np.minimum(rows, columns), np.maximum(rows, columns)
        order = np.lexsort(keys[::-1])
        starts = np.flatnonzero(
            np.any([np.diff(key[order], prepend=-1) for key in keys], axis=0)
        )
        max_weights = np.maximum.reduceat(
            np.where(np.isfinite(weights), weights, 1.0)[order], starts
        )
        edges = pa.table(
            [*(key[order[starts]] for key in keys), max_weights], [*PAIR_KEY, "weight"]
        )
        for batch in edges.to_batches(_ROWS_PER_BATCH):
            yield batch.set_column(
                0, "network", encoded.dictionary.take(batch["network"])
            )

    cells = chunks.select("network", "row_idx", "col_idx", "weight")
    partitioned = cells.repartition(
        num_tasks_for_rows(chunks.sparkSession, n_cells), "network"
    )
    return partitioned.mapInArrow(build_edges, f"{EDGES}, weight double")
