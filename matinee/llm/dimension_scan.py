"""Nearest-neighbour search over lists of vectors using adaptive dimension sampling (Gao and Long 2023).

After a random rotation, the distance over the first few dimensions estimates the full distance with a known error.
Candidates are therefore read one column block at a time, and pruned as soon as a hypothesis test rejects that they are
closer than the current k-th nearest neighbour.
"""

import numpy as np

from matinee.functions.arrays import concat_ranges
from matinee.llm.arrays import find_equal_runs
from matinee.llm.vectors import squared_distances

BLOCK_COLUMNS = 16
VECTORS_PER_BATCH = 256
# Limits memory use in the worst case, where every pair in a batch needs a full distance computation.
VALUES_PER_BATCH = 1 << 21


class ColumnBlocks:
    """Vectors and their ids, stored both in original form and as contiguous column blocks of the rotated vectors."""

    def __init__(self, ids: np.ndarray, originals: np.ndarray, rotated: np.ndarray):
        self.ids, self.originals = ids, originals
        starts = range(0, rotated.shape[1], BLOCK_COLUMNS)
        self.blocks = [
            np.ascontiguousarray(rotated[:, start : start + BLOCK_COLUMNS])
            for start in starts
        ]
        self.rounding = 1e-12 * np.square(rotated).sum(axis=1)


class TopKNeighbors:
    """The top ``k`` candidates per query, ordered by distance and then id. Empty slots have infinite distance."""

    def __init__(self, queries: ColumnBlocks, k: int, significance: float):
        self._queries = queries
        self._significance = significance
        self.distances = np.full((len(queries.ids), k), np.inf)
        self.ids = np.zeros((len(queries.ids), k), dtype=np.int64)

    def scan(
        self, query_rows: np.ndarray, vectors: ColumnBlocks, rows: np.ndarray
    ) -> int:
        """Update the top k for ``query_rows`` from ``rows`` of ``vectors``. Return the number of pairs pruned early."""
        n_pruned = 0
        batch_size = max(
            1, VALUES_PER_BATCH // (VECTORS_PER_BATCH * vectors.originals.shape[1])
        )
        for query_start in range(0, len(query_rows), batch_size):
            for row_start in range(0, len(rows), VECTORS_PER_BATCH):
                query_batch = query_rows[query_start:][:batch_size]
                candidates = rows[row_start:][:VECTORS_PER_BATCH]
                query, row = self._survivors(query_batch, vectors, candidates)
                n_pruned += len(query_batch) * len(candidates) - len(query)
                distances = np.sqrt(
                    np.square(
                        self._queries.originals[query] - vectors.originals[row]
                    ).sum(axis=1)
                )
                is_eligible = (distances <= self.distances[query, -1]) & (
                    self._queries.ids[query] != vectors.ids[row]
                )
                self._admit(
                    query[is_eligible],
                    vectors.ids[row[is_eligible]],
                    distances[is_eligible],
                )
        return n_pruned

    def _survivors(
        self, query_rows: np.ndarray, vectors: ColumnBlocks, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) pairs that pass the pruning test after every block except the last."""
        partial_dist = squared_distances(
            self._queries.blocks[0][query_rows], vectors.blocks[0][rows]
        )
        query_idx, row_idx = np.nonzero(
            partial_dist <= self._limits(query_rows, 1)[:, None]
        )
        partial_dist = partial_dist[query_idx, row_idx]
        row = rows[row_idx]
        for block in range(1, len(vectors.blocks) - 1):
            diffs = (
                self._queries.blocks[block][query_rows[query_idx]]
                - vectors.blocks[block][row]
            )
            partial_dist += np.einsum("ij,ij->i", diffs, diffs)
            within_limit = (
                partial_dist <= self._limits(query_rows, block + 1)[query_idx]
            )
            partial_dist = partial_dist[within_limit]
            query_idx = query_idx[within_limit]
            row = row[within_limit]
        return query_rows[query_idx], row

    def _limits(self, query_rows: np.ndarray, blocks_read: int) -> np.ndarray:
        """Return each query's partial squared distance above which a candidate is unlikely to reach the top k."""
        dimensions_read = blocks_read * BLOCK_COLUMNS
        dimensions = self._queries.originals.shape[1]
        ratio = (
            dimensions_read
            / dimensions
            * (1 + self._significance / np.sqrt(dimensions_read)) ** 2
        )
        return (
            min(ratio, 1 + 1e-9) * np.square(self.distances[query_rows, -1])
            + self._queries.rounding[query_rows]
        )

    def _admit(
        self, query_rows: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> None:
        changed = np.unique(query_rows)
        k = self.ids.shape[1]
        query_rows = np.concatenate([query_rows, np.repeat(changed, k)])
        ids = np.append(ids, self.ids[changed])
        distances = np.append(distances, self.distances[changed])
        order = np.lexsort([ids, distances, query_rows])
        top_k = order[
            concat_ranges(
                find_equal_runs(query_rows[order])[0], np.full(len(changed), k)
            )
        ].reshape(-1, k)
        self.ids[changed], self.distances[changed] = ids[top_k], distances[top_k]
