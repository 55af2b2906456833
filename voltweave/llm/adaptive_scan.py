"""Task-local nearest-neighbour search that prunes candidates using partial distances.

After a random rotation, the fraction of a squared distance in the first d of D dimensions follows
Beta(d/2, (D-d)/2). A candidate is pruned when its partial distance makes it unlikely to be a
nearest neighbour under that distribution (Gao and Long, "ADSampling", SIGMOD 2023).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from voltweave.llm.arrays import matrix_from_lists

MATCH_SCHEMA = "query_id long, vec_id long, score double"

# Distances are summed in single precision, so comparisons need a tolerance to preserve ties.
_ROUNDING_TOLERANCE = 1e-5
_QUERY_BATCH_SIZE = 64
_VALUES_PER_BATCH = 1 << 20


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def pruning_threshold(scanned_dims: int, dimensions: int, significance: float) -> float:
    """Return the ``1 - significance`` quantile of the squared-distance fraction scanned so far."""
    if scanned_dims >= dimensions:
        return 1.0
    # Substituting fraction = sin^2(angle) removes the density's poles, so a sum integrates it.
    angles = np.linspace(0, np.pi / 2, 20_002)[1:-1]
    log_pdf = (scanned_dims - 1) * np.log(np.sin(angles)) + (
        dimensions - scanned_dims - 1
    ) * np.log(np.cos(angles))
    cdf = np.cumsum(np.exp(log_pdf - log_pdf.max()))
    return float(
        np.sin(angles[np.searchsorted(cdf, (1 - significance) * cdf[-1])]) ** 2
    )


def top_k_matches(
    queries: pa.Table,
    cell: pa.Table,
    query_idx: np.ndarray,
    cell_idx: np.ndarray,
    k: int,
) -> pa.Table:
    """Score query-candidate pairs by exact cosine similarity and keep the top ``k`` per query."""
    query_vectors = matrix_from_lists(queries["vector"])
    cell_vectors = matrix_from_lists(cell["vector"])
    scores = np.empty(len(query_idx))
    batch_size = max(_VALUES_PER_BATCH // query_vectors.shape[1], 1)
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        a = query_vectors[query_idx[batch]]
        b = cell_vectors[cell_idx[batch]]
        scores[batch] = (a * b).sum(axis=1) / (
            np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
        )
    query_ids = queries["query_id"].to_numpy()[query_idx]
    vec_ids = cell["vec_id"].to_numpy()[cell_idx]
    order = np.lexsort((vec_ids, -scores, query_idx))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return pa.table(
        {"query_id": query_ids[top_k], "vec_id": vec_ids[top_k], "score": scores[top_k]}
    )


def _is_self_match(queries: pa.Table, cell: pa.Table) -> np.ndarray:
    return queries["query_id"].to_numpy()[:, None] == cell["vec_id"].to_numpy()


def exhaustive_scan(queries: pa.Table, cell: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest neighbours in ``cell`` by brute-force search."""
    query_vectors, cell_vectors = (
        normalise_rows(matrix_from_lists(table["vector"])) for table in (queries, cell)
    )
    cosines = np.where(
        _is_self_match(queries, cell), -np.inf, query_vectors @ cell_vectors.T
    )
    kth_score = np.sort(cosines, axis=1)[:, [-min(k, len(cell))]]
    return top_k_matches(
        queries, cell, *np.nonzero(cosines > kth_score - _ROUNDING_TOLERANCE), k
    )


@dataclass(frozen=True)
class BlockLayout:
    """A random rotation matrix and the end offsets of the rotated vectors' column blocks."""

    rotation: np.ndarray
    ends: tuple[int, ...]

    @classmethod
    def random(cls, dimensions: int, block_width: int) -> "BlockLayout":
        rotation = np.linalg.qr(
            np.random.default_rng(0).standard_normal((dimensions,) * 2)
        ).Q
        ends = (*range(block_width, dimensions, block_width), dimensions)
        return cls(rotation.astype(np.float32), ends)

    @property
    def names(self) -> list[str]:
        return [f"block_{i}" for i in range(len(self.ends))]

    def split(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        blocks = np.split(unit_vectors @ self.rotation, self.ends[:-1], axis=1)
        return [np.ascontiguousarray(block) for block in blocks]


class AdaptiveScan:
    """Scans index cells; each test prunes a true neighbour with probability ``significance``."""

    def __init__(self, layout: BlockLayout, k: int, significance: float):
        self._layout, self._k = layout, k
        self._limits = [
            pruning_threshold(end, layout.ends[-1], significance) for end in layout.ends
        ]

    def survivors(
        self, queries: pa.Table, cell: pa.Table
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the query-candidate index pairs that remain after each block.

        A query's ``radius`` is an upper bound on the squared distance. Before each pruning test,
        it is tightened using the full distances of the closest candidates so far.
        """
        query_blocks = self._layout.split(
            normalise_rows(matrix_from_lists(queries["vector"]))
        )
        cell_blocks = [matrix_from_lists(cell[name]) for name in self._layout.names]

        def compute_sq_dists(
            block: int, query_idx: np.ndarray, cell_idx: np.ndarray
        ) -> np.ndarray:
            diffs = query_blocks[block].take(query_idx, axis=0) - cell_blocks[
                block
            ].take(cell_idx, axis=0)
            return np.einsum("...i,...i->...", diffs, diffs)

        sq_norms = (query_blocks[0] ** 2).sum(axis=1, keepdims=True) + (
            cell_blocks[0] ** 2
        ).sum(axis=1)
        partial_dists = np.where(
            _is_self_match(queries, cell),
            np.inf,
            sq_norms - 2 * query_blocks[0] @ cell_blocks[0].T,
        )
        radii = queries["radius"].to_numpy()[:, None]
        query_rows = np.arange(len(queries))[:, None]
        shortlist_size = min(4 * self._k, len(cell))
        remaining_pairs = []
        for block, threshold in enumerate(self._limits):
            if block:
                partial_dists[remaining_pairs[-1]] += compute_sq_dists(
                    block, *remaining_pairs[-1]
                )
            if shortlist_size >= self._k:
                shortlist = np.argpartition(partial_dists, shortlist_size - 1, axis=1)[
                    :, :shortlist_size
                ]
                tail_dists = sum(
                    compute_sq_dists(i, query_rows, shortlist)
                    for i in range(block + 1, len(cell_blocks))
                )
                radii = np.minimum(
                    radii,
                    np.sort(partial_dists[query_rows, shortlist] + tail_dists)[
                        :, [self._k - 1]
                    ],
                )
            within_bound = partial_dists < radii * threshold + _ROUNDING_TOLERANCE
            partial_dists[~within_bound] = np.inf
            remaining_pairs.append(np.nonzero(within_bound))
        return remaining_pairs

    def scan(self, queries: pa.Table, cell: pa.Table) -> pa.Table:
        """Return each query's ``k`` nearest neighbours in ``cell`` within its radius."""
        queries, cell = queries.combine_chunks(), cell.combine_chunks()
        batches = queries.to_batches(_QUERY_BATCH_SIZE)
        return pa.concat_tables(
            top_k_matches(batch, cell, *self.survivors(batch, cell)[-1], self._k)
            for batch in batches
        )
