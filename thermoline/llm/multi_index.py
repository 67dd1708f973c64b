"""Inverted multi-index (Babenko and Lempitsky, 2012), with one codebook for each half of a vector."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_VECTOR_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MultiIndex:
    """An index whose cells are centroid pairs, one per codebook, with id `first * len(second codebook) + second`."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, centroids: int, seed: int = 0, iterations: int = 15
    ) -> "MultiIndex":
        """Train the codebooks by running k-means on each half of the sample vectors."""
        rng, codebooks = np.random.default_rng(seed), []
        for subvectors in np.array_split(sample, 2, axis=1):
            unique_subvectors = np.unique(subvectors, axis=0)
            codebook = unique_subvectors[
                rng.permutation(len(unique_subvectors))[:centroids]
            ]
            for _ in range(iterations):
                assignments = _find_nearest_centroids(subvectors, codebook)
                sums = np.zeros_like(codebook)
                np.add.at(sums, assignments, subvectors)
                cluster_sizes = np.bincount(assignments, minlength=len(codebook))[
                    :, None
                ]
                codebook = np.where(
                    cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), codebook
                )
            codebooks.append(codebook)
        return cls(tuple(codebooks))

    @property
    def n_cells(self) -> int:
        return len(self.codebooks[0]) * len(self.codebooks[1])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first_ids, second_ids = map(
            _find_nearest_centroids, np.array_split(vectors, 2, axis=1), self.codebooks
        )
        return first_ids * len(self.codebooks[1]) + second_ids

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending sum of the two squared distances to the query, without a full sort.

        With both codebooks sorted by distance, (i, j) is pushed when (i, j - 1) is popped, or (i - 1, 0) for j = 0.
        """
        distances = [
            ((codebook - half) ** 2).sum(axis=1)
            for codebook, half in zip(self.codebooks, np.array_split(query, 2))
        ]
        first_ids, second_ids = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        first_dists, second_dists = (np.sort(dists).tolist() for dists in distances)
        heap = [(first_dists[0] + second_dists[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield first_ids[i] * len(second_dists) + second_ids[j]
            if j == 0 and i + 1 < len(first_dists):
                heapq.heappush(heap, (first_dists[i + 1] + second_dists[0], i + 1, 0))
            if j + 1 < len(second_dists):
                heapq.heappush(heap, (first_dists[i] + second_dists[j + 1], i, j + 1))

    def probe(
        self, query: np.ndarray, cell_sizes: np.ndarray, candidates: int
    ) -> np.ndarray:
        """Return the nearest non-empty cells, stopping once they contain at least `candidates` rows."""
        cells = []
        for cell in self.traverse(query):
            if cell_sizes[cell]:
                cells.append(cell)
                candidates -= cell_sizes[cell]
                if candidates <= 0:
                    break
        return np.array(cells, np.int64)

    def depths(
        self, query: np.ndarray, cell_sizes: np.ndarray, cells: list[int]
    ) -> list[int]:
        """Return the number of candidates that `probe` covers up to and including each of `cells`."""
        n_scanned = 0
        depth_by_cell = {}
        target_cells = set(cells)
        for cell in self.traverse(query):
            n_scanned += int(cell_sizes[cell])
            if cell in target_cells:
                depth_by_cell[cell] = n_scanned
                if len(depth_by_cell) == len(target_cells):
                    break
        return [depth_by_cell[cell] for cell in cells]


def _find_nearest_centroids(vectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    squared_norms = (codebook**2).sum(axis=1)
    batches = np.array_split(vectors, len(vectors) // _VECTOR_BATCH_SIZE + 1)
    return np.concatenate(
        [(squared_norms - 2 * batch @ codebook.T).argmin(axis=1) for batch in batches]
    )
