"""Locality-sensitive hashing (LSH) of unit vectors on the E8 lattice, the densest packing in eight dimensions."""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from forecourt.llm.arrays import mix64

# The 240 shortest vectors of E8: the offsets from a Voronoi cell to the cells that share a face with it.
NEIGHBOURS = np.array(
    [point for point in product((-1, 0, 1), repeat=8) if sum(map(abs, point)) == 2]
    + [point for point in product((-0.5, 0.5), repeat=8) if sum(point) % 2 == 0]
)
_TRIALS = 4_000


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each row (Conway and Sloane, 1982)."""
    integer_points = _nearest_even(points)
    half_integer_points = _nearest_even(points - 0.5) + 0.5
    use_integer = np.square(points - integer_points).sum(axis=1) <= np.square(
        points - half_integer_points
    ).sum(axis=1)
    return np.where(use_integer[:, None], integer_points, half_integer_points)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Round each row to the nearest integer vector with an even sum.

    If the rounded sum is odd, the coordinate with the largest rounding error is rounded the other way.
    """
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_idx = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_idx] += np.copysign(
        1, points[odd_rows, max_error_idx] - rounded[odd_rows, max_error_idx]
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH where each table is a random projection onto a product of E8 lattices."""

    tables: int = 13
    lattices: int = 3
    # Number of neighbouring cells to probe per table, nearest faces first.
    probes: int = 4
    cell_width: float = 2.0
    seed: int = 1

    @classmethod
    def tuned(
        cls, num_vectors: int, cosine: float, recall: float = 0.99
    ) -> "LatticeHash":
        """Return a hash tuned to reach ``recall`` at similarity ``cosine``, with higher recall for closer pairs.

        Lattices are added until a vector collides with about one unrelated vector across all tables, and
        tables are added to compensate. Recall is thus independent of ``num_vectors``, and cells stay small.
        """
        rng = np.random.default_rng(cls.seed)
        distance = math.sqrt(2 - 2 * cosine)
        false_positive_rate = cls(lattices=1, probes=0)._meeting_rate(
            math.sqrt(2), 5 * _TRIALS, rng
        )
        lsh = cls()
        while True:
            collision_rate = min(
                max(lsh._meeting_rate(distance, _TRIALS, rng), 1 / _TRIALS), recall
            )
            lsh = replace(
                lsh,
                tables=math.ceil(math.log(1 - recall) / math.log(1 - collision_rate)),
            )
            if (
                num_vectors
                * lsh.tables
                * (1 + 2 * lsh.probes)
                * false_positive_rate**lsh.lattices
                <= 1
            ):
                return lsh
            lsh = replace(lsh, lattices=lsh.lattices + 1)

    def cells(
        self, unit_vectors: np.ndarray, tables: slice = slice(None)
    ) -> np.ndarray:
        """Return the hashes of the containing cell and probed cells for each vector in each of ``tables``."""
        table_hashes = []
        for table in range(self.tables)[tables]:
            rng = np.random.default_rng([self.seed, unit_vectors.shape[1], table])
            salt = rng.integers(2**63, dtype=np.uint64)
            projection = (
                rng.normal(size=(unit_vectors.shape[1], 8 * self.lattices))
                / self.cell_width
            )
            table_hashes.append(
                self._visited(
                    unit_vectors @ projection + rng.uniform(0, 2, 8 * self.lattices)
                )
                + salt
            )
        return np.stack(table_hashes, axis=1)

    def _visited(self, points: np.ndarray) -> np.ndarray:
        """Hash each point's cell and its probed neighbours.

        Cell hashes are linear in the coordinates, so a neighbour's hash differs by a fixed delta.
        """
        multipliers = mix64(np.arange(8 * self.lattices)).view(np.int64)
        centres = nearest_points(points.reshape(-1, 8))
        cell_hashes = [
            (2 * centres).astype(np.int64).reshape(points.shape) @ multipliers
        ]
        hash_deltas = (
            multipliers.reshape(-1, 8) @ (2 * NEIGHBOURS).astype(np.int64).T
        ).ravel()
        probe_scores = ((points.reshape(-1, 8) - centres) @ NEIGHBOURS.T).reshape(
            len(points), len(hash_deltas)
        )
        for _ in range(self.probes):
            nearest = probe_scores.argmax(axis=1)
            probe_scores[np.arange(len(points)), nearest] = -np.inf
            cell_hashes.append(cell_hashes[0] + hash_deltas[nearest])
        return np.column_stack(cell_hashes).view(np.uint64)

    def _meeting_rate(
        self, distance: float, trials: int, rng: np.random.Generator
    ) -> float:
        """Estimate by simulation the single-table collision probability of two vectors ``distance`` apart."""
        points = rng.uniform(0, 2, (trials, 8 * self.lattices))
        perturbed = points + rng.normal(0, distance / self.cell_width, points.shape)
        left_hashes = self._visited(points)
        right_hashes = self._visited(perturbed)
        return float(
            (
                (left_hashes[:, :1] == right_hashes)
                | (right_hashes[:, :1] == left_hashes)
            )
            .any(axis=1)
            .mean()
        )
