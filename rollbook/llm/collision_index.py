"""Query-aware locality-sensitive hashing by collision counting (Huang, Feng, Zhang, Fang and Ng, 2015).

The index holds one sorted array of points per random projection. A point collides with a query in a projection if it
falls in a window centred on the query's projected value. Points that reach the collision threshold become candidates
and are verified with an exact score. Widening the windows (virtual rehashing) avoids rehashing at a larger radius.

Arrays are read in whole pages, and each page boundary has a bitmap of the points before it. A window is then the
difference of two bitmaps, and each bitwise operation counts collisions for 64 points at once.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

PAGES = 128

# Window half-width as a multiple of the radius. Collisions best separate near and far points at about this width.
HALF_WINDOW = 1.3

# The initial radius is FIRST_RADIUS times the distance to the nearest point in a pilot sample of PILOTS points.
PILOTS, FIRST_RADIUS = 64, 0.95

QUERY_BATCH_SIZE = 64
PAIR_BATCH_SIZE = 2048


@dataclass(frozen=True)
class LshConfig:
    projections: int = 192
    miss_probability: float = 0.1
    """The probability that a point exactly at the radius misses the collision threshold. Lower for nearer points."""
    growth: float = 1.06
    """The factor by which the radius grows each time the windows are widened."""
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.projections < 1
            or not 0 < self.miss_probability < 1
            or self.growth <= 1
        ):
            raise ValueError(
                "hashing needs a projection, a miss probability between 0 and 1, and a growth above 1"
            )

    @cached_property
    def threshold(self) -> int:
        """The highest collision threshold that satisfies ``miss_probability``, from the binomial distribution."""
        trials = self.projections
        p = math.erf(HALF_WINDOW / math.sqrt(2))
        probabilities = (
            math.exp(
                math.log(math.comb(trials, hits))
                + hits * math.log(p)
                + (trials - hits) * math.log1p(-p)
            )
            for hits in range(trials)
        )
        return sum(
            cumulative_prob <= self.miss_probability
            for cumulative_prob in accumulate(probabilities)
        )


class CollisionIndex:
    """A maximum inner product search index over one block of non-zero vectors with unique, ascending ids.

    The vectors are scaled into the unit ball and mapped onto a sphere by adding a dimension. In that space, the nearest
    neighbour of a unit query is the point with the largest inner product (Neyshabur and Srebro, 2015).
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, hashing: LshConfig):
        self.ids = ids
        self.vectors = vectors
        self.hashing = hashing
        norms = _norms(vectors)
        self.scale = norms.max()
        augmented = np.column_stack(
            [vectors / self.scale, np.sqrt(1 - (norms / self.scale) ** 2)]
        )
        self.lines = np.random.default_rng(hashing.seed).standard_normal(
            (hashing.projections, augmented.shape[1])
        )
        projections = self.lines @ augmented.T
        order = np.argsort(projections, axis=1)

        page_size = -(-len(ids) // PAGES)
        num_points = len(ids)
        page_starts = np.arange(0, num_points, page_size)
        sorted_projections = np.take_along_axis(projections, order, axis=1)
        self.page_lows = sorted_projections[:, page_starts].copy()
        self.page_highs = sorted_projections[
            :, np.minimum(page_starts + page_size, num_points) - 1
        ].copy()
        self.before_page = np.zeros(
            (hashing.projections, len(page_starts) + 1, -(-num_points // 64)), np.uint64
        )
        pages = 1 + np.arange(num_points) // page_size
        for bitmaps, points in zip(self.before_page, order):
            bits = np.uint64(1) << (points & 63).astype(np.uint64)
            np.add.at(bitmaps.ravel(), pages * bitmaps.shape[1] + (points >> 6), bits)
            np.cumsum(bitmaps, axis=0, out=bitmaps)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, point ids and exact scores of the approximate top ``k`` per query, without self-matches."""
        batches = (
            slice(start, start + QUERY_BATCH_SIZE)
            for start in range(0, len(queries), QUERY_BATCH_SIZE)
        )
        return tuple(
            map(
                np.concatenate,
                zip(
                    *(
                        self._search(query_ids[batch], queries[batch], k)
                        for batch in batches
                    )
                ),
            )
        )

    def _search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Widen each query's windows until ``k`` verified points lie within its radius, or all points are verified."""
        norms = _norms(queries)
        unit_queries = queries / norms[:, None]
        centres = self.lines[:, :-1] @ unit_queries.T
        pilot_cosines = unit_queries @ (self.vectors[:PILOTS] / self.scale).T
        pilot_cosines[query_ids[:, None] == self.ids[:PILOTS]] = -1
        radii = FIRST_RADIUS * np.maximum(
            _cosine_to_euclidean(pilot_cosines.max(axis=1)), 0.1
        )

        verified = np.zeros((len(queries), self.before_page.shape[2]), np.uint64)
        query_idx = np.empty(0, int)
        point_idx = np.empty(0, int)
        scores = np.empty(0)
        active = np.arange(len(queries))
        while len(active):
            candidates = (
                self._frequent(centres[:, active], HALF_WINDOW * radii[active])
                & ~verified[active]
            )
            verified[active] |= candidates
            rows, new_point_idx = np.nonzero(
                np.unpackbits(
                    candidates.view(np.uint8), axis=1, bitorder="little"
                ).view(bool)
            )
            not_self = query_ids[active[rows]] != self.ids[new_point_idx]
            new_query_idx = active[rows[not_self]]
            new_point_idx = new_point_idx[not_self]
            query_idx = np.append(query_idx, new_query_idx)
            point_idx = np.append(point_idx, new_point_idx)
            scores = np.append(
                scores, self._inner_products(queries, new_query_idx, new_point_idx)
            )

            within_radius = (
                _cosine_to_euclidean(scores / norms[query_idx] / self.scale)
                <= radii[query_idx]
            )
            fewer_than_k = (
                np.bincount(query_idx[within_radius], minlength=len(queries)) < k
            )
            active = np.flatnonzero(
                fewer_than_k & (np.bitwise_count(verified).sum(axis=1) < len(self.ids))
            )
            radii[active] *= self.hashing.growth

        eligible = within_radius | fewer_than_k[query_idx]
        return top_k_per_query(
            query_ids[query_idx[eligible]],
            self.ids[point_idx[eligible]],
            scores[eligible],
            k,
        )

    def _frequent(self, centres: np.ndarray, half_widths: np.ndarray) -> np.ndarray:
        """Return a bitmap for each query of the points that reach the collision threshold."""
        counter = BitCounter()
        for bitmaps, lows, highs, centre in zip(
            self.before_page, self.page_lows, self.page_highs, centres
        ):
            start = highs.searchsorted(centre - half_widths)
            end = lows.searchsorted(centre + half_widths, "right")
            counter.add(bitmaps[start] ^ bitmaps[end])
        return counter.at_least(self.hashing.threshold) & self.before_page[0, -1]

    def _inner_products(
        self, queries: np.ndarray, query_idx: np.ndarray, point_idx: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(point_idx))
        for start in range(0, len(point_idx), PAIR_BATCH_SIZE):
            batch = slice(start, start + PAIR_BATCH_SIZE)
            scores[batch] = np.einsum(
                "ij,ij->i", queries[query_idx[batch]], self.vectors[point_idx[batch]]
            )
        return scores


class BitCounter:
    """A bit-sliced counter of how many added bitmaps have each bit set, using carry-save addition."""

    def __init__(self):
        self.pending: list[list[np.ndarray]] = []

    def add(self, bitmap: np.ndarray, bit_plane: int = 0) -> None:
        if bit_plane == len(self.pending):
            self.pending.append([])
        self.pending[bit_plane].append(bitmap)
        if len(self.pending[bit_plane]) == 3:
            first, second, third = self.pending[bit_plane]
            partial_sum = first ^ second
            self.pending[bit_plane] = [partial_sum ^ third]
            self.add(first & second | partial_sum & third, bit_plane + 1)

    def at_least(self, threshold: int) -> np.ndarray:
        """Return a bitmap of the positions set at least ``threshold`` times.

        ``threshold`` must not exceed the number of bitmaps added.
        """
        meets_threshold = ~np.zeros_like(self.pending[0][0])
        for bit_plane, bitmaps in enumerate(self.pending):
            if len(bitmaps) == 2:
                self.add(np.zeros_like(meets_threshold), bit_plane)
            (bits,) = self.pending[bit_plane]
            meets_threshold = (
                bits & meets_threshold
                if threshold >> bit_plane & 1
                else bits | meets_threshold
            )
        return meets_threshold


def top_k_per_query(
    query_ids: np.ndarray, point_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``k`` highest-scoring entries for each query, breaking ties by the smaller point id."""
    order = np.lexsort((point_ids, -scores, query_ids))
    top_k_idx = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return query_ids[top_k_idx], point_ids[top_k_idx], scores[top_k_idx]


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling to avoid overflow and underflow with extreme components."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
