"""NumPy helpers for neighbour search in a dense grid cell without comparing all pairs.

The probes (query points) are recursively split in half. A point within range of all probes in a
half, or of none, is accepted or pruned for that whole half, so only points close to the search
boundary need pairwise distance checks. A radius query over ``n`` points therefore costs about
``sqrt(n)`` checks. Positions are arrays of shape ``(2, n)``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# A distance matrix of this size fits in the CPU cache and is cheaper to compute than to prune.
_BLOCK_PAIRS = 65_536
_BLOCK_PROBES = 8


def iter_neighbour_blocks(
    probes: np.ndarray, points: np.ndarray, radii: Sequence[float]
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray | None]]:
    """Yield ``(radius_index, rows, columns, mask)`` blocks with each neighbour pair once per radius.

    ``rows`` indexes the probes and ``columns`` indexes the points in ascending order. ``mask`` is
    the boolean matrix of pairs within the radius, or ``None`` if all pairs match. All radii share
    one traversal: a point remains a candidate while it is unresolved for any radius.
    """
    squared_radii = np.square(np.array(radii, dtype=float))[:, None]
    is_candidate = np.ones((len(radii), points.shape[1]), dtype=bool)
    stack = [(np.arange(probes.shape[1]), np.arange(points.shape[1]), is_candidate)]
    while stack:
        rows, columns, is_candidate = stack.pop()
        block_probes = probes.take(rows, axis=1)
        if len(rows) * len(columns) > _BLOCK_PAIRS:
            min_sq_dist, max_sq_dist = _squared_distance_bounds(
                block_probes, points.take(columns, axis=1)
            )
            for radius_index, inside in enumerate(
                is_candidate & (max_sq_dist <= squared_radii)
            ):
                yield radius_index, rows, columns[inside], None
            is_candidate = (
                is_candidate
                & (min_sq_dist <= squared_radii)
                & (max_sq_dist > squared_radii)
            )
            unresolved = is_candidate.any(axis=0)
            columns, is_candidate = columns[unresolved], is_candidate.compress(
                unresolved, axis=1
            )
        candidates_by_radius = [columns[mask] for mask in is_candidate]
        if any(
            _should_split_block(rows, candidates) for candidates in candidates_by_radius
        ):
            stack += [
                (half, columns, is_candidate)
                for half in split_at_median(rows, block_probes)
            ]
            continue
        for radius_index, candidates in enumerate(candidates_by_radius):
            if candidates.size:
                sq_dist = _squared_distances(
                    block_probes, points.take(candidates, axis=1)
                )
                yield radius_index, rows, candidates, sq_dist <= squared_radii[
                    radius_index
                ]


def find_k_nearest(
    probes: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and squared distances of each probe's ``k`` nearest points.

    Ties are broken by the lowest index.
    """
    k = min(k, points.shape[1])
    indices = np.empty((probes.shape[1], k), dtype=np.int64)
    best_sq_dist = np.empty((probes.shape[1], k))
    stack = [(np.arange(probes.shape[1]), np.arange(points.shape[1]))]
    while stack:
        rows, columns = stack.pop()
        block_probes = probes.take(rows, axis=1)
        if len(rows) * len(columns) > _BLOCK_PAIRS:
            min_sq_dist, max_sq_dist = _squared_distance_bounds(
                block_probes, points.take(columns, axis=1)
            )
            columns = columns[min_sq_dist <= np.partition(max_sq_dist, k - 1)[k - 1]]
        if _should_split_block(rows, columns):
            stack += [(half, columns) for half in split_at_median(rows, block_probes)]
        else:
            sq_dist = _squared_distances(block_probes, points.take(columns, axis=1))
            if k == 1:
                nearest = sq_dist.argmin(axis=1, keepdims=True)
            else:
                nearest = sq_dist.argsort(axis=1, kind="stable")[:, :k]
            indices[rows], best_sq_dist[rows] = columns[nearest], np.take_along_axis(
                sq_dist, nearest, axis=1
            )
    return indices, best_sq_dist


def distance_to_other_label(
    probes: np.ndarray,
    own: np.ndarray,
    points: np.ndarray,
    labels: np.ndarray,
    radius: float,
) -> np.ndarray:
    """Return each probe's distance to the nearest point with a different label.

    ``own`` holds the probe labels and ``labels`` the point labels. The distance is infinite if
    there is no such point within ``radius``.
    """
    best_sq_dist = np.full(len(own), np.inf)
    stack = [(np.arange(len(own)), np.arange(len(labels)))]
    while stack:
        rows, columns = stack.pop()
        block_probes, block_labels = probes.take(rows, axis=1), own[rows]
        if (block_labels == block_labels[0]).all():
            columns = columns[labels[columns] != block_labels[0]]
        if len(rows) * len(columns) > _BLOCK_PAIRS:
            min_sq_dist, max_sq_dist = _squared_distance_bounds(
                block_probes, points.take(columns, axis=1)
            )
            closest_label = labels[columns[max_sq_dist.argmin()]]
            valid_bounds = (
                max_sq_dist[labels[columns] != closest_label]
                if closest_label in block_labels
                else max_sq_dist
            )
            # Prune points that can at best tie the bound, to avoid scanning co-located points.
            upper_bound = valid_bounds.min(initial=np.inf)
            best_sq_dist[rows] = np.minimum(best_sq_dist[rows], upper_bound)
            columns = columns[
                (min_sq_dist < upper_bound) & (min_sq_dist <= radius * radius)
            ]
        if _should_split_block(rows, columns):
            stack += [(half, columns) for half in split_at_median(rows, block_probes)]
        elif columns.size:
            sq_dist = _squared_distances(block_probes, points.take(columns, axis=1))
            sq_dist[block_labels[:, None] == labels[columns]] = np.inf
            best_sq_dist[rows] = np.minimum(best_sq_dist[rows], sq_dist.min(axis=1))
    return np.where(best_sq_dist <= radius * radius, np.sqrt(best_sq_dist), np.inf)


def split_at_median(
    rows: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split rows at the median of their ``positions`` along the axis with the largest extent."""
    middle = len(rows) // 2
    partitioned = rows[
        positions[np.ptp(positions, axis=1).argmax()].argpartition(middle)
    ]
    return partitioned[:middle], partitioned[middle:]


def _should_split_block(rows: np.ndarray, columns: np.ndarray) -> bool:
    return len(rows) > _BLOCK_PROBES and len(rows) * len(columns) > _BLOCK_PAIRS


def _squared_distance_bounds(
    probes: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's minimum and maximum squared distance to the probes' bounding box."""
    below = probes.min(axis=1, keepdims=True) - points
    above = points - probes.max(axis=1, keepdims=True)
    min_offsets = np.maximum(np.maximum(below, above), 0.0)
    return _squared_lengths(min_offsets), _squared_lengths(np.minimum(below, above))


def _squared_distances(probes: np.ndarray, points: np.ndarray) -> np.ndarray:
    return _squared_lengths(probes[:, :, None] - points[:, None, :])


def _squared_lengths(offsets: np.ndarray) -> np.ndarray:
    offsets *= offsets
    return offsets[0] + offsets[1]
