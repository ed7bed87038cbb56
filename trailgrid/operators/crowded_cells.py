"""Vectorized join and aggregation for dense grid cells.

Spark assigns the rows to cells, splits hot cells into bounded fragments and sums the partial
results. The functions here replace only the pairwise join inside a fragment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailgrid.functions.blocks import (
    split_at_median,
    iter_neighbour_blocks,
    find_k_nearest,
    distance_to_other_label,
)
from trailgrid.operators.groups import Columns, GroupScan, map_groups, flag_group_starts
from trailgrid.operators.skew import BalancedJoin

# Maximum number of partial sums held in memory at once.
_MAX_SUMS_PER_BATCH = 1_000_000


class _CellFragment(NamedTuple):
    """Table slices and coordinate arrays for the left and right sides of a fragment."""

    left: slice
    right: slice
    probes: np.ndarray
    points: np.ndarray


def compute_partial_weights(
    join: BalancedJoin,
    radii: Sequence[float],
    group_by: Sequence[str],
    use_max: bool = False,
    max_columns: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the right ``weight`` within each radius per fragment, left row and ``group_by``.

    The sums, or the maxima if ``use_max`` is set, are returned in ``weight_0``, ``weight_1``, ...
    for the ascending radii. The maxima of the right-side ``max_columns`` use the same suffixes.
    """
    reducers = {
        "weight": np.maximum if use_max else np.add,
        **dict.fromkeys(max_columns, np.maximum),
    }
    result_columns = [
        f"{name}_{index}" for name in reducers for index in range(len(radii))
    ]
    left_columns = join.left.columns
    max_rows = _MAX_SUMS_PER_BATCH // len(reducers)

    def scan_groups(table: pa.Table, group_starts: np.ndarray) -> Iterator[Columns]:
        measures = [
            (table[name].to_numpy().astype(float), reducer)
            for name, reducer in reducers.items()
        ]
        is_label_start = flag_group_starts(table, ["is_right", *group_by])
        buffer, buffered_rows = [], 0

        def build_output_batch() -> Columns:
            left_rows, right_rows, aggregates = map(np.concatenate, zip(*buffer))
            return {
                **{name: table[name].take(left_rows) for name in left_columns},
                **{name: table[name].take(right_rows) for name in group_by},
                **dict(zip(result_columns, aggregates.T.astype(np.int64))),
            }

        for fragment in _iter_cell_fragments(table, group_starts):
            labels = np.cumsum(is_label_start[fragment.right]) - 1
            label_starts = fragment.right.start + np.flatnonzero(
                is_label_start[fragment.right]
            )
            fragment_measures = [
                (values[fragment.right], reducer) for values, reducer in measures
            ]
            for rows in _batch_probes(fragment.probes, max_rows // len(label_starts)):
                aggregates = _aggregate_nearby_weights(
                    fragment.probes[:, rows],
                    fragment.points,
                    fragment_measures,
                    labels,
                    radii,
                )
                probe_idx, label_idx = np.nonzero(aggregates[:, :, -1])
                buffer.append(
                    (
                        fragment.left.start + rows[probe_idx],
                        label_starts[label_idx],
                        aggregates[probe_idx, label_idx],
                    )
                )
                if (buffered_rows := buffered_rows + len(probe_idx)) > max_rows:
                    yield build_output_batch()
                    buffer, buffered_rows = [], 0
        if buffer:
            yield build_output_batch()

    return _map_cells(
        join,
        scan_groups,
        group_by,
        ", ".join(f"{name} bigint" for name in result_columns),
    )


def compute_partial_owner_weights(
    join: BalancedJoin,
    radius: float,
    match_columns: dict[str, Sequence[str]],
    owner_column: str,
) -> DataFrame:
    """Sum the right ``weight`` within ``radius`` per fragment and left row, matching bigint labels.

    ``match_columns`` maps each output sum to the columns on which both rows must be equal.
    ``nearest_other`` is the distance to the nearest right row within ``radius`` that has a
    different ``owner_column`` value.
    """
    left_columns = join.left.columns

    def scan_groups(table: pa.Table, group_starts: np.ndarray) -> Iterator[Columns]:
        weights = table["weight"].to_numpy()
        totals = {name: np.zeros(len(table)) for name in match_columns}
        nearest_distances = np.full(len(table), np.inf)
        owners = table[owner_column].to_numpy()
        label_codes = {
            name: _encode_labels(table, columns)
            for name, columns in match_columns.items()
        }

        for left, right, probes, points in _iter_cell_fragments(table, group_starts):
            nearest_distances[left] = distance_to_other_label(
                probes, owners[left], points, owners[right], radius
            )
            for _, probe_idx, point_idx, in_radius in iter_neighbour_blocks(
                probes, points, [radius] if match_columns else []
            ):
                block_weights = weights[right][point_idx].astype(float)
                for name, codes in label_codes.items():
                    left_codes = codes[left][probe_idx]
                    right_codes = codes[right][point_idx]
                    if in_radius is None:
                        matched_weights = np.bincount(
                            right_codes, block_weights, left_codes.max() + 1
                        )[left_codes]
                    else:
                        matched_weights = (
                            in_radius & (left_codes[:, None] == right_codes)
                        ) @ block_weights
                    totals[name][left][probe_idx] += matched_weights

        is_left = ~table["is_right"].to_numpy()
        yield {
            **{name: table[name].filter(is_left) for name in left_columns},
            **{name: total[is_left] for name, total in totals.items()},
            "nearest_other": pa.array(
                nearest_distances, mask=np.isinf(nearest_distances)
            ).filter(is_left),
        }

    result_ddl = ", ".join(
        [*(f"{name} bigint" for name in match_columns), "nearest_other double"]
    )
    return _map_cells(join, scan_groups, (), result_ddl)


def compute_partial_masks(
    join: BalancedJoin,
    radius: float,
    pack_columns: Sequence[str],
    label_columns: Sequence[str],
) -> DataFrame:
    """Combine the ``bit`` values of the left rows within ``radius`` into a bitmask.

    Returns one ``mask`` per fragment, left ``pack_columns`` group and right ``label_columns`` group.
    """

    def scan_groups(table: pa.Table, group_starts: np.ndarray) -> Iterator[Columns]:
        bits = table["bit"].fill_null(0).to_numpy()
        is_group_start = flag_group_starts(
            table, ["is_right", *pack_columns, *label_columns]
        )
        is_group_start[group_starts] = True
        for left, right, probes, points in _iter_cell_fragments(table, group_starts):
            label_starts = np.flatnonzero(is_group_start[right])
            buffer = []
            for start, end in pairwise(
                [*np.flatnonzero(is_group_start[left]), probes.shape[1]]
            ):
                point_masks = np.zeros(points.shape[1], dtype=np.int64)
                for _, probe_idx, point_idx, in_radius in iter_neighbour_blocks(
                    probes[:, start:end], points, [radius]
                ):
                    probe_bits = bits[left.start + start + probe_idx]
                    point_masks[point_idx] |= (
                        probe_bits.sum()
                        if in_radius is None
                        else probe_bits @ in_radius
                    )
                label_masks = np.bitwise_or.reduceat(point_masks, label_starts)
                matched_idx = np.flatnonzero(label_masks)
                buffer.append(
                    (
                        np.full(len(matched_idx), start),
                        label_starts[matched_idx],
                        label_masks[matched_idx],
                    )
                )
                if (
                    end == probes.shape[1]
                    or len(buffer) * len(label_starts) > _MAX_SUMS_PER_BATCH
                ):
                    left_rows, right_rows, masks = map(np.concatenate, zip(*buffer))
                    buffer = []
                    yield {
                        **{
                            name: table[name].take(left.start + left_rows)
                            for name in pack_columns
                        },
                        **{
                            name: table[name].take(right.start + right_rows)
                            for name in label_columns
                        },
                        "mask": masks,
                    }

    return _map_cells(
        join,
        scan_groups,
        [*pack_columns, *label_columns],
        "mask bigint",
        with_left_columns=False,
    )


def find_partial_nearest(join: BalancedJoin, site_id: str, k: int) -> DataFrame:
    """Find the ``k`` nearest right rows per fragment and left row, by ``squared`` distance."""
    left_columns = join.left.columns

    def scan_groups(table: pa.Table, group_starts: np.ndarray) -> Iterator[Columns]:
        buffer = []
        for left, right, probes, points in _iter_cell_fragments(table, group_starts):
            indices, squared_distances = find_k_nearest(probes, points, k)
            probe_idx, ranks = np.indices(indices.shape).reshape(2, -1)
            buffer.append(
                (
                    left.start + probe_idx,
                    right.start + indices.ravel(),
                    ranks,
                    squared_distances.ravel(),
                )
            )
        if buffer:
            left_rows, right_rows, ranks, squared_distances = map(
                np.concatenate, zip(*buffer)
            )
            yield {
                **{name: table[name].take(left_rows) for name in left_columns},
                site_id: table[site_id].take(right_rows),
                "place": ranks + 1,
                "squared": squared_distances,
            }

    return _map_cells(join, scan_groups, [site_id], "place int, squared double")


def _map_cells(
    join: BalancedJoin,
    scan_fn: GroupScan,
    group_by: Sequence[str],
    result_ddl: str,
    with_left_columns: bool = True,
) -> DataFrame:
    """Apply ``scan_fn`` to each fragment: left rows first, then right rows sorted by ``group_by``."""
    combined_df = join.left.withColumn("is_right", F.lit(False)).unionByName(
        join.right.withColumn("is_right", F.lit(True)), allowMissingColumns=True
    )
    left_columns = join.left.columns if with_left_columns else []
    passthrough_fields = (
        combined_df.schema[name] for name in (*left_columns, *group_by)
    )
    schema = StructType([*passthrough_fields, *StructType.fromDDL(result_ddl)])
    sort_keys = [(name, "ascending") for name in (*join.keys, "is_right", *group_by)]

    # Do the secondary sort in Arrow so that Spark can use radix sort on the join key.
    def scan_sorted(table: pa.Table, group_starts: np.ndarray) -> Iterable[Columns]:
        return scan_fn(table.sort_by(sort_keys), group_starts)

    return map_groups(combined_df, join.keys, (), scan_sorted, schema, join.tasks)


def _iter_cell_fragments(
    table: pa.Table, group_starts: np.ndarray
) -> Iterator[_CellFragment]:
    """Yield the fragments that have rows on both sides of the join."""
    positions = np.stack([table["x"].to_numpy(), table["y"].to_numpy()])
    group_ends = np.append(group_starts[1:], len(table))
    right_starts = group_ends - np.add.reduceat(
        table["is_right"].to_numpy(), group_starts, dtype=np.int64
    )
    for start, right_start, end in zip(
        group_starts.tolist(), right_starts.tolist(), group_ends.tolist()
    ):
        if start < right_start < end:
            left = slice(start, right_start)
            right = slice(right_start, end)
            yield _CellFragment(
                left, right, positions[:, left].copy(), positions[:, right].copy()
            )


def _batch_probes(probes: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    """Yield probe indices in spatially compact batches of at most ``max(batch_size, 1)`` rows."""
    pending = [np.arange(probes.shape[1])]
    while pending:
        rows = pending.pop()
        if len(rows) > max(batch_size, 1):
            pending += split_at_median(rows, probes[:, rows])
        else:
            yield rows


def _aggregate_nearby_weights(
    probes: np.ndarray,
    points: np.ndarray,
    measures: Sequence[tuple[np.ndarray, np.ufunc]],
    labels: np.ndarray,
    radii: Sequence[float],
) -> np.ndarray:
    """Aggregate nearby weights into an array of shape ``(probes, labels, measures * radii)``.

    Each measure pairs per-point weights with the ufunc that reduces them. The last axis is ordered
    by measure, then by radius. ``labels`` must be sorted in ascending order, starting at 0.
    """
    probes = np.ascontiguousarray(probes)
    aggregates = np.zeros((len(measures) * len(radii), probes.shape[1], labels[-1] + 1))
    for radius_idx, probe_idx, point_idx, in_radius in iter_neighbour_blocks(
        probes, points, radii
    ):
        for measure_idx, (weights, reducer) in enumerate(measures):
            output_idx = measure_idx * len(radii) + radius_idx
            if in_radius is not None and labels[-1] == 0 and reducer is np.add:
                aggregates[output_idx, probe_idx, 0] += in_radius @ weights[point_idx]
                continue
            block_labels = labels[point_idx]
            label_starts = np.flatnonzero(np.diff(block_labels, prepend=-1))
            block_weights = (
                weights[point_idx]
                if in_radius is None
                else in_radius * weights[point_idx]
            )
            block_idx = output_idx, probe_idx[:, None], block_labels[label_starts]
            aggregates[block_idx] = reducer(
                aggregates[block_idx],
                reducer.reduceat(block_weights, label_starts, axis=-1),
            )
    return np.moveaxis(aggregates, 0, -1)


def _encode_labels(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Encode each distinct combination of values in ``columns`` as a dense integer code."""
    codes = np.zeros(len(table), dtype=np.int64)
    for name in columns:
        values, value_codes = np.unique(table[name].to_numpy(), return_inverse=True)
        codes = np.unique(codes * len(values) + value_codes, return_inverse=True)[1]
    return codes.astype(np.int32)
