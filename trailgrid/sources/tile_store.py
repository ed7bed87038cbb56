"""Parquet store of fixes partitioned by spatial tile, so range queries can prune partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from trailgrid.functions.clock import month_index
from trailgrid.functions.geometry import (
    Point,
    bounding_rect,
    in_box,
    in_circle,
    rect_from_columns,
    rect_from_point,
    rect_from_box,
    min_squared_distance,
)
from trailgrid.model import FIX_COLUMNS, FIX_SCHEMA, Box, Circle
from trailgrid.operators.cleaning import (
    build_time_range_filter,
    deduplicate_fixes,
    get_new_fixes,
)
from trailgrid.operators.tiling import Tiling, fit_tiling, compute_tile_bounds
from trailgrid.session import create_local_dataframe
from trailgrid.sources.ledger import CommitLog
from trailgrid.sources.scratch import materialize

_TILED_SCHEMA = StructType([*FIX_SCHEMA, StructField("tile_id", IntegerType())])
_TILE_BOUNDARIES_SCHEMA = "x_cuts array<double>, y_cuts array<array<double>>"


class TileStore:
    """A tile-partitioned store of fixes that any session can open given only its ``path``.

    Each commit log entry holds the ``fixes`` it added, partitioned by tile, and a snapshot of the
    updated ``tiles`` table. The first entry also stores the tile boundaries in ``borders``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._ledger = CommitLog(spark, path)

    def exists(self) -> bool:
        return bool(self._ledger.entries())

    def create(
        self,
        fixes: DataFrame,
        columns: int = 8,
        rows: int = 8,
        keep_repeats: bool = True,
    ) -> None:
        """Fit ``columns * rows`` tiles to the fixes that have coordinates and store those fixes."""
        tiling = fit_tiling(fixes, columns, rows)
        fixes = fixes if keep_repeats else deduplicate_fixes(fixes)
        with self._ledger.writing(0) as commit_dir:
            boundaries = create_local_dataframe(
                self._spark, [(tiling.x_cuts, tiling.y_cuts)], _TILE_BOUNDARIES_SCHEMA
            )
            boundaries.write.parquet(f"{commit_dir}/borders")
            self._write_fixes(tiling.label(fixes), commit_dir, entry=0).write.parquet(
                f"{commit_dir}/tiles"
            )

    def append(self, fixes: DataFrame) -> None:
        """Atomically append the fixes that have coordinates and are not already stored.

        The duplicate check scans only the tiles and time range covered by the incoming fixes.
        No tile is rewritten.
        """
        tiling = Tiling(*self._ledger.read("borders", [0]).first())
        incoming_fixes = materialize(tiling.label(fixes.select(*FIX_COLUMNS)))
        tile_ids = [
            row.tile_id for row in incoming_fixes.select("tile_id").distinct().collect()
        ]
        stored_fixes = self._read_tiles(F.col("tile_id").isin(tile_ids))
        new_fixes = get_new_fixes(
            incoming_fixes, stored_fixes.filter(build_time_range_filter(incoming_fixes))
        )

        entry = self._ledger.next_entry()
        with self._ledger.writing(entry) as commit_dir:
            new_tile_stats = self._write_fixes(
                tiling.label(new_fixes), commit_dir, entry
            )
            tiles = (
                new_tile_stats.unionByName(self._ledger.latest("tiles"))
                .groupBy("tile_id")
                .agg(
                    *bounding_rect(rect_from_columns()),
                    F.sum("n").alias("n"),
                    F.flatten(F.collect_list("entries")).alias("entries"),
                )
            )
            tiles.write.parquet(f"{commit_dir}/tiles")

    def tiles(self) -> DataFrame:
        """Return the bounding rectangle and row count ``n`` of each non-empty tile."""
        return self._ledger.latest("tiles").drop("entries")

    def read_box(self, box: Box) -> DataFrame:
        return self._read_tiles(rect_from_columns().meets(rect_from_box(box))).filter(
            in_box(box)
        )

    def read_circle(self, circle: Circle) -> DataFrame:
        centre = rect_from_point(Point(F.lit(circle.x), F.lit(circle.y)))
        intersects = (
            min_squared_distance(rect_from_columns(), centre)
            <= circle.radius * circle.radius
        )
        return self._read_tiles(intersects).filter(in_circle(circle))

    def _read_tiles(self, predicate: Column) -> DataFrame:
        tiles = (
            self._ledger.latest("tiles")
            .filter(predicate)
            .select("tile_id", "entries")
            .collect()
        )
        partition_paths = [
            f"{self._ledger.folder(entry)}/fixes/tile_id={tile.tile_id}"
            for tile in tiles
            for entry in tile.entries
        ]
        if not partition_paths:
            return create_local_dataframe(self._spark, [], FIX_SCHEMA)
        return self._spark.read.schema(FIX_SCHEMA).parquet(*partition_paths)

    def _write_fixes(
        self, tiled_fixes: DataFrame, commit_dir: str, entry: int
    ) -> DataFrame:
        """Write the fixes and return per-tile statistics computed from the written files."""
        # Rebalancing splits large tiles across tasks. Sorting enables data skipping on time and x.
        clustered_fixes = tiled_fixes.hint("rebalance", "tile_id")
        clustered_fixes = clustered_fixes.sortWithinPartitions(
            "tile_id", month_index(), "x"
        )
        writer = clustered_fixes.select(*_TILED_SCHEMA.names).write
        writer.partitionBy("tile_id").parquet(f"{commit_dir}/fixes")
        written_fixes = self._spark.read.schema(_TILED_SCHEMA).parquet(
            f"{commit_dir}/fixes"
        )
        return compute_tile_bounds(written_fixes).withColumn(
            "entries", F.array(F.lit(entry))
        )
