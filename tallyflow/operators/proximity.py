"""Radius and nearest-neighbour searches using equi-joins on grid cells.

Both sides have a non-null `place` (see `functions.geo`) and a `period` that must be equal. The
grid is 3D Cartesian, so it behaves the same at the antimeridian and near the poles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, floor, row_number, sequence

from tallyflow.functions.geo import to_cartesian, distance_m
from tallyflow.operators.frames import union_all
from tallyflow.operators.merge import unseen
from tallyflow.operators.skew import salted_join
from tallyflow.storage.workspace import materialize

POINTS_PER_CELL = 256

_AXIS_COLUMNS = ("_x", "_y", "_z")
_CELL_COLUMNS = ("_cell_x", "_cell_y", "_cell_z")
_RADIUS_GROWTH_FACTOR = 4


def compute_search_radii(
    points: DataFrame, radius_m: int, points_per_cell: int = POINTS_PER_CELL
) -> list[int]:
    """Return increasing radii up to `radius_m`, starting small enough for the densest cell.

    Searching a dense area at the full radius would approach a cross join. With an expanding
    search, most probes are resolved while the radius is still small.
    """
    cell_counts = (
        _with_grid_cell(points, radius_m).groupBy("period", *_CELL_COLUMNS).count()
    )
    max_density = cell_counts.agg(F.max("count")).first()[0] or 0
    radii = [radius_m]
    while max_density > points_per_cell and radii[0] >= _RADIUS_GROWTH_FACTOR:
        radii.insert(0, radii[0] // _RADIUS_GROWTH_FACTOR)
        max_density /= _RADIUS_GROWTH_FACTOR**2
    return radii


def join_within_radius(
    probes: DataFrame, points: DataFrame, radius_m: int, condition: Column | None = None
) -> DataFrame:
    """Join each probe to every point at most `radius_m` away, and add their `distance_m`."""
    padded_radius = _pad_radius(radius_m)
    probe_cells = probes.withColumns(
        dict(zip(_AXIS_COLUMNS, to_cartesian(col("place"))))
    )
    for axis, cell_col in zip(map(col, _AXIS_COLUMNS), _CELL_COLUMNS):
        cell_range = sequence(
            _cell_index(axis - padded_radius, radius_m),
            _cell_index(axis + padded_radius, radius_m),
        )
        probe_cells = probe_cells.withColumn(cell_col, explode(cell_range))
    probe_cells = probe_cells.withColumnsRenamed(
        {name: f"_probe{name}" for name in (*_AXIS_COLUMNS, "place")}
    )

    # Prefilter on chord length, which is cheap and never exceeds the great-circle distance.
    chord_squared = expr(
        " + ".join(f"pow({axis} - _probe{axis}, 2)" for axis in _AXIS_COLUMNS)
    )
    probe_cells = probe_cells.withColumn("_probe", F.hash(*probe_cells.columns))
    pairs = salted_join(
        probe_cells,
        _with_grid_cell(points, radius_m),
        ["period", *_CELL_COLUMNS],
        "_probe",
    )
    if condition is not None:
        pairs = pairs.filter(condition)
    output_columns = [
        name
        for name in dict.fromkeys(probes.columns + points.columns)
        if name != "place"
    ]
    return (
        pairs.filter(chord_squared <= padded_radius**2)
        .select(
            *output_columns,
            distance_m(col("_probeplace"), col("place")).alias("distance_m"),
        )
        .filter(col("distance_m") <= radius_m)
    )


def find_nearest_neighbours(
    probes: DataFrame,
    points: DataFrame,
    id_columns: tuple[str, str],
    k: int,
    radii: Sequence[int],
    condition: Column | None = None,
) -> DataFrame:
    """Return each probe's `k` nearest points within the last radius, with their `rank`.

    `id_columns` names the probe and point id columns. Ties go to the smaller point id. A probe
    with `k` points within one radius is resolved, so only the others are searched at the next.
    """
    probe_id_col, point_id_col = id_columns
    distance_window = Window.partitionBy(probe_id_col).orderBy(
        "distance_m", point_id_col
    )

    def find_top_k(pending_probes: DataFrame, radius_m: int) -> DataFrame:
        pairs = join_within_radius(pending_probes, points, radius_m, condition).select(
            *id_columns, "distance_m"
        )
        ranked_pairs = pairs.withColumn("rank", row_number().over(distance_window))
        return ranked_pairs.filter(col("rank") <= k)

    resolved_dfs = []
    for radius_m in radii[:-1]:
        neighbours = find_top_k(probes, radius_m).withColumn(
            "found", count("*").over(Window.partitionBy(probe_id_col))
        )
        resolved_dfs.append(
            materialize(neighbours.filter(col("found") == k).drop("found"))
        )
        probes = unseen(probes, resolved_dfs[-1], [probe_id_col])
    return union_all(*resolved_dfs, find_top_k(probes, radii[-1]))


def _pad_radius(radius_m: int) -> int:
    # Distances are rounded to metres, so a point slightly beyond the radius can still match.
    return radius_m + 1


def _cell_index(coordinate: Column, radius_m: int) -> Column:
    # The cell width is twice the padded radius, so a probe overlaps two cells per axis.
    return floor(coordinate / (2 * _pad_radius(radius_m)))


def _with_grid_cell(points: DataFrame, radius_m: int) -> DataFrame:
    cartesian_points = points.withColumns(
        dict(zip(_AXIS_COLUMNS, to_cartesian(col("place"))))
    )
    return cartesian_points.withColumns(
        {
            c: _cell_index(col(axis), radius_m)
            for c, axis in zip(_CELL_COLUMNS, _AXIS_COLUMNS)
        }
    )
