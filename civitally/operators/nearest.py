"""Exact nearest-site lookup within a radius, for batches and streams of positions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.functions import geo
from civitally.operators.joins import join_dimension, prune_dimension
from civitally.operators.rows import with_computed
from civitally.operators.sizing import fits_broadcast
from civitally.sources.scratch import materialize

CELL_CAPACITY = 64
# Overfull cells are subdivided by this factor along each axis, down to a few centimetres.
_SPLITS_PER_AXIS = 4
_MIN_EDGE_M = 0.05

_AXES = ["_x", "_y", "_z"]
_CELL_COLUMNS = ["_cell_x", "_cell_y", "_cell_z"]


class NearestSiteIndex:
    """Multi-level 3D grid index that stores the nearest-site candidates for each cubic cell.

    A lookup is an equi-join on the cell followed by a minimum over its candidate list, so points
    are never exploded or regrouped. Sites that cannot be nearest anywhere in a cell are pruned,
    and dense cells are subdivided. This keeps the candidate lists short and the result exact.
    """

    def __init__(
        self, sites: DataFrame, radius_m: float, cell_capacity: int = CELL_CAPACITY
    ):
        """Index ``sites`` (``lat``, ``lon``, struct ``site``); ties go to the lowest ``site``."""
        self._radius_m = radius_m
        self._levels: list[tuple[float, DataFrame]] = []

        edge_m = radius_m / 2
        site_cells = (
            _with_cartesian_coords(
                sites.groupBy("lat", "lon").agg(F.min("site").alias("site"))
            )
            .dropna(subset=_AXES)
            .withColumns(_cell_indices(edge_m))
            .select(F.struct("site", *_AXES).alias("_place"), *_CELL_COLUMNS)
        )
        candidates = self._in_reach(site_cells, edge_m, scale=1, steps=range(-2, 3))
        while edge_m > _MIN_EDGE_M:
            overfull_cells = materialize(
                _find_overfull_cells(candidates, edge_m, cell_capacity)
            )
            if overfull_cells.isEmpty():
                break
            flagged = join_dimension(candidates, overfull_cells, _CELL_COLUMNS)
            self._add_level(edge_m, flagged.filter(F.col("_rival").isNull()))
            pruned = flagged.filter(_can_be_nearest(F.col("_place"), edge_m))
            edge_m /= _SPLITS_PER_AXIS
            subdivided = self._in_reach(
                pruned, edge_m, scale=_SPLITS_PER_AXIS, steps=range(_SPLITS_PER_AXIS)
            )
            candidates = subdivided.filter(_can_be_nearest(F.col("_place"), edge_m))
            candidates = materialize(candidates.drop("_rival"))
        self._add_level(edge_m, candidates)

    def attach(self, points: DataFrame, few: bool = False) -> DataFrame:
        """Add the nearest ``site`` and its ``distance_m`` for each point's ``lat`` and ``lon``.

        Both are null if no site is within the radius. Set ``few`` for small inputs, such as a
        micro-batch, to prune the index to the cells they occupy before joining.
        """
        if not points.isStreaming and not all(
            fits_broadcast(cells) for _, cells in self._levels
        ):
            # The points are read twice: once to detect skewed cells and once for the join.
            points = materialize(points)
        joined = _with_cartesian_coords(points).withColumn("_candidates", F.lit(None))
        for edge_m, cells in self._levels:
            if few:
                cells = prune_dimension(
                    cells,
                    _with_cartesian_coords(points).withColumns(_cell_indices(edge_m)),
                    _CELL_COLUMNS,
                )
            joined = join_dimension(
                joined.withColumns(_cell_indices(edge_m)), cells, _CELL_COLUMNS
            )
            joined = joined.withColumn(
                "_candidates", F.coalesce("_listed", "_candidates")
            )
            joined = joined.drop("_listed")

        def chord_length(candidate: Column) -> Column:
            return F.sqrt(
                _squared_length([candidate[axis] - F.col(axis) for axis in _AXES])
            )

        def distance_sort_key(candidate: Column) -> Column:
            # Round to whole micrometres so that floating-point noise does not break ties.
            return F.struct(
                F.rint(chord_length(candidate) * 1e6), candidate.alias("place")
            )

        nearest = F.array_min(F.transform("_candidates", distance_sort_key))["place"]
        distance_m = geo.arc_length(chord_length(F.col("_nearest")))
        within_radius = distance_m <= self._radius_m
        return with_computed(joined, _nearest=nearest).select(
            *points.columns,
            F.when(within_radius, F.col("_nearest.site")).alias("site"),
            F.when(within_radius, distance_m).alias("distance_m"),
        )

    def _add_level(self, edge_m: float, candidates: DataFrame) -> None:
        """Materialize an index level with a pruned candidate list per cell.

        ``candidates`` must have no overfull cells, unless the minimum cell size has been reached.
        """
        cells = candidates.groupBy(*_CELL_COLUMNS).agg(
            F.collect_list("_place").alias("_all"), _rival(edge_m)
        )
        pruned = F.filter("_all", lambda candidate: _can_be_nearest(candidate, edge_m))
        self._levels.append(
            (edge_m, materialize(cells.select(*_CELL_COLUMNS, pruned.alias("_listed"))))
        )

    def _in_reach(
        self, candidates: DataFrame, edge_m: float, scale: int, steps: range
    ) -> DataFrame:
        """Replicate each site to the surface cells ``scale * cell + step`` within the radius."""
        for col_name in _CELL_COLUMNS:
            cells = F.sequence(
                F.col(col_name) * scale + steps[0], F.col(col_name) * scale + steps[-1]
            )
            candidates = candidates.withColumn(col_name, F.explode(cells))
        offsets = _offset_from_centre(F.col("_place"), edge_m)
        axis_distances = [
            F.greatest(F.abs(offset) - edge_m / 2, F.lit(0.0)) for offset in offsets
        ]
        altitude = F.sqrt(_squared_length(_cell_centre(edge_m))) - geo.EARTH_RADIUS_M
        on_surface = F.abs(altitude) <= edge_m * math.sqrt(3) / 2
        return candidates.filter(
            on_surface & (_squared_length(axis_distances) <= self._radius_m**2)
        )


def _find_overfull_cells(
    candidates: DataFrame, edge_m: float, capacity: int
) -> DataFrame:
    """Return the cells over capacity, each with the site nearest its centre as ``_rival``."""
    cells = candidates.groupBy(*_CELL_COLUMNS).agg(
        F.count("*").alias("sites"), _rival(edge_m)
    )
    return cells.filter(F.col("sites") > capacity).drop("sites")


def _rival(edge_m: float) -> Column:
    """Build the ``_rival`` aggregate, which selects the site nearest to a cell's centre."""
    return F.min_by(
        "_place", _squared_length(_offset_from_centre(F.col("_place"), edge_m))
    ).alias("_rival")


def _can_be_nearest(candidate: Column, edge_m: float) -> Column:
    """Check whether the candidate is at least as close as ``_rival`` to some point in the cell.

    The tolerance is one micrometre. The difference of their squared distances is linear in the
    position, so its minimum is at a corner of the cell.
    """
    reference = F.col("_rival")
    candidate_dist_sq, reference_dist_sq = (
        _squared_length(_offset_from_centre(site, edge_m))
        for site in (candidate, reference)
    )
    max_corner_gain = edge_m * sum(
        F.abs(candidate[axis] - reference[axis]) for axis in _AXES
    )
    return candidate_dist_sq - reference_dist_sq - max_corner_gain <= 2e-6 * (
        F.sqrt(candidate_dist_sq) + edge_m
    )


def _with_cartesian_coords(df: DataFrame) -> DataFrame:
    lat, lon = F.col("lat"), F.col("lon")
    coords = [
        F.when(geo.is_valid_position(lat, lon), coord)
        for coord in geo.to_cartesian(lat, lon)
    ]
    return with_computed(df, **dict(zip(_AXES, coords)))


def _cell_indices(edge_m: float) -> dict[str, Column]:
    return {
        col_name: F.floor(F.col(axis) / edge_m)
        for col_name, axis in zip(_CELL_COLUMNS, _AXES)
    }


def _cell_centre(edge_m: float) -> list[Column]:
    return [(F.col(col_name) + 0.5) * edge_m for col_name in _CELL_COLUMNS]


def _offset_from_centre(site: Column, edge_m: float) -> list[Column]:
    return [site[axis] - centre for axis, centre in zip(_AXES, _cell_centre(edge_m))]


def _squared_length(vector: list[Column]) -> Column:
    x, y, z = vector
    return x * x + y * y + z * z
