"""Shortest-path routing over the road network under current traffic conditions."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.functions import geo
from civitally.operators.joins import join_dimension
from civitally.operators.ordering import with_row_number
from civitally.operators.paths import get_path_to, backtrack_paths, shortest_paths
from civitally.sources.scratch import materialize
from civitally.traffic.zones import UNKNOWN_ZONE

SPEED_LOOKBACK = timedelta(minutes=15)
DEFAULT_SPEED_KMH = 30.0
MIN_SPEED_KMH = 5.0
_MPS_TO_KMH = 3.6
_ROUTE_COLUMN_MAP = {"node": "sensor_id", "previous": "previous_sensor_id"}


def build_road_network(intersections: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges (``source``, ``target``, ``length_m``) in both directions for each valid road.

    ``nodes`` has one row per registered ``sensor_id``; its other columns are attached as the
    structs ``at_source`` and ``at_target``.
    """
    roads = intersections.select("sensor_id", F.inline("roads")).filter(
        F.col("length_m") > 0
    )
    directions = [
        F.struct(F.col(source).alias("source"), F.col(target).alias("target"))
        for source, target in (
            ("sensor_id", "to_sensor_id"),
            ("to_sensor_id", "sensor_id"),
        )
    ]
    edges = roads.select(F.inline(F.array(*directions)), "length_m")
    node_attrs = F.struct(*[name for name in nodes.columns if name != "sensor_id"])
    for endpoint in ("source", "target"):
        node_lookup = nodes.select(
            F.col("sensor_id").alias(endpoint), node_attrs.alias(f"at_{endpoint}")
        )
        edges = join_dimension(edges, node_lookup, [endpoint], "inner")
    return edges


def find_fastest_routes(
    readings: DataFrame, intersections: DataFrame, origin: str, now: datetime
) -> DataFrame:
    """Return the minimum ``travel_seconds`` and the predecessor for each reachable intersection.

    The speed at an intersection is its recent mean speed, falling back to its speed limit.
    """
    recent = readings.filter(F.col("ts") >= now - SPEED_LOOKBACK)
    measured_speeds = recent.groupBy("sensor_id").agg(
        F.avg("avg_speed_kmh").alias("measured")
    )
    speed = F.coalesce("measured", "speed_limit_kmh", F.lit(DEFAULT_SPEED_KMH))
    nodes = intersections.join(measured_speeds, "sensor_id", "left").select(
        "sensor_id",
        _locality_key(),
        F.greatest(speed, F.lit(MIN_SPEED_KMH)).alias("speed"),
    )
    mean_speed = (F.col("at_source.speed") + F.col("at_target.speed")) / 2
    travel_seconds = _MPS_TO_KMH * F.col("length_m") / mean_speed
    routes = _find_best_routes(
        intersections, nodes, origin, penalty=F.lit(0), cost=travel_seconds
    )
    return routes.select(
        "sensor_id", F.col("cost").alias("travel_seconds"), "previous_sensor_id"
    )


def find_least_congested_routes(
    active_alerts: DataFrame, intersections: DataFrame, origin: str
) -> DataFrame:
    """Find routes entering the fewest intersections in alerting zones, breaking ties by length."""
    nodes = _with_congestion_flag(intersections, active_alerts)
    routes = _find_best_routes(
        intersections,
        nodes,
        origin,
        penalty=F.col("at_target.congested"),
        cost=F.col("length_m"),
    )
    return routes.select(
        "sensor_id",
        F.col("penalty").alias("congested_stops"),
        F.col("cost").cast("bigint").alias("length_m"),
        "previous_sensor_id",
    )


def find_least_congested_routes_to(
    active_alerts: DataFrame,
    intersections: DataFrame,
    destination: str,
    origins: DataFrame,
) -> DataFrame:
    """Return the stops on the least congested route from each ``start``, with running totals.

    A single reverse search from ``destination`` covers all origins. Ties are broken by choosing the
    lowest ``sensor_id`` as the next stop.
    """
    nodes = materialize(_with_congestion_flag(intersections, active_alerts))
    reversed_edges = materialize(
        _build_weighted_edges(
            intersections,
            nodes,
            penalty=F.col("at_source.congested"),
            cost=F.col("length_m"),
        )
    )
    path_costs = shortest_paths(reversed_edges, _select_node(nodes, destination))

    def with_remaining_cost(df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        """Add the remaining penalty and cost from ``node_col`` to the destination."""
        remaining = path_costs.select(
            F.col("node").alias(node_col), F.struct("penalty", "cost").alias(output_col)
        )
        return join_dimension(df, remaining, [node_col], "inner")

    def get_delta(metric: str) -> Column:
        return F.col("before")[metric] - F.col("after")[metric]

    candidate_edges = with_remaining_cost(
        with_remaining_cost(reversed_edges, "target", "before"), "source", "after"
    )
    next_stops = materialize(
        candidate_edges.filter(
            (get_delta("penalty") == F.col("penalty"))
            & (get_delta("cost") == F.col("cost"))
        )
        .groupBy(F.col("target").alias("node"))
        .agg(F.min("source").alias("previous"))
    )
    stops = backtrack_paths(
        next_stops, origins.select(F.col("start").alias("node")).distinct()
    )
    return with_remaining_cost(
        with_remaining_cost(stops, "end", "before"), "node", "after"
    ).select(
        F.col("end").alias("start"),
        F.col("steps").alias("stop_number"),
        F.col("node").alias("sensor_id"),
        get_delta("penalty").alias("congested_stops"),
        get_delta("cost").cast("bigint").alias("length_m"),
    )


def get_route_directions(
    routes: DataFrame, destination: str | None, distance_col: str
) -> DataFrame:
    """Return the numbered stops to ``destination``, given the fastest or least congested routes.

    If ``destination`` is None, the intersection with the largest ``distance_col`` value is used.
    An unreachable destination returns no rows.
    """
    path_tree = routes.withColumnsRenamed(
        {route_col: graph_col for graph_col, route_col in _ROUTE_COLUMN_MAP.items()}
    )
    if destination is None:
        last_stop = path_tree.orderBy(F.desc(distance_col), "node").limit(1)
    else:
        last_stop = path_tree.filter(F.col("node") == destination)
    stops = get_path_to(path_tree, last_stop).withColumnsRenamed(_ROUTE_COLUMN_MAP)
    return with_row_number(stops, [distance_col], "stop_number")


def _with_congestion_flag(
    intersections: DataFrame, active_alerts: DataFrame
) -> DataFrame:
    zone_alerts = active_alerts.filter(F.col("zone_id") != UNKNOWN_ZONE).select(
        "zone_id", "alert_level"
    )
    joined = join_dimension(intersections, materialize(zone_alerts), ["zone_id"])
    return joined.select(
        "sensor_id", _locality_key(), F.isnotnull("alert_level").alias("congested")
    )


def _find_best_routes(
    intersections: DataFrame,
    nodes: DataFrame,
    origin: str,
    penalty: Column,
    cost: Column,
) -> DataFrame:
    nodes = materialize(nodes)
    edges = _build_weighted_edges(intersections, nodes, penalty, cost)
    return shortest_paths(edges, _select_node(nodes, origin)).withColumnsRenamed(
        _ROUTE_COLUMN_MAP
    )


def _build_weighted_edges(
    intersections: DataFrame, nodes: DataFrame, penalty: Column, cost: Column
) -> DataFrame:
    return build_road_network(intersections, nodes).select(
        "source",
        "target",
        penalty.cast("bigint").alias("penalty"),
        cost.cast("double").alias("cost"),
        F.coalesce("at_source.locality", "at_target.locality").alias("locality"),
    )


def _select_node(nodes: DataFrame, sensor_id: str) -> DataFrame:
    return nodes.select(F.col("sensor_id").alias("node")).filter(
        F.col("node") == sensor_id
    )


def _locality_key() -> Column:
    return geo.z_order(F.col("lat"), F.col("lon")).alias("locality")
