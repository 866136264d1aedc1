"""Road network jobs for route planning and traffic signal timing."""

from pyspark.sql import DataFrame, SparkSession

from civitally.operators.joins import join_dimension
from civitally.operators.rows import latest_per_key
from civitally.sources.scratch import materialize
from civitally.streaming import zones as zone_streams
from civitally.traffic import congestion, messages, routing, signals
from civitally.traffic.city import City
from civitally.traffic.zones import with_nearest_intersection

CENTRE = "IX_000000"


def fastest_routes(
    spark: SparkSession, data_dir: str, origin: str = CENTRE
) -> DataFrame:
    """Find the fastest route from an origin to every intersection under current traffic."""
    city = City(spark, data_dir)
    return routing.find_fastest_routes(
        city.readings(), city.intersections, origin, city.now
    )


def alternative_routes(
    spark: SparkSession, data_dir: str, origin: str = CENTRE
) -> DataFrame:
    """Find routes from an origin that avoid congested zones where possible."""
    city = City(spark, data_dir)
    return routing.find_least_congested_routes(
        city.active_alerts(), city.intersections, origin
    )


def route_directions(
    spark: SparkSession,
    data_dir: str,
    origin: str = CENTRE,
    destination: str | None = None,
    avoid_congestion: bool = False,
) -> DataFrame:
    """Return each step of the fastest route to a destination (by default, the farthest one).

    If ``avoid_congestion`` is set, use the route from ``alternative_routes`` instead.
    """
    if avoid_congestion:
        routes_df = alternative_routes(spark, data_dir, origin)
        cost_col = "length_m"
    else:
        routes_df = fastest_routes(spark, data_dir, origin)
        cost_col = "travel_seconds"
    return routing.get_route_directions(routes_df, destination, cost_col)


def app_route_suggestions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    destination: str = CENTRE,
) -> DataFrame:
    """Suggest a route to the destination for every app user, avoiding zones with active alerts.

    Each route starts at the intersection nearest to the user's latest position. Alerts come from
    the zone state in the output folder. Existing state is not modified; if none exists, the zone
    state stream is run first.
    """
    city = City(spark, data_dir)
    alerts_df = congestion.alerts(zone_streams.load_zone_state(city, output_dir))
    positions_df = messages.accepted(
        messages.parse_messages(city.messages, [messages.APP])
    )
    positions_df = positions_df.select("device_id", "ts", "message_id", "lat", "lon")
    latest_df = latest_per_key(positions_df, ["device_id"], ["ts", "message_id"])
    matched_df = with_nearest_intersection(latest_df, city.intersections).select(
        "device_id", "sensor_id"
    )
    users_df = materialize(matched_df.toDF("user_id", "start").dropna())
    steps_df = materialize(
        routing.find_least_congested_routes_to(
            alerts_df, city.intersections, destination, users_df
        )
    )
    return join_dimension(users_df, steps_df, ["start"], "inner").drop("start")


def signal_timing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a cycle length and green split for every intersection and hour of the week."""
    city = City(spark, data_dir)
    return signals.build_timing_plan(
        city.approach_counts, city.readings(), city.intersections
    )
