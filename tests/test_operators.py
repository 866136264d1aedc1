"""Test the generic operators against brute-force results on skewed data and edge cases."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from civitally.functions.geo import EARTH_RADIUS_M
from civitally.operators import paths
from civitally.operators.joins import HotKeySalter, join_dimension
from civitally.operators.nearest import NearestSiteIndex
from civitally.operators.ordering import (
    sort_with_salt,
    with_descending_rank,
    with_row_number,
    with_running_total,
)
from civitally.operators.paths import get_path_to, shortest_paths
from civitally.operators.quantiles import exact_quantile
from civitally.operators.sizing import fits_broadcast, spread
from civitally.session import configured
from civitally.sources.scratch import materialize
from civitally.sources.tables import from_rows
from tests.support import assert_same_rows, at, rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame skewed to one group and one value, with null keys and null/NaN values."""
    rng = random.Random(2)
    values = [None, math.nan, 1.0, 2.0, 7.5] + [3.0] * 8
    groups = [None, "a", "z"] + ["hot"] * 7
    records = [(i, rng.choice(groups), rng.choice(values)) for i in range(2_000)]
    return from_rows(spark, records, "id bigint, grp string, value double")


def test_rank_matches_window_function(skewed, any_size):
    expected = F.rank().over(Window.partitionBy("grp").orderBy(F.desc("value")))
    ranked = with_descending_rank(skewed, ["grp"], "value", "rank")
    assert_same_rows(ranked, skewed.withColumn("rank", expected))


def test_row_numbers_are_consecutive_in_sort_order(skewed, any_size):
    order = [F.desc("value"), "grp", "id"]
    numbered = rows(with_row_number(skewed, order, "position").select("position", "id"))
    assert numbered == list(
        enumerate([row.id for row in skewed.orderBy(*order).collect()], 1)
    )


def test_sort_distributes_duplicate_keys_across_partitions(spark, as_if_large):
    df = spark.range(8_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 4000, id) AS value"
    )
    expected = sorted(row.value for row in df.collect())
    for sorted_df in (
        sort_with_salt(df, "value"),
        with_row_number(df, ["value"], "position"),
    ):
        values, partition_ids = zip(
            *rows(sorted_df.select("value", F.spark_partition_id()))
        )
        assert list(values) == expected
        assert max(Counter(partition_ids).values()) < 2_000


def test_running_total_accumulates_across_partitions(skewed, as_if_large):
    window = Window.partitionBy("grp")
    expected = skewed.select(
        "*", F.sum("id").over(window.orderBy("id")), F.sum("id").over(window)
    )
    assert_same_rows(with_running_total(skewed, ["grp"], "id", "id"), expected)


def test_row_number_and_rank_handle_empty_input(skewed):
    empty_df = skewed.filter("id < 0")
    assert with_row_number(empty_df, ["id"], "position").isEmpty()
    assert with_descending_rank(empty_df, [], "value", "rank").isEmpty()


def test_exact_quantile_interpolates_like_numpy(spark, as_if_large):
    rng = random.Random(3)
    groups = {
        "spread": [rng.random() for _ in range(1_500)],
        "tied": [float(rng.randint(1, 4)) for _ in range(41)],
        "pair": [1.0, 3.0],
        "single": [9.0],
    }
    records = [(name, value) for name, values in groups.items() for value in values]
    counts = (
        from_rows(spark, records, "grp string, value double")
        .groupBy("grp", "value")
        .count()
    )
    assert_same_rows(
        exact_quantile(counts, ["grp"], "value", 0.95),
        [
            (name, len(values), float(np.quantile(values, 0.95)))
            for name, values in groups.items()
        ],
    )


def test_join_dimension_matches_left_join(spark, skewed, any_size):
    dim_df = from_rows(
        spark, [("hot", 1), ("a", 2), ("unused", 3), (None, 4)], "grp string, n int"
    )
    assert_same_rows(
        join_dimension(skewed, dim_df, ["grp"]), skewed.join(dim_df, "grp", "left")
    )


def test_fits_broadcast_respects_session_threshold(spark, skewed):
    assert fits_broadcast(skewed)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert not fits_broadcast(skewed)


def test_only_inputs_with_few_splits_are_repartitioned(spark):
    def is_repartitioned(df):
        return spread(df, "id") is not df

    single_file_df = materialize(
        spark.range(100_000, numPartitions=1).select("id", F.hash("id"))
    )
    assert is_repartitioned(single_file_df) == (
        spark.sparkContext.defaultParallelism > 1
    )
    assert spread(single_file_df, "id").count() == 100_000
    assert not is_repartitioned(spark.range(10))
    assert not is_repartitioned(spark.range(10**12))


def test_only_hot_keys_are_salted(spark, skewed):
    salter = HotKeySalter(skewed.repartition(8, "id"), ["grp"], rows_per_shard=400)
    replicated = salter.replicate(from_rows(spark, [("hot",), ("a",)], "grp string"))
    assert Counter(row.grp for row in replicated.collect()) == {"hot": 4, "a": 1}
    assert (
        salter.facts.groupBy(*salter.join_key).count().agg(F.max("count")).first()[0]
        < 450
    )
    expected_count = skewed.filter(F.col("grp").isin("hot", "a")).count()
    assert salter.facts.join(replicated, salter.join_key).count() == expected_count


def test_streaming_join_replicates_only_historical_hot_keys(
    spark, tmp_path, as_if_large
):
    source = str(tmp_path / "source")
    sink = str(tmp_path / "sink")
    sensor = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000).alias("sensor")
    )
    spark.range(30_000, numPartitions=8).select("id", sensor).write.parquet(source)
    history = spark.read.parquet(source)
    dim_df = spark.range(4_000).select(
        F.col("id").alias("sensor"), (-F.col("id")).alias("zone")
    )
    stream = spark.readStream.schema(history.schema).parquet(source)
    joined = join_dimension(stream, dim_df, ["sensor"], history=history)
    writer = joined.writeStream.trigger(availableNow=True)
    query = writer.start(
        sink, "parquet", checkpointLocation=str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    assert_same_rows(spark.read.parquet(sink), history.join(dim_df, "sensor", "left"))

    plan_nodes = [query._jsq.streamingQuery().lastExecution().executedPlan()]
    for node in plan_nodes:
        if "AdaptiveSparkPlan" in node.nodeName():
            plan_nodes.append(node.executedPlan())
        elif "QueryStage" in node.nodeName():
            plan_nodes.append(node.plan())
        plan_nodes += [node.children().apply(i) for i in range(node.children().size())]
    (generate_node,) = [node for node in plan_nodes if node.nodeName() == "Generate"]
    # The hot key has a third of the rows, so it needs three of the eight tasks: two extra replicas.
    assert generate_node.metrics().apply("numOutputRows").value() == 4_000 + 2


def haversine(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    sin_half_dlat = math.sin((lat_a - lat_b) / 2)
    sin_half_dlon = math.sin((lon_a - lon_b) / 2)
    half_chord = math.sqrt(
        sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_M * math.asin(half_chord)


def test_nearest_site_handles_dense_clusters_pole_and_antimeridian(spark):
    rng = random.Random(6)

    def generate_coords(count, max_offset):
        coords = []
        for _ in range(count):
            dlat = rng.uniform(-max_offset, max_offset)
            dlon = rng.uniform(-max_offset, max_offset)
            coords += [(45 + dlat, 9 + dlon), (10 + dlat, (dlon + 360) % 360 - 180)]
            coords.append((90 - abs(dlat), rng.uniform(-180, 180)))
        return coords

    coords = [
        *generate_coords(5, 0.008),
        *generate_coords(150, 0.0004),
        (45.02, 9.0),
        (45.02, 9.0),
    ]
    sites = [(*coord, (f"s{i:03}",)) for i, coord in enumerate(coords)]
    points = [
        *generate_coords(60, 0.014),
        *generate_coords(60, 0.0006),
        (45.02, 9.0001),
    ]

    def find_nearest(point):
        distance_m, site_id = min(
            (haversine(point, site[:2]), site[2][0]) for site in sites
        )
        return (site_id, round(distance_m, 3)) if distance_m <= 500 else (None, None)

    invalid = [(None, 9.0), (math.nan, 9.0), (405.0, 9.0)]
    records = [*sites, *[(*coord, ("invalid",)) for coord in invalid]]
    schema = "lat double, lon double, site struct<id string>"
    index = NearestSiteIndex(from_rows(spark, records, schema), 500)
    result = index.attach(from_rows(spark, points + invalid, "lat double, lon double"))
    assert_same_rows(
        result.select("lat", "lon", "site.id", F.round("distance_m", 3)),
        [(*point, *find_nearest(point)) for point in points]
        + [(*coord, None, None) for coord in invalid],
    )


def test_shortest_paths_match_bellman_ford(spark):
    rng = random.Random(7)
    pairs = [(i, i + step) for i in range(90) for step in (1, 9)] + [
        (0, i) for i in range(20, 80)
    ]
    edges = [
        (f"n{a}", f"n{b}", int(b % 7 == 3), rng.uniform(1, 9) * abs(a - b), a)
        for pair in [*pairs, (5, 5), (500, 501)]
        for a, b in (pair, pair[::-1])
    ]
    distances = {"n40": (0, 0.0)}
    for _ in range(100):
        for source, target, penalty, cost, _ in edges:
            if source in distances:
                candidate = (
                    distances[source][0] + penalty,
                    distances[source][1] + cost,
                )
                distances[target] = min(distances.get(target, candidate), candidate)

    schema = (
        "source string, target string, penalty bigint, cost double, locality bigint"
    )
    origins = from_rows(spark, [("n40",)], "node string")
    result = rows(
        shortest_paths(from_rows(spark, edges, schema), origins, block_edges=50)
    )
    assert_same_rows(
        [row[:3] for row in result],
        [(node, *total) for node, total in distances.items()],
    )
    for node, _, cost, previous in result:
        weights = [edge[3] for edge in edges if edge[:2] == (previous, node)]
        assert node == "n40" or any(
            math.isclose(distances[previous][1] + w, cost) for w in weights
        )


@pytest.mark.parametrize("depth", [0, 8, 11])
def test_path_traces_back_to_origin_and_excludes_branches(spark, depth):
    main_path = [(f"n{i}", f"n{i - 1}" if i else None) for i in range(13)]
    branches = [(f"side{i}", f"n{i}") for i in range(13)]
    predecessors = from_rows(
        spark, main_path + branches, "node string, previous string"
    )
    destination = from_rows(spark, [(f"n{depth}",)], "node string")
    assert_same_rows(get_path_to(predecessors, destination), main_path[: depth + 1])


def test_shortest_paths_iteration_writes_labels_only_for_active_blocks(
    spark, monkeypatch
):
    row_counts = []
    original_materialize = paths.materialize

    def materialize_and_count(df):
        materialized = original_materialize(df)
        if "offered" in df.columns:
            row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(paths, "materialize", materialize_and_count)
    edges = [(f"n{i}", f"n{i + 1}", 0, 1.0, i) for i in range(50)]
    schema = (
        "source string, target string, penalty bigint, cost double, locality bigint"
    )
    origins = from_rows(spark, [("n0",)], "node string")
    assert (
        shortest_paths(from_rows(spark, edges, schema), origins, block_edges=10).count()
        == 51
    )
    assert len(row_counts) == 5 and max(row_counts) <= 12
