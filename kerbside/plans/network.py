"""Graph analysis of the route network: connected components, stop centrality and reachability from hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, row_number, struct, when

from kerbside.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    period_index,
    utc_date,
    utc_hour,
)
from kerbside.operators.components import connected_components
from kerbside.operators.line_search import search_lines
from kerbside.operators.pagerank import pagerank
from kerbside.plans.legs import SEGMENT_KEY, compute_median_times
from kerbside.plans.routes import (
    get_agencies,
    get_route_segments,
    get_served_stops,
    stop_pairs,
)
from kerbside.scratch import checkpoint


def find_network_components(routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Assign each listed or served stop to its connected component in the route network."""
    # Linking a route's stops to one anchor stop gives the same components as linking every pair.
    anchored = get_served_stops(routes).withColumn(
        "anchor", F.min("stop_id").over(Window.partitionBy("route_id"))
    )
    components = connected_components(
        anchored.selectExpr("anchor AS a", "stop_id AS b")
    )
    members = (
        anchored.selectExpr("stop_id", "int(stop_id = anchor) AS routes")
        .unionByName(
            stops.filter("stop_id IS NOT NULL").selectExpr("stop_id", "0 AS routes")
        )
        .groupBy("stop_id")
        .agg(F.sum("routes").alias("routes"))
        .join(components.toDF("stop_id", "component"), "stop_id", "left")
        .selectExpr("stop_id", "coalesce(component, stop_id) AS component_id", "routes")
    )
    sizes = members.groupBy("component_id").agg(
        count("*").alias("component_stops"), F.sum("routes").alias("component_routes")
    )
    return members.join(sizes, "component_id").select("stop_id", *sizes.columns)


def stop_importance(routes: DataFrame) -> DataFrame:
    """Compute each stop's in-degree, out-degree and PageRank, weighting PageRank edges by route count."""
    edges = checkpoint(
        get_route_segments(routes).groupBy(*SEGMENT_KEY).agg(count("*").alias("weight"))
    )
    degrees = (
        edges.selectExpr(
            "stack(2, destination, true, source, false) AS (node, incoming)"
        )
        .groupBy("node")
        .agg(
            expr("count_if(incoming) AS links_in"),
            expr("count_if(NOT incoming) AS links_out"),
        )
    )
    return pagerank(edges).join(degrees, "node").withColumnRenamed("node", "stop_id")


def find_hubs(stop_usage: DataFrame, routes: DataFrame) -> DataFrame:
    """Find each agency's ``hub``: its most frequent stop in ``stop_usage`` (route_id, stop_id), lowest ID on ties."""
    counts = (
        stop_usage.join(get_agencies(routes), "route_id")
        .groupBy("agency", "stop_id")
        .count()
    )
    return counts.groupBy("agency").agg(
        expr("min_by(stop_id, struct(-count, stop_id)) AS hub")
    )


def find_busiest_hubs(legs: DataFrame, routes: DataFrame) -> DataFrame:
    return find_hubs(legs.selectExpr("route_id", "source AS stop_id"), routes)


def compute_min_boardings(routes: DataFrame) -> DataFrame:
    """Compute the minimum number of boardings from each agency's best-served stop to every reachable stop."""
    origins = find_hubs(get_served_stops(routes), routes).selectExpr(
        "*", "hub AS stop_id", "0 AS cost"
    )
    edges = stop_pairs(routes, skip_blanks=True).withColumnsRenamed(
        {"route_id": "line", "seq_no": "position"}
    )
    reachable = search_lines(origins, edges, board="cost + 1", alight="fare")
    return reachable.selectExpr("agency", "hub", "stop_id", "int(cost) AS boardings")


def compute_shortest_times(legs: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute shortest driving times from each agency's busiest stop, weighting segments by median time.

    A line is a contiguous sequence of a route's measured segments. Costs are integer half-milliseconds,
    which represent any median exactly, so floating-point error cannot prevent the search from converging.
    """
    measured_segments = (
        stop_pairs(routes)
        .join(compute_median_times(legs), SEGMENT_KEY)
        .selectExpr("*", "bigint(2 * median_ms) AS length")
    )
    route_window = Window.partitionBy("route_id").orderBy("seq_no")
    edges = measured_segments.select(
        struct(
            "route_id",
            (col("seq_no") - row_number().over(route_window)).alias("stretch"),
        ).alias("line"),
        col("seq_no").alias("position"),
        *SEGMENT_KEY,
        "length",
        F.sum("length").over(route_window).alias("elapsed"),
    )
    origins = find_busiest_hubs(legs, routes).selectExpr(
        "*", "hub AS stop_id", "0 AS cost"
    )
    reachable = search_lines(
        origins, edges, board="cost - (elapsed - length)", alight="fare + elapsed"
    )
    return reachable.selectExpr(
        "agency", "hub", "stop_id", f"cost / {2 * MINUTE_MS} AS minutes"
    )


def compute_earliest_arrivals(
    rides: DataFrame, agency_hubs: DataFrame, departure_hour: int = 7
) -> DataFrame:
    """Compute the earliest arrival at each stop via observed rides, leaving a hub at ``departure_hour`` UTC.

    A line is a contiguous sequence of one bus's rides that depart within the same clock hour.
    """
    dated_rides = rides.withColumn("service_date", utc_date("departure_ms"))
    origins = agency_hubs.join(
        dated_rides.selectExpr("source AS hub", "service_date").distinct(), "hub"
    ).selectExpr(
        "agency",
        "service_date",
        "hub",
        "hub AS stop_id",
        f"unix_date(service_date) * {DAY_MS}L + {departure_hour * HOUR_MS} AS cost",
    )
    hour_window = Window.partitionBy("vehicle_no", "route_id", "hour_no").orderBy(
        "departure_ms"
    )
    continues_previous = lag("destination").over(hour_window).eqNullSafe(
        col("source")
    ) & (lag("arrival_ms").over(hour_window) <= col("departure_ms"))
    edges = (
        dated_rides.filter(utc_hour("departure_ms") >= departure_hour)
        .withColumn("hour_no", period_index("departure_ms", HOUR_MS))
        .withColumn("opened_ms", when(~continues_previous, col("departure_ms")))
        .withColumn(
            "line",
            struct(
                "vehicle_no",
                "route_id",
                F.max("opened_ms").over(hour_window).alias("opened_ms"),
            ),
        )
        .selectExpr(
            "service_date",
            "line",
            "departure_ms AS position",
            *SEGMENT_KEY,
            "arrival_ms",
        )
    )
    reachable = search_lines(
        origins,
        edges,
        "IF(cost <= position, 0, NULL)",
        "arrival_ms",
        scope=["service_date"],
    )
    return reachable.withColumnRenamed("cost", "arrival_ms")
