"""Transit network queries: route shapes, stops, stations and reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.dataset import TransitData
from kerbside.plans import network, routes, sessions, stops
from kerbside.scratch import checkpoint


def route_shape_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each route's shape into ordered points with cumulative distance.

    Shapes that are truncated, contain invalid characters or have out-of-range coordinates produce no rows.
    """
    return routes.decode_shape_points(TransitData(spark, data_dir).routes)


def route_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's declared length with its stop chain length and shape length.

    The stop chain connects stops that have coordinates by straight lines; ``widest_km`` is its longest link.
    """
    data = TransitData(spark, data_dir)
    return routes.compute_route_lengths(data.routes, data.stops)


def route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of routes that share segments and measure their overlap.

    Segments are directed. ``similarity`` is the Jaccard similarity of the two routes' segment sets.
    """
    return routes.compute_route_overlap(TransitData(spark, data_dir).routes)


def nearby_stop_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops within walking distance of each other, flagging likely duplicates by name.

    One row per pair of stops at most 300 m apart. Names are compared case-insensitively after trimming and
    Unicode normalisation.
    """
    return stops.find_nearby_pairs(TransitData(spark, data_dir).stops)


def station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bus bays, stops on opposite kerbs and duplicate stops into stations.

    One row per stop with coordinates. A station is a connected component over links of at most 50 m,
    identified by its minimum stop id.
    """
    return stops.cluster_stations(TransitData(spark, data_dir).stops)


def stop_position_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distance between each stop's listed position and where buses actually stop.

    Stationary positions are assigned to the nearest stop within 100 m, and each stop needs at least five.
    A drift near or above 30 m means that visits to the stop are being missed.
    """
    data = TransitData(spark, data_dir)
    return stops.compute_position_drift(
        data.tracked_steps.filter("state = 'standing'"), data.stops
    )


def unlisted_halts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations where in-service buses often stop but no stop is listed.

    A halt is a cluster of adjacent 0.0002-degree grid cells, each with at least five stationary positions
    more than 60 m from any stop. It is identified by its minimum cell.
    """
    data = TransitData(spark, data_dir)
    stationary_df = sessions.with_in_service(
        data.tracked_steps.filter("state = 'standing'"), data.sessions, "end_ms"
    )
    return stops.find_unlisted_halts(stationary_df.filter("in_service"), data.stops)


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the bus network.

    One row per listed or served stop. Each component is identified by its minimum stop id.
    """
    data = TransitData(spark, data_dir)
    return network.find_network_components(data.routes, data.stops)


def stop_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stop's network centrality using PageRank.

    Edges are segments, weighted by route count. Scores sum to 1 and are within 0.1% of their converged
    values.
    """
    return network.stop_importance(TransitData(spark, data_dir).routes)


def hub_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum boardings from each agency's best-served stop to every reachable stop.

    Passengers can travel forward on any agency's routes but cannot walk. The hub itself has 0 boardings.
    """
    return network.compute_min_boardings(TransitData(spark, data_dir).routes)


def hub_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest driving times from each agency's busiest stop over measured segments.

    Edge weights are median leg times, with no waiting or transfer cost. Unreachable stops are omitted.
    """
    data = TransitData(spark, data_dir)
    return network.compute_shortest_times(checkpoint(data.legs), data.routes)


def hub_earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest arrival at each stop, per day, for a passenger leaving each hub at 07:00.

    Uses rides that actually departed on that UTC date, assuming zero transfer time and no walking.
    """
    data = TransitData(spark, data_dir)
    data.rides = checkpoint(data.rides)
    return network.compute_earliest_arrivals(
        data.rides, network.find_busiest_hubs(data.legs, data.routes)
    )
