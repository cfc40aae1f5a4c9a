"""Classify a session's route from its GPS track.

A track is represented as a set of features, each a grid cell paired with the compass heading in which
it was driven. A route's profile holds the fraction of its sessions with each feature, and a session is
assigned the route with the highest cosine similarity. Only routes that share a feature with the session
are candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from kerbside.operators import grid
from kerbside.plans.sessions import SESSION_KEY, compute_ping_coverage
from kerbside.sources.warehouse import Warehouse

_CELL_KM = 0.2
# Features below this frequency come from detours and mislabelled sessions.
_MIN_SHARE = 0.05
_PROFILES = "route_classifier/profiles"
_HABITS = "route_classifier/habits"


def tracked_sessions(
    sessions: DataFrame, fixes: DataFrame, min_fixes: int = 10
) -> DataFrame:
    """Return the sessions with enough GPS fixes to be classified."""
    return (
        compute_ping_coverage(sessions, fixes)
        .filter(col("fixes") >= min_fixes)
        .select(*SESSION_KEY, "routeid")
    )


def extract_track_features(steps: DataFrame) -> DataFrame:
    """Return the distinct (``cell``, ``heading``) pairs of each session's moving steps."""
    bearing = "atan2((longitude - previous.longitude) * cos(radians(latitude)), latitude - previous.latitude)"
    return (
        steps.filter("state = 'moving'")
        .select(
            *SESSION_KEY,
            grid.cell_of("latitude", "longitude", _CELL_KM).alias("cell"),
            expr(f"pmod(int(rint({bearing} / (pi() / 2))), 4) AS heading"),
        )
        .distinct()
    )


def train(
    warehouse: Warehouse, labelled_sessions: DataFrame, features: DataFrame
) -> None:
    """Store the route profiles of ``labelled_sessions``, and how often each bus ran each route."""
    session_counts = labelled_sessions.groupBy("routeid").agg(
        count("*").alias("sessions")
    )
    frequent_features = (
        features.join(labelled_sessions, SESSION_KEY)
        .groupBy("routeid", "cell", "heading")
        .agg(count("*").alias("seen"))
        .join(session_counts, "routeid")
        .filter(f"seen >= {_MIN_SHARE} * sessions")
        .selectExpr("routeid", "cell", "heading", "1000 * seen div sessions AS share")
    )
    # Integer weights keep scores deterministic regardless of summation order.
    l2_norms = frequent_features.groupBy("routeid").agg(
        expr("sqrt(sum(share * share)) AS length")
    )
    profiles = frequent_features.join(l2_norms, "routeid").selectExpr(
        "routeid AS route", "cell", "heading", "bigint(1e6 * share / length) AS weight"
    )
    bus_route_counts = labelled_sessions.groupBy(
        "userid", col("routeid").alias("route")
    ).agg(count("*").alias("weight"))
    warehouse.store(_PROFILES, profiles)
    warehouse.store(_HABITS, bus_route_counts)


def predict(
    warehouse: Warehouse, sessions: DataFrame, features: DataFrame
) -> DataFrame:
    """Add ``predicted_route``. Unmatched tracks fall back to the bus's most frequent route, then the network's."""

    def select_top_route(
        candidates: DataFrame, keys: list[str], output_col: str
    ) -> DataFrame:
        scores = candidates.groupBy(*keys, "route").agg(F.sum("weight").alias("score"))
        return scores.groupBy(*keys).agg(
            expr(f"min_by(route, struct(-score, route)) AS {output_col}")
        )

    matched_features = features.join(warehouse.read(_PROFILES), ["cell", "heading"])
    bus_route_counts = warehouse.read(_HABITS)
    default_route = lit(
        select_top_route(bus_route_counts, [], "route").first().route
    ).cast("string")
    return (
        sessions.join(
            select_top_route(matched_features, SESSION_KEY, "alike"),
            SESSION_KEY,
            "left",
        )
        .join(select_top_route(bus_route_counts, ["userid"], "usual"), "userid", "left")
        .select(
            *sessions.columns,
            coalesce("alike", "usual", default_route).alias("predicted_route"),
        )
    )
