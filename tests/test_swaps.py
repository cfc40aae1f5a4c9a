"""Tests for correcting swapped latitude and longitude, using synthetic tracks."""

from kerbside.plans.pings import validate_pings
from kerbside.plans.swaps import fix_swapped_coordinates
from kerbside.sources.archive import RAW_SCHEMAS
from tests.support import (
    DAY,
    HOUR,
    KM_PER_DEGREE,
    NEW_YEAR_MS,
    assert_same_rows,
    create_df,
    ms_to_datetime,
)


def test_swap_correction_counts_supporting_pings_at_threshold_boundaries(spark):
    def make_ping(vehicle, offset_ms, lat, lon, landing_offset_ms=HOUR):
        return (
            vehicle,
            str(lat),
            str(lon),
            str(NEW_YEAR_MS + offset_ms),
            ms_to_datetime(NEW_YEAR_MS + landing_offset_ms),
        )

    def offset_latitude(km):
        return 10 + km / KM_PER_DEGREE

    swapped_pings = [make_ping("edge", 0, 100, 10)] * 2 + [
        make_ping("outvoted", 0, 20, 10)
    ]
    other_pings = [
        *(
            make_ping("edge", -120_000, offset_latitude(3.999), 100),
            make_ping("edge", 120_000, 10, 100),
            make_ping("edge", 120_000, 10, 100),
        ),
        *(
            make_ping("edge", 120_001, 10, 100),
            make_ping("edge", 0, 10, 100),
            make_ping("edge", 30_000, offset_latitude(1.001), 100),
        ),
        make_ping("edge", 0, 100, 10, landing_offset_ms=8 * DAY),
        *(
            make_ping("outvoted", -100_000, 20, 10),
            make_ping("outvoted", 30_000, 10, 20),
            make_ping("outvoted", 60_000, 10, 20),
        ),
        *(
            make_ping("lonely", 0, 20, 10),
            make_ping("lonely", 1000, 10, 20),
            make_ping("LONELY", 2000, 10, 20),
        ),
        make_ping(None, 0, 100, 10),
    ]
    actual_df = fix_swapped_coordinates(
        validate_pings(
            create_df(spark, RAW_SCHEMAS["gps_raw"], swapped_pings + other_pings)
        )
    )
    corrected_rows = [("edge", NEW_YEAR_MS, 10, 100, True, 0, 2)] * 2 + [
        ("outvoted", NEW_YEAR_MS, 10, 20, True, 1, 2)
    ]
    unchanged_rows = [
        (vehicle, int(ms), float(lat), float(lon), False, None, None)
        for vehicle, lat, lon, ms, _ in other_pings
    ]
    assert_same_rows(actual_df.collect(), corrected_rows + unchanged_rows)
