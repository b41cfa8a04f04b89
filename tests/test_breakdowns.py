"""Casualty, trend and profile queries on a few made-up rows, with results
worked out by hand."""

import datetime as dt

import pytest

from crashlens.plans import casualties as C
from crashlens.plans import profiles as P
from crashlens.plans import trends as T

EARLY, LATE = dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 2)

# Vehicle 1 of crash 1 was sent twice; crash 9 has no report; one row has no crash.
UNITS = [
    (1, 1, EARLY, "M1", "CAR", 2020, 9, 9, "DAMAGED 1", "N", "S1"),
    (1, 1, LATE, "M1", "CAR", 2020, 1, 1, "DAMAGED 7 HIGHEST", " y ", "S1"),
    (1, 2, EARLY, "M2", "VAN", 2025, -1, 0, "damaged 5", "N", "98"),
    (2, 1, EARLY, "NA", "CAR", 2004, 2, None, "DAMAGED 10", "N", "+12"),
    (3, 1, EARLY, "M2", None, 2010, 3, 0, None, None, None),
    (9, 1, EARLY, "M1", "CAR", 2010, 0, 2, "NO DAMAGE", "Y", "S1"),
    (None, 1, EARLY, "M9", "CAR", 2010, 50, 50, "DAMAGED 1", "Y", None),
]
CRASHES = [
    (1, dt.datetime(2024, 2, 10, 8, 30), "X", "a"),
    (2, dt.datetime(2024, 2, 11, 8), "X", "b"),
    (3, None, "X", "a"),
    (4, dt.datetime(2024, 3, 1, 23), None, None),
]
PEOPLE = [
    (1, 1, 1, EARLY, 30, "NOT INJURED", "DRIVER", "DEPLOYED"),
    (1, 1, 1, LATE, 30, "KILLED", "DRIVER", " not deployed"),
    (1, 1, 2, EARLY, 16, "POSSIBLE INJURY", "PASSENGER/OCCUPANT", "DEPLOYED"),
    (2, 1, 1, EARLY, 121, "POSSIBLE INJURY", "DRIVER OF MOTORCYCLE", "NOT DEPLOYED"),
    (4, 5, 1, EARLY, 65, None, "DRIVER", None),
]
CHARGES = [
    (1, "Speeding 80 in 60"), (1, "Speeding 80 in 60"), (2, "no driver license"), (2, "DWI"), (None, "dwi "),
    (3, ""), (3, None), (3, "NO FINANCIAL RESPONSIBILITY"), (4, "RACING"),
]


@pytest.fixture(scope="module")
def t(spark):
    return {
        "units": spark.createDataFrame(UNITS, """CRASH_ID long, UNIT_NBR int, LOAD_TS timestamp, VEH_MAKE_ID string,
            VEH_BODY_STYL_ID string, VEH_MOD_YEAR int, TOT_INJRY_CNT int, DEATH_CNT int, VEH_DMAG_SCL_1_ID string,
            VEH_HNR_FL string, VEH_LIC_STATE_ID string"""),
        "crashes": spark.createDataFrame(CRASHES, "CRASH_ID long, CRASH_TS timestamp, CNTY_ID string, CITY_ID string"),
        "person": spark.createDataFrame(PEOPLE, """CRASH_ID long, UNIT_NBR int, PRSN_NBR int, LOAD_TS timestamp,
            PRSN_AGE int, PRSN_INJRY_SEV_ID string, PRSN_TYPE_ID string, PRSN_AIRBAG_ID string"""),
        "charges": spark.createDataFrame(CHARGES, "CRASH_ID long, CHARGE string"),
    }


FEB, MAR = dt.date(2024, 2, 1), dt.date(2024, 3, 1)

EXPECTED = [
    (C.casualties_by_vehicle_age, "crashes units", [("0-4", 2, 1, 1), ("20+", 1, 2, None), ("UNKNOWN", 2, 3, 2)]),
    (C.damage_level_histogram, "units", [(7, 1), (10, 1), (None, 3)]),
    (C.fatality_rate_by_body_style, "units", [("CAR", 3, 3, 100.0), ("VAN", 1, 0, 0.0)]),
    (C.make_casualty_pareto, "units", [("M1", 4, 1, 4 / 7), ("M2", 3, 2, 1.0)]),
    (C.top3_makes_per_state, "units", [("S1", "M1", 2, 1), ("98", "M2", 1, 1)]),
    (C.deaths_pivot_body_style_by_year, "crashes units", [("CAR", 0, 1), ("VAN", 0, 0)]),
    (C.casualties_rollup_county_city, "crashes units",
     [("X", "a", 0, 1, 4), ("X", "b", 0, None, 2), ("X", None, 1, 1, 6), (None, None, 2, 1, 6)]),
    (C.injury_severity_by_age_band, "person",
     [("25-44", "KILLED", 1), ("16-24", "POSSIBLE INJURY", 1), ("UNKNOWN", "POSSIBLE INJURY", 1), ("65+", None, 1)]),
    (C.airbag_outcome_matrix, "person",
     [("NOT DEPLOYED", "KILLED", 1, 0.5), ("NOT DEPLOYED", "POSSIBLE INJURY", 1, 0.5), (None, None, 1, 0.0)]),
    (C.charges_by_category, "charges",
     [("SPEED", 1, 1), ("LICENSE", 1, 1), ("ALCOHOL", 2, 1), ("MISSING", 2, 1), ("INSURANCE", 1, 1), ("OTHER", 1, 1)]),
    (T.hit_and_run_by_hour, "crashes units", [(8, 2, 1), (23, 1, 0)]),
    (T.severity_by_county_month, "crashes person", [("X", FEB, 2, 1, 1), (None, MAR, 1, 0, 0)]),
    (P.plate_state_code_audit, "units", [("S1", False, 3), ("98", True, 1), ("+12", True, 1), (None, False, 2)]),
    (P.person_unit_orphans, "person units", [(4, 5, 1)]),
]


@pytest.mark.parametrize(("query", "tables", "expected"), EXPECTED, ids=lambda x: getattr(x, "__name__", ""))
def test_rows_worked_out_by_hand(t, query, tables, expected):
    got = [tuple(r) for r in query(*(t[name] for name in tables.split())).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_reporting_delays(spark):
    start = dt.datetime(2024, 2, 10, 8)
    rows = [("X", start, start + dt.timedelta(hours=h)) for h in (3, 721, 1, 2)] + [("X", None, start), (None, start, start)]
    crashes = spark.createDataFrame(rows, "CNTY_ID string, CRASH_TS timestamp, RPT_RECEIVED_TS timestamp")
    got = {r.CNTY_ID: tuple(r)[1:] for r in T.reporting_delay_profile(crashes).select(
        "CNTY_ID", "reports", "median_delay_hours", "max_delay_hours", "late_reports").collect()}
    assert got == {"X": (4, 2.0, 721.0, 1), None: (1, 0.0, 0.0, 0)}
