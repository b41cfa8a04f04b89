"""The analyses and their documented variants on a tiny hand-made dataset
with nulls, 'NA' placeholders, lower-case labels, repeated crashes and a
crash with no units. Expected rows were worked out by hand."""

import io

import pandas as pd
import pytest
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from crashlens.plans import analyses as A
from crashlens.plans import variants as V

# Made-up rows for the test; an empty field is null and 'NA' is a string.
PERSON_CSV = """CRASH_ID,PRSN_GNDR_ID,DEATH_CNT,PRSN_INJRY_SEV_ID,PRSN_AIRBAG_ID,DRVR_LIC_TYPE_ID,DRVR_LIC_STATE_ID,PRSN_ETHNICITY_ID,DRVR_ZIP
1,MALE,1,KILLED,NOT DEPLOYED,DRIVER LICENSE,S01,GROUP A,01234
1,MALE,1,KILLED,NOT DEPLOYED,COMMERCIAL DRIVER LIC.,S01,GROUP A,01234
1,MALE,1,KILLED,DEPLOYED,UNLICENSED,S01,GROUP B,
2,MALE,3,KILLED,DEPLOYED,DRIVER LICENSE,S02,GROUP B,75001
2,FEMALE,0,INJURED,NOT DEPLOYED,UNLICENSED,S02,GROUP A,75002
3,MALE,2,KILLED,NOT DEPLOYED,DRIVER LICENSE,S03,UNKNOWN,NA
4,FEMALE,0,NOT INJURED,NA,DRIVER LICENSE,S02,GROUP C,75001
5,FEMALE,0,NOT INJURED,NA,DRIVER LICENSE,,NA,75001
6,,,,,,S01,,
7,FEMALE,3,KILLED,NOT DEPLOYED,DRIVER LICENSE,S03,GROUP A,75003
"""

UNITS_CSV = """CRASH_ID,VEH_BODY_STYL_ID,VEH_MAKE_ID,VEH_HNR_FL,TOT_INJRY_CNT,DEATH_CNT,CONTRIB_FACTR_1_ID,CONTRIB_FACTR_2_ID,VEH_DMAG_SCL_1_ID,VEH_DMAG_SCL_2_ID,FIN_RESP_TYPE_ID,VEH_LIC_STATE_ID,VEH_COLOR_ID
1,PASSENGER CAR,M01,Y,6,3,ALCOHOL,NA,DAMAGED 5,,PROOF OF LIABILITY INSURANCE,S01,C01
1,MOTORCYCLE,M02,N,7,0,NA,NA,DAMAGED 1,DAMAGED 6,PROOF OF LIABILITY INSURANCE,S01,C02
2,POLICE MOTORCYCLE,M03,Y,2,3,,SUSPECTED ALCOHOL USE,DAMAGED 4,NO DAMAGE,PROOF OF LIABILITY INSURANCE,98,C01
3,PASSENGER CAR,NA,N,20,2,ALCOHOL,NA,UNKNOWN,NA,PROOF OF LIABILITY INSURANCE,NA,C01
4,OTHER  (EXPLAIN IN NARRATIVE),M04,N,5,0,alcohol,NA,DAMAGED 10,INVALID VALUE,PROOF OF LIABILITY INSURANCE,S02,NA
5,motorcycle,M05,N,1,0,NA,NA,DAMAGED 7,NA,PROOF OF LIABILITY INSURANCE,,C01
6,PASSENGER CAR,M06,Y,,9,NA,NA,DAMAGED 7,NA,NA,S02,C02
8,,,N,4,0,,,,,,,
"""

CHARGES_CSV = """CRASH_ID,CHARGE
1,SPEEDING
1,UNSAFE SPEED
2,SPEEDING
3,SPEEDING
4,SPEEDING
5,SPEEDING
6,NO INSURANCE
"""

DAMAGES_CSV = """CRASH_ID,DAMAGED_PROPERTY
1,NONE
1,FENCE
2,NONE
3,NONE
4,NONE
6,NONE
"""

INT_COLS = {"DEATH_CNT", "TOT_INJRY_CNT"}


def _frame(spark, text):
    pdf = pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=False)
    cols = list(pdf.columns)
    rows = []
    for rec in pdf.itertuples(index=False):
        row = []
        for c, v in zip(cols, rec):
            if v == "":
                row.append(None)
            elif c == "CRASH_ID":
                row.append(int(v))
            elif c in INT_COLS:
                row.append(int(v))
            else:
                row.append(v)
        rows.append(row)
    schema = StructType(
        [
            StructField(c, LongType() if c == "CRASH_ID" else IntegerType() if c in INT_COLS else StringType())
            for c in cols
        ]
    )
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def t(spark):
    return {
        "person": _frame(spark, PERSON_CSV),
        "units": _frame(spark, UNITS_CSV),
        "charges": _frame(spark, CHARGES_CSV),
        "damages": _frame(spark, DAMAGES_CSV),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_male_fatality_records_is_per_row(t):
    assert rows(A.male_fatality_records(t["person"])) == [(2, "MALE", 3)]


def test_two_wheeler_units_is_case_sensitive(t):
    assert sorted(rows(A.two_wheeler_units(t["units"]))) == [(1, "MOTORCYCLE"), (2, "POLICE MOTORCYCLE")]


def test_top_makes_credit_every_unit_per_person(t):
    assert rows(A.top_makes_fatal_no_airbag(t["units"], t["person"])) == [("M01", 2), ("M02", 2)]


def test_licensed_hit_and_run_keeps_pairs(t):
    got = sorted(rows(A.licensed_hit_and_run(t["units"], t["person"])))
    assert got == sorted([(1, "Y", "DRIVER LICENSE"), (1, "Y", "COMMERCIAL DRIVER LIC."), (2, "Y", "DRIVER LICENSE")])


def test_female_states_keep_null_group_last(t):
    assert rows(A.female_involvement_by_state(t["person"])) == [("S02", 2), ("S03", 1), (None, 1)]


def test_casualty_rank_slice_null_sum_ranks_last(t):
    assert rows(A.makes_by_casualty_rank(t["units"])) == [("M03", 5), ("M04", 5), ("M05", 1)]


def test_top_ethnicity_ties_and_two_blank_sentinel(t):
    got = sorted(rows(A.top_ethnicity_by_body_style(t["units"], t["person"])))
    assert got == [("MOTORCYCLE", "GROUP A"), ("PASSENGER CAR", "GROUP A"), ("POLICE MOTORCYCLE", "GROUP A")]


def test_alcohol_zips_keep_leading_zero_and_na(t):
    got = rows(A.top_alcohol_zips(t["units"], t["person"]))
    assert got == [("01234", 2), ("75001", 1), ("75002", 1), ("NA", 1)]


def test_insured_severe_damage_compares_text(t):
    assert sorted(rows(A.insured_severe_damage_crashes(t["damages"], t["units"]))) == [(1,), (3,)]


def test_top_speeding_makes_three_way_fan_out(t):
    got = rows(A.top_speeding_makes(t["charges"], t["person"], t["units"]))
    assert got == [("M01", 4), ("M02", 4), ("NA", 1)]


def test_crashes_by_male_deaths_sums_per_crash(t):
    assert sorted(rows(V.crashes_by_male_deaths(t["person"]))) == [(1, 3), (2, 3)]


def test_top_makes_by_unit_counts_units_once(t):
    assert rows(V.top_makes_fatal_no_airbag_by_unit(t["units"], t["person"])) == [("M01", 1), ("M02", 1)]


def test_licensed_hit_and_run_units_once(t):
    assert sorted(rows(V.licensed_hit_and_run_units(t["units"], t["person"]))) == [(1, "Y"), (2, "Y")]


def test_states_without_females_null_gender_does_not_disqualify(t):
    assert rows(V.states_without_females(t["person"])) == [("S01", 2), ("S03", 1)]


def test_alcohol_zips_by_crash_counts_distinct_crashes(t):
    got = rows(V.top_alcohol_zips_by_crash(t["units"], t["person"]))
    assert got == [("01234", 1), ("75001", 1), ("75002", 1), ("NA", 1)]


def test_severe_damage_by_level_uses_numbers(t):
    assert sorted(rows(V.insured_severe_damage_by_level(t["damages"], t["units"]))) == [(4,), (5,)]


def test_speeding_makes_by_unit_counts_units_once(t):
    got = rows(V.top_speeding_makes_by_unit(t["charges"], t["person"], t["units"]))
    assert got == [("M01", 1), ("M02", 1), ("NA", 1)]


def test_pair_rows_survive_a_hot_crash(spark):
    # Made-up hot crash: 3 hit-and-run units and 1,000 licensed people, plus
    # an ordinary crash; every unit pairs with every person of its crash.
    units = spark.createDataFrame([(9, "Y")] * 3 + [(10, "Y")], "CRASH_ID long, VEH_HNR_FL string")
    person = spark.createDataFrame(
        [(9, "DRIVER LICENSE")] * 1000 + [(10, "COMMERCIAL DRIVER LIC."), (10, None)],
        "CRASH_ID long, DRVR_LIC_TYPE_ID string",
    )
    from crashlens.operators import pairs

    old = pairs.DEFAULT_CHUNK
    try:
        pairs.DEFAULT_CHUNK = 7
        got = A.licensed_hit_and_run(units, person).groupBy("CRASH_ID").count().collect()
    finally:
        pairs.DEFAULT_CHUNK = old
    assert sorted((r[0], r[1]) for r in got) == [(9, 3000), (10, 1)]
