"""Table names, key columns, label values and sentinel lists.

Label values are compared as exact text (case-sensitive, untrimmed) unless a
query says otherwise; they are the literal values of the crash feed.
"""

from __future__ import annotations

# The seven tables of a crash dataset, one Parquet (or CSV) file each.
CRASH_TABLES = (
    "crashes",
    "units",
    "primary_person",
    "charges",
    "damages",
    "endorse",
    "restrictions",
)

# Key columns.
CRASH_KEY = ("CRASH_ID",)
UNIT_KEY = ("CRASH_ID", "UNIT_NBR")
PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")
VERSION_COL = "LOAD_TS"

# Licence types that count as a valid licence.
LICENSED_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")
COMMERCIAL_LICENSE = "COMMERCIAL DRIVER LIC."

# Body-style placeholders left out of the ethnicity-by-style ranking
# (the last one has two blanks before the parenthesis).
BODY_STYLE_SENTINELS = ("NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)")
# Ethnicity placeholders left out of the same ranking.
ETHNICITY_SENTINELS = ("NA", "UNKNOWN")
# Damage-scale placeholders that never count as severe damage.
DAMAGE_SENTINELS = ("NA", "NO DAMAGE", "INVALID VALUE")
# The damage label that severe damage must sort above, as text.
DAMAGE_THRESHOLD_LABEL = "DAMAGED 4"
INSURED_LABEL = "PROOF OF LIABILITY INSURANCE"
NO_PROPERTY_DAMAGE = "NONE"

KILLED = "KILLED"
AIRBAG_NOT_DEPLOYED = "NOT DEPLOYED"
INJURY_SEVERITIES = ("INCAPACITATING INJURY", "NON-INCAPACITATING INJURY", "POSSIBLE INJURY")
# Person types of a vehicle's own driver.
OWN_DRIVER_TYPES = ("DRIVER", "DRIVER OF MOTORCYCLE TYPE VEHICLE")

# Columns each analysis needs, by table, matched by name.
REQUIRED_COLUMNS = {
    "charges": ("CRASH_ID", "CHARGE"),
    "damages": ("CRASH_ID", "DAMAGED_PROPERTY"),
    "primary_person": (
        "CRASH_ID", "PRSN_GNDR_ID", "DEATH_CNT", "PRSN_INJRY_SEV_ID", "PRSN_AIRBAG_ID",
        "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "PRSN_ETHNICITY_ID", "DRVR_ZIP",
    ),
    "units": (
        "CRASH_ID", "VEH_BODY_STYL_ID", "VEH_MAKE_ID", "VEH_HNR_FL", "TOT_INJRY_CNT",
        "DEATH_CNT", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "VEH_DMAG_SCL_1_ID",
        "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID", "VEH_LIC_STATE_ID", "VEH_COLOR_ID",
    ),
    "endorse": (),
    "restrictions": (),
}

# Configured table names of a report run, mapped to table names.
CONFIG_TABLE_NAMES = {
    "Charges": "charges",
    "Damages": "damages",
    "Endorse": "endorse",
    "Primary_Person": "primary_person",
    "Units": "units",
    "Restrict": "restrictions",
}

# Types of the known non-text columns, applied by name when raw text (CSV)
# is loaded; every other column stays text.
COLUMN_TYPES = {
    "CRASH_ID": "bigint",
    "UNIT_NBR": "int",
    "PRSN_NBR": "int",
    "PRSN_AGE": "int",
    "DEATH_CNT": "int",
    "TOT_INJRY_CNT": "int",
    "VEH_MOD_YEAR": "int",
    "CRASH_SPEED_LIMIT": "int",
    "LATITUDE": "double",
    "LONGITUDE": "double",
    "CRASH_TS": "timestamp",
    "RPT_RECEIVED_TS": "timestamp",
    "LOAD_TS": "timestamp",
}
