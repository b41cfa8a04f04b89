"""Data-quality profiles of the raw feeds: placeholders, label variants,
code values, orphans and exact repeats.

Every profile scans each table once and builds all of its measures in one
aggregate; per-table results are stacked with ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crashlens.functions.labels import is_int32_text, normalize_label, strip_ws
from crashlens.schema import CRASH_TABLES
from crashlens.sources.tables import read_table


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


# Placeholder and untidy values ---------------------------------------------
_MEASURES = ("null_count", "na_count", "unknown_count", "padded_count", "not_upper_count")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def sentinel_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per string column of ``df`` with placeholder counts."""
    cols = string_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c)
        aggs += [
            _count_if(v.isNull()).alias(f"m{i}_0"),
            _count_if(v == "NA").alias(f"m{i}_1"),
            _count_if(v == "UNKNOWN").alias(f"m{i}_2"),
            _count_if(v != strip_ws(v)).alias(f"m{i}_3"),
            _count_if(v != F.upper(v)).alias(f"m{i}_4"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    *[F.col(f"m{i}_{j}").alias(m) for j, m in enumerate(_MEASURES)],
                )
                for i, c in enumerate(cols)
            ]
        )
    ).alias("r")
    return wide.select(rows).select(F.lit(table_name).alias("table_name"), "r.*")


def sentinel_value_profile(units: DataFrame, person: DataFrame) -> DataFrame:
    return _union([sentinel_profile(units, "units"), sentinel_profile(person, "primary_person")])


# Label variants ------------------------------------------------------------
AUDITED_LABELS = {
    "units": ("VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_HNR_FL"),
    "primary_person": ("PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "DRVR_LIC_TYPE_ID"),
    "charges": ("CHARGE",),
}


def label_variants(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """(column_name, raw value, rows) for the non-null values of ``cols``.

    The table is scanned once: each row becomes one (column, value) pair per
    audited column, pre-aggregated before the shuffle."""
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(f"{table_name}.{c}").alias("column_name"), F.col(c).alias("raw")) for c in cols])
        ).alias("p")
    ).select("p.*")
    return pairs.where(F.col("raw").isNotNull()).groupBy("column_name", "raw").agg(
        F.count(F.lit(1)).alias("rows")
    )


def label_variant_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Normal forms (trimmed, inner white space collapsed, upper-cased) that
    at least two distinct raw values share, per audited column."""
    raw = _union([label_variants(tables[t], t, cols) for t, cols in AUDITED_LABELS.items()])
    grouped = raw.groupBy("column_name", normalize_label("raw").alias("normalized_value")).agg(
        F.count(F.lit(1)).alias("raw_variants"), F.sum("rows").alias("rows")
    )
    return grouped.where(F.col("raw_variants") >= 2)


# Plate-state codes -----------------------------------------------------------
def plate_state_code_audit(units: DataFrame) -> DataFrame:
    counts = units.groupBy("VEH_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "VEH_LIC_STATE_ID",
        F.coalesce(is_int32_text("VEH_LIC_STATE_ID"), F.lit(False)).alias("is_numeric"),
        "rows",
    )


# Orphans -------------------------------------------------------------------
CHILD_TABLES = ("units", "primary_person", "charges", "damages", "endorse", "restrictions")


def orphan_counts(child: DataFrame, crash_ids: DataFrame, table_name: str) -> DataFrame:
    """Rows, null-key rows and rows whose key has no crash header.

    The child is reduced to one count per CRASH_ID before it meets the crash
    ids, so the join is one row per key on both sides."""
    per_key = child.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("n"))
    flagged = per_key.join(crash_ids.withColumn("__hdr", F.lit(True)), "CRASH_ID", "left")
    return flagged.agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("CRASH_ID").isNull(), F.col("n"))).alias("null_key_rows"),
        F.sum(F.when(F.col("CRASH_ID").isNotNull() & F.col("__hdr").isNull(), F.col("n"))).alias("orphan_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("row_count", "null_key_rows", "orphan_rows")],
    )


def orphan_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    ids = tables["crashes"].select("CRASH_ID").distinct()
    return _union([orphan_counts(tables[t], ids, t) for t in CHILD_TABLES])


# Exact repeats ---------------------------------------------------------------
#: Length of a hash that stands for a longer text.
HASH_DIGITS = 64


def duplicate_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows and distinct rows (nulls equal, text exact) of one table.

    Long texts are compared by a cryptographic hash, so that they stay where they are."""
    short = lambda c: F.when(F.length(c) > HASH_DIGITS, F.sha2(c, 4 * HASH_DIGITS)).otherwise(F.col(c))
    keys = [short(c).alias(c) if kind == "string" else F.col(c) for c, kind in df.dtypes]
    per_row = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.agg(
        F.sum("__n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.col("distinct_rows").cast("long").alias("distinct_rows"),
        (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("extra_copies"),
    )


def exact_duplicate_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([duplicate_counts(tables[t], t) for t in CRASH_TABLES])


# Person rows without a unit --------------------------------------------------
def person_unit_orphans(person: DataFrame, units: DataFrame) -> DataFrame:
    per_vehicle = person.groupBy("CRASH_ID", "UNIT_NBR").agg(F.count(F.lit(1)).alias("person_rows"))
    vehicles = units.where(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull()).select(
        "CRASH_ID", "UNIT_NBR"
    ).distinct()
    return per_vehicle.join(vehicles, ["CRASH_ID", "UNIT_NBR"], "left_anti")


# Jobs ----------------------------------------------------------------------
def _tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def sentinel_value_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentinel_value_profile(read_table(spark, data_dir, "units"), read_table(spark, data_dir, "primary_person"))


def label_variant_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_variant_audit(_tables(spark, data_dir, AUDITED_LABELS))


def plate_state_code_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plate_state_code_audit(read_table(spark, data_dir, "units"))


def orphan_rows_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_rows_report(_tables(spark, data_dir, ("crashes", *CHILD_TABLES)))


def exact_duplicate_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_duplicate_report(_tables(spark, data_dir, CRASH_TABLES))


def person_unit_orphans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return person_unit_orphans(read_table(spark, data_dir, "primary_person"), read_table(spark, data_dir, "units"))
