"""The batch report: run the ten analyses over one dataset, write each to its
own folder, and reduce the results to their headline answers.

Each analysis is computed once: its row count is taken with ``observe``
while the single output file is written, instead of a separate count job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators.ranking import rank_order, top_k
from crashlens.plans import analyses as A
from crashlens.schema import CONFIG_TABLE_NAMES
from crashlens.sources.sinks import read_result, write_result
from crashlens.sources.storage import path_exists, run_dir
from crashlens.sources.tables import dataset_paths, load_crash_tables


@dataclass(frozen=True)
class Analysis:
    number: int
    name: str
    build: Callable[[Mapping[str, DataFrame]], DataFrame]
    order: tuple | None  # (measure, keys) for ranked results


ANALYSES = (
    Analysis(1, "male_fatality_records", lambda t: A.male_fatality_records(t["primary_person"]), None),
    Analysis(2, "two_wheeler_units", lambda t: A.two_wheeler_units(t["units"]), None),
    Analysis(3, "top_makes_fatal_no_airbag",
             lambda t: A.top_makes_fatal_no_airbag(t["units"], t["primary_person"]),
             A.TOP_MAKES_FATAL_NO_AIRBAG_ORDER),
    Analysis(4, "licensed_hit_and_run", lambda t: A.licensed_hit_and_run(t["units"], t["primary_person"]), None),
    Analysis(5, "female_involvement_by_state", lambda t: A.female_involvement_by_state(t["primary_person"]),
             A.FEMALE_INVOLVEMENT_ORDER),
    Analysis(6, "makes_by_casualty_rank", lambda t: A.makes_by_casualty_rank(t["units"]), A.MAKES_BY_CASUALTY_ORDER),
    Analysis(7, "top_ethnicity_by_body_style",
             lambda t: A.top_ethnicity_by_body_style(t["units"], t["primary_person"]), A.TOP_ETHNICITY_ORDER),
    Analysis(8, "top_alcohol_zips", lambda t: A.top_alcohol_zips(t["units"], t["primary_person"]),
             A.TOP_ALCOHOL_ZIPS_ORDER),
    Analysis(9, "insured_severe_damage_crashes",
             lambda t: A.insured_severe_damage_crashes(t["damages"], t["units"]), A.INSURED_SEVERE_DAMAGE_ORDER),
    Analysis(10, "top_speeding_makes",
             lambda t: A.top_speeding_makes(t["charges"], t["primary_person"], t["units"]),
             A.TOP_SPEEDING_MAKES_ORDER),
)

# Analyses that list rows; their headline answer is the number of rows.
ROW_LISTS = (1, 2, 4, 9)
OUTPUT_KEYS = tuple(str(a.number) for a in ANALYSES)


def check_config(input_paths: Mapping[str, str], output_paths: Mapping[str, str]) -> None:
    """Fail before any work when an input table or output folder is missing."""
    missing_in = [k for k in CONFIG_TABLE_NAMES if not input_paths.get(k)]
    if missing_in:
        raise ValueError(f"missing input path(s) for: {', '.join(missing_in)}")
    missing_out = [k for k in OUTPUT_KEYS if not output_paths.get(k)]
    if missing_out:
        raise ValueError(f"missing output folder(s) for analysis: {', '.join(missing_out)}")


def run_report(
    spark: SparkSession,
    input_paths: Mapping[str, str],
    output_paths: Mapping[str, str],
    fmt: str = "csv",
    input_format: str | None = "csv",
    single_file: bool = True,
) -> DataFrame:
    """Run the ten analyses in order, replacing each output folder with one
    file (header row, rank order for ranked results). Stops at the first
    failure; earlier folders stay written. Returns (analysis, rows_written).

    ``single_file=False`` lets unranked row lists be written by all tasks in
    parallel (ranked results are small and always go to one file).
    """
    check_config(input_paths, output_paths)
    tables = load_crash_tables(spark, input_paths, input_format)
    written = []
    for a in ANALYSES:
        obs = Observation(f"analysis_{a.number}")
        order = rank_order(*a.order) if a.order else None
        write_result(a.build(tables), output_paths[str(a.number)], fmt, order_by=order,
                     single_file=single_file or bool(order), observation=obs)
        written.append((a.number, int(obs.get["rows"])))
    return spark.createDataFrame(written, "analysis int, rows_written long")


def crash_report_run_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Run the report over a Parquet dataset folder into ``out/<n>``."""
    out = out or run_dir(spark, "crash_report")
    outputs = {k: f"{out}/{k}" for k in OUTPUT_KEYS}
    return run_report(spark, dataset_paths(data_dir), outputs, "csv", input_format="parquet")


# Headline answers -----------------------------------------------------------
def _row(n: int, pos, value) -> list:
    return [F.lit(n).cast("int").alias("analysis"), pos.cast("int").alias("position"), value.cast("string").alias("value")]


def _count_row(n: int, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("c")).select(*_row(n, F.lit(1), F.col("c")))


def _ranked_rows(n: int, df: DataFrame, order, value_col: str) -> DataFrame:
    # Ranked results hold at most a handful of rows.
    w = Window.orderBy(*rank_order(*order))
    return df.select(*_row(n, F.row_number().over(w), F.col(value_col)))


def _ranked_answers(r: Mapping[int, DataFrame]) -> list[DataFrame]:
    """The headline answers of the analyses that rank makes, states, styles or ZIPs."""
    first_state = top_k(r[5], "FEMALE_CRASH_COUNT", ["DRVR_LIC_STATE_ID"], 1).agg(
        F.first("DRVR_LIC_STATE_ID").alias("s")
    )
    style_w = Window.orderBy(F.col("VEH_BODY_STYL_ID").asc_nulls_last())
    return [
        _ranked_rows(3, r[3], A.TOP_MAKES_FATAL_NO_AIRBAG_ORDER, "VEH_MAKE_ID"),
        first_state.select(*_row(5, F.lit(1), F.col("s"))),
        _ranked_rows(6, r[6], A.MAKES_BY_CASUALTY_ORDER, "VEH_MAKE_ID"),
        r[7].select(
            *_row(7, F.row_number().over(style_w),
                  F.concat(F.col("VEH_BODY_STYL_ID"), F.lit(" | "), F.col("PRSN_ETHNICITY_ID")))
        ),
        _ranked_rows(8, r[8], A.TOP_ALCOHOL_ZIPS_ORDER, "DRVR_ZIP"),
        _ranked_rows(10, r[10], A.TOP_SPEEDING_MAKES_ORDER, "VEH_MAKE_ID"),
    ]


def report_summary(results: Mapping[int, DataFrame]) -> DataFrame:
    """One table of (analysis, position, value) headline answers."""
    counts = [_count_row(n, results[n]) for n in ROW_LISTS]
    return reduce(DataFrame.unionByName, counts + _ranked_answers(results))


def report_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = load_crash_tables(spark, dataset_paths(data_dir), "parquet")
    return report_summary({a.number: a.build(tables) for a in ANALYSES})


# Runs described by a configuration file ---------------------------------------
def read_config(spark: SparkSession, path: str) -> tuple[dict[str, str], dict[str, str], str]:
    """Input paths, output folders and output format of a YAML configuration file.

    Raises an error that names the file, key or input path that is missing."""
    import yaml

    if not path_exists(spark, path):
        raise FileNotFoundError(f"no configuration file at {path!r}")
    config = yaml.safe_load(spark.read.text(path, wholetext=True).first()[0]) or {}
    for section in ("INPUT_FILENAME", "OUTPUT_PATH"):
        if not isinstance(config.get(section), dict):
            raise ValueError(f"the configuration lacks {section}")
    inputs = config["INPUT_FILENAME"]
    outputs = {str(k): folder for k, folder in config["OUTPUT_PATH"].items()}
    check_config(inputs, outputs)
    for table in CONFIG_TABLE_NAMES:
        if not path_exists(spark, inputs[table]):
            raise FileNotFoundError(f"no input for {table} at {inputs[table]!r}")
    return inputs, outputs, (config.get("FILE_FORMAT") or {}).get("Output") or "csv"


def report_from_config(spark: SparkSession, config_path: str) -> DataFrame:
    """Run the report that a configuration file describes and return the
    headline answers (analysis, position, answer) of the files it wrote."""
    inputs, outputs, fmt = read_config(spark, config_path)
    written = run_report(spark, inputs, outputs, fmt, input_format=None)
    tables = load_crash_tables(spark, inputs, None)
    ranked = {
        a.number: read_result(spark, outputs[str(a.number)], a.build(tables).schema, fmt)
        for a in ANALYSES if a.number not in ROW_LISTS
    }
    counts = written.where(F.col("analysis").isin(*ROW_LISTS)).select(
        "analysis", F.lit(1).alias("position"), F.col("rows_written").cast("string").alias("value")
    )
    return reduce(DataFrame.unionByName, [counts, *_ranked_answers(ranked)]).withColumnRenamed("value", "answer")
