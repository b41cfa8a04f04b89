"""Risk scores for vehicles and people, trained with Spark ML.

Both models are Spark ML pipelines (label encoding, one-hot encoding and
gradient-boosted trees, whose split search aggregates histograms across the
cluster), so training and scoring scale with the data. Rows whose CRASH_ID is divisible by 5 are held out:
they are scored but never trained on, and the area under the ROC curve is
measured on them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.labels import damage_level, normalize_label
from crashlens.functions.time import utc_hour
from crashlens.operators.versions import current_persons, current_units
from crashlens.sources.storage import materialize, run_dir
from crashlens.sources.tables import read_table

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
# Shallow trees and few rounds: deaths are rare, deeper models overfit.
TREE_DEPTH = 3
TREE_ROUNDS = 30
SEED = 7
#: Most rows that one training task holds. Repeated labels make small files, but
#: every row takes some hundred bytes per round once its features are encoded.
TASK_ROWS = 250_000


@dataclass
class ScoredModel:
    scores: DataFrame
    model: PipelineModel
    holdout_auc: float
    model_path: str | None


def _pipeline(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    idx = [f"{c}__i" for c in categorical]
    vec = [f"{c}__v" for c in categorical]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid="keep", stringOrderType="frequencyDesc"),
            OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
            VectorAssembler(inputCols=vec + numeric, outputCol="features", handleInvalid="keep"),
            GBTClassifier(featuresCol="features", labelCol=label, maxDepth=TREE_DEPTH, maxIter=TREE_ROUNDS,
                          stepSize=0.1, seed=SEED),
        ]
    )


def _fill_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c), F.lit("<null>")).alias(c) if c in cols else F.col(c) for c in df.columns])


def in_even_tasks(rows: DataFrame, most: int = TASK_ROWS) -> DataFrame:
    """``rows`` dealt out to tasks of at most about ``most`` rows; so few that one task may hold all stay as they are."""
    tasks = -(-rows.count() // most)
    return rows if tasks <= 1 else rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism))


def train_and_score(
    rows: DataFrame, keys: list[str], categorical: list[str], numeric: list[str], label: str,
    prob_col: str, model_path: str | None,
) -> ScoredModel:
    data = _fill_categorical(rows, categorical).withColumn(
        "is_holdout", F.pmod(F.col("CRASH_ID"), F.lit(HOLDOUT_MODULUS)) == 0
    ).withColumn("__label", F.col(label).cast("double"))
    # Training, evaluation and scoring each read the features, so they are written once.
    data = materialize(data, "model_features")
    model = _pipeline(categorical, numeric, "__label").fit(in_even_tasks(data.where(~F.col("is_holdout"))))
    if model_path:
        model.write().save(model_path)
    scored = model.transform(data).select(
        *keys, "is_holdout", "__label", vector_to_array("probability")[1].alias(prob_col)
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol=prob_col, labelCol="__label", metricName="areaUnderROC"
    ).evaluate(scored.where(F.col("is_holdout")))
    log.info("%s: held-out area under ROC %.4f", prob_col, auc)
    if model_path:
        # The model's quality report sits beside the saved model.
        rows.sparkSession.createDataFrame(
            [(prob_col, float(auc))], "score string, holdout_auc double"
        ).coalesce(1).write.json(f"{model_path}_metrics")
    return ScoredModel(scored.select(*keys, "is_holdout", prob_col), model, float(auc), model_path)


# Vehicles ------------------------------------------------------------------
UNIT_CATEGORICAL = ["UNIT_DESC_ID", "body_style", "speed_band", "WTHR_COND_ID"]
UNIT_NUMERIC = ["is_motorcycle", "alcohol", "speed_limit", "dmag1", "dmag2", "night"]


def _alcohol_flag():
    f1, f2 = F.upper(F.col("CONTRIB_FACTR_1_ID")), F.upper(F.col("CONTRIB_FACTR_2_ID"))
    hit = f1.contains("ALCOHOL") | f1.contains("DRINKING") | f2.contains("ALCOHOL") | f2.contains("DRINKING")
    return F.coalesce(hit, F.lit(False)).cast("double")


def _vehicle_columns():
    return [
        normalize_label("VEH_BODY_STYL_ID").alias("body_style"),
        F.coalesce(F.upper(F.col("VEH_BODY_STYL_ID")).contains("MOTORCYCLE"), F.lit(False)).cast("double").alias("is_motorcycle"),
        _alcohol_flag().alias("alcohol"),
        F.coalesce(damage_level("VEH_DMAG_SCL_1_ID"), F.lit(0)).cast("double").alias("dmag1"),
        F.coalesce(damage_level("VEH_DMAG_SCL_2_ID"), F.lit(0)).cast("double").alias("dmag2"),
    ]


def unit_features(units: DataFrame, crashes: DataFrame) -> DataFrame:
    cur = current_units(units).where(F.col("DEATH_CNT").isNotNull())
    hdr = crashes.select("CRASH_ID", "WTHR_COND_ID", "CRASH_SPEED_LIMIT", utc_hour("CRASH_TS").alias("hour"))
    j = cur.join(hdr, "CRASH_ID", "left")
    limit = F.when(F.col("CRASH_SPEED_LIMIT") > 0, F.col("CRASH_SPEED_LIMIT"))
    return j.select(
        "CRASH_ID", "UNIT_NBR", "UNIT_DESC_ID", "WTHR_COND_ID",
        *_vehicle_columns(),
        F.coalesce((F.floor(limit / 10) * 10).cast("string"), F.lit("unknown")).alias("speed_band"),
        F.coalesce(limit, F.lit(40)).cast("double").alias("speed_limit"),
        F.coalesce((F.col("hour") < 6) | (F.col("hour") >= 20), F.lit(False)).cast("double").alias("night"),
        (F.col("DEATH_CNT") > 0).alias("label"),
    )


def unit_fatality_model(units: DataFrame, crashes: DataFrame, model_path: str | None = None) -> ScoredModel:
    rows = unit_features(units, crashes)
    return train_and_score(
        rows, ["CRASH_ID", "UNIT_NBR"], UNIT_CATEGORICAL, UNIT_NUMERIC, "label", "fatal_probability", model_path
    )


# People --------------------------------------------------------------------
SEVERITY_CLASSES = (
    "NOT INJURED", "POSSIBLE INJURY", "NON-INCAPACITATING INJURY", "INCAPACITATING INJURY", "KILLED",
)
SEVERE_CLASSES = ("INCAPACITATING INJURY", "KILLED")
PERSON_CATEGORICAL = ["PRSN_TYPE_ID", "airbag", "age_band", "body_style", "UNIT_DESC_ID"]
PERSON_NUMERIC = ["age", "age_invalid", "is_motorcycle", "alcohol", "dmag1", "dmag2"]


def person_features(person: DataFrame, units: DataFrame) -> DataFrame:
    cur = current_persons(person).where(F.col("PRSN_INJRY_SEV_ID").isin(*SEVERITY_CLASSES))
    # As a table of its own the vehicles meet the people in a plain join, in which
    # Spark can split a vehicle that holds a large share of all people.
    veh = materialize(
        current_units(units).select("CRASH_ID", "UNIT_NBR", "UNIT_DESC_ID", *_vehicle_columns()), "current_vehicles"
    )
    j = cur.join(veh, ["CRASH_ID", "UNIT_NBR"], "left")
    age = F.col("PRSN_AGE")
    age_ok = age.between(0, 120)
    band = F.when(age.isNull(), "missing").when(~age_ok, "invalid").otherwise(
        (F.floor(age / 10) * 10).cast("string")
    )
    return j.select(
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "UNIT_DESC_ID", "body_style",
        normalize_label("PRSN_AIRBAG_ID").alias("airbag"),
        band.alias("age_band"),
        F.when(age_ok, age).otherwise(F.lit(40)).cast("double").alias("age"),
        F.coalesce(~age_ok, F.lit(False)).cast("double").alias("age_invalid"),
        F.coalesce(F.col("is_motorcycle"), F.lit(0.0)).alias("is_motorcycle"),
        F.coalesce(F.col("alcohol"), F.lit(0.0)).alias("alcohol"),
        F.coalesce(F.col("dmag1"), F.lit(0.0)).alias("dmag1"),
        F.coalesce(F.col("dmag2"), F.lit(0.0)).alias("dmag2"),
        F.col("PRSN_INJRY_SEV_ID").isin(*SEVERE_CLASSES).alias("label"),
    )


def person_severity_model(person: DataFrame, units: DataFrame, model_path: str | None = None) -> ScoredModel:
    rows = person_features(person, units)
    return train_and_score(
        rows, ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"], PERSON_CATEGORICAL, PERSON_NUMERIC, "label",
        "severe_probability", model_path,
    )


# Scoring with a saved model --------------------------------------------------
def score_units(model_path: str, units: DataFrame, crashes: DataFrame) -> DataFrame:
    """Score current units with a saved vehicle-fatality model."""
    rows = _fill_categorical(unit_features(units, crashes), UNIT_CATEGORICAL)
    model = PipelineModel.load(model_path)
    return model.transform(rows).select(
        "CRASH_ID", "UNIT_NBR", vector_to_array("probability")[1].alias("fatal_probability")
    )


def score_persons(model_path: str, person: DataFrame, units: DataFrame) -> DataFrame:
    """Score current persons with a saved person-severity model."""
    rows = _fill_categorical(person_features(person, units), PERSON_CATEGORICAL)
    model = PipelineModel.load(model_path)
    return model.transform(rows).select(
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", vector_to_array("probability")[1].alias("severe_probability")
    )


# Jobs ------------------------------------------------------------------------
def unit_fatality_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save the model under the shared folder, return all scores."""
    path = run_dir(spark, "unit_fatality_model")
    return unit_fatality_model(
        read_table(spark, data_dir, "units"), read_table(spark, data_dir, "crashes"), path
    ).scores


def person_severity_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = run_dir(spark, "person_severity_model")
    return person_severity_model(
        read_table(spark, data_dir, "primary_person"), read_table(spark, data_dir, "units"), path
    ).scores
