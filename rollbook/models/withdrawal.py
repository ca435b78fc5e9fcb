"""Predict withdrawal risk for this year's programme enrolments."""

from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log1p, when

from rollbook import files
from rollbook.functions.dates import age_at, days_between, moment
from rollbook.functions.enrolments import PROGRAMME, WITHDRAWN, has_status, has_type
from rollbook.functions.nulls import is_true, fill_null
from rollbook.functions.text import normalise_lower, normalise_upper
from rollbook.models.results import publish_predictions
from rollbook.operators.skew import salted_join
from rollbook.plans.learners.cohort import has_support_plan
from rollbook.scratch import scratch_folder, scratch_scope, stage
from rollbook.sources.records import Records, Source, open_records

FEATURES = ["level", "age_band", "support_plan", "lateness", "school_effect"]
SCHOOLS_SCHEMA = "school string, starters bigint, excess double"

# Target encoding smoothing: a school's effect gets half weight at this many historical enrolments.
SCHOOL_SMOOTHING = 50


def withdrawal_risk(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Predict the probability that each of this year's programme enrolments ends in withdrawal.

    A logistic regression is trained on earlier years, using only features available at programme start: level, age,
    support plan, how late in the year it starts, and the previous school's withdrawal history. The model is saved
    under ``target`` and reloaded for scoring. The metric is the ROC AUC on this year's outcomes to date.
    """
    records = open_records(spark, source)
    target = target or scratch_folder(spark, "withdrawal-risk")
    model_folder = f"{target}/model-{uuid4().hex}"
    with scratch_scope(spark):
        enrolments = stage(programme_starts(records))
        train(
            enrolments.filter(col("e_start") < moment(records.year.start)), model_folder
        )
        predictions = stage(
            score(enrolments.filter(records.year.contains("e_start")), model_folder)
        )
        metrics = {
            "area_under_roc": _area_under_roc(predictions),
            "model": model_folder,
        }
        return publish_predictions(predictions.select("e_id", "risk"), target, metrics)


def programme_starts(records: Records) -> DataFrame:
    """Return all programme enrolments with the features known at their start and the ``withdrawn`` label."""
    students = records["students"].select(
        col("student_id").alias("e_student"),
        "dob",
        normalise_lower("previous_school").alias("school"),
        has_support_plan().alias("support_plan"),
    )
    age = age_at("dob", "e_start")
    days_into_year = days_between(records.calendar.start_of_year("e_start"), "e_start")
    return (
        records["enrolments"]
        .filter(has_type(PROGRAMME))
        .join(students, "e_student", "left")
        .select(
            "e_id",
            "e_start",
            "school",
            fill_null(normalise_upper("e_level"), "unknown").alias("level"),
            when(age < 20, "young")
            .when(age >= 20, "adult")
            .otherwise("unknown")
            .alias("age_band"),
            is_true(col("support_plan")).alias("support_plan"),
            # Log-transform the weeks so that a few very late starts do not dominate the coefficient.
            log1p(fill_null(days_into_year / 7, 0)).alias("lateness"),
            is_true(has_status(WITHDRAWN)).cast("double").alias("withdrawn"),
        )
    )


def train(train_df: DataFrame, folder: str) -> None:
    """Fit the model and save it to a new folder. Fall back to the base rate unless both classes are present.

    The number of schools grows with the data, so their statistics are joined from a lookup table instead of being
    stored in the regression model.
    """
    spark = train_df.sparkSession
    base_rate = train_df.agg(avg("withdrawn")).first()[0] or 0.0
    if 0 < base_rate < 1:
        residual = col("withdrawn") - base_rate
        by_school = train_df.filter("school IS NOT NULL").groupBy("school")
        by_school.agg(
            count("*").alias("starters"), F.sum(residual).alias("excess")
        ).write.parquet(f"{folder}/schools")
        # Leave-one-out encoding: exclude each enrolment's own label from its school's effect to avoid target leakage.
        features_df = _with_features(
            train_df,
            folder,
            _school_effect(col("excess") - residual, col("starters") - 1),
        )
        LogisticRegression(labelCol="withdrawn", regParam=0.001, tol=1e-4).fit(
            features_df
        ).save(f"{folder}/regression")
    files.create_json(spark, f"{folder}/model.json", {"base_rate": base_rate})


def score(enrolments: DataFrame, folder: str) -> DataFrame:
    """Add a ``risk`` column to rows from :func:`programme_starts`, using the model saved in ``folder``."""
    base_rate = files.read_json(enrolments.sparkSession, f"{folder}/model.json")[
        "base_rate"
    ]
    if not 0 < base_rate < 1:
        return enrolments.withColumn("risk", lit(base_rate))
    features_df = _with_features(
        enrolments, folder, _school_effect(col("excess"), col("starters"))
    )
    predictions = LogisticRegressionModel.load(f"{folder}/regression").transform(
        features_df
    )
    return predictions.select(
        *enrolments.columns, vector_to_array("probability")[1].alias("risk")
    )


def _school_effect(excess_withdrawals: Column, enrolment_count: Column) -> Column:
    return fill_null(excess_withdrawals / (enrolment_count + SCHOOL_SMOOTHING), 0.0)


def _with_features(
    enrolments: DataFrame, folder: str, school_effect: Column
) -> DataFrame:
    school_stats = enrolments.sparkSession.read.schema(SCHOOLS_SCHEMA).parquet(
        f"{folder}/schools"
    )
    enriched = salted_join(enrolments, school_stats, ["school"], "left").withColumn(
        "school_effect", school_effect
    )
    return FeatureHasher(
        numFeatures=4096, inputCols=FEATURES, outputCol="features"
    ).transform(enriched)


def _area_under_roc(predictions: DataFrame) -> float | None:
    if predictions.select("withdrawn").distinct().count() < 2:
        return None
    # Round the risks to cap the ROC curve at about 1,000 points, regardless of the number of enrolments.
    curve_points = predictions.select(F.round("risk", 3).alias("risk"), "withdrawn")
    return BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="withdrawn"
    ).evaluate(curve_points)
