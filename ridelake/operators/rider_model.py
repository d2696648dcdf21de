"""Member-versus-casual classifier from trip features (Spark ML).

Features use only the company, start time, duration and stations. Riding
habits differ by city, so the categorical features are crossed with the
company: company x hour of day, company x weekday, company x duration band
(quarter steps of log duration) and company x round trip, plus month,
log duration and a missing-duration flag. A logistic regression is fitted
with Spark ML on labelled trips outside the held-out fold; every trip then
gets ``p_casual`` and a predicted class.
Training and scoring are distributed; only model coefficients reach the
driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.riders import CASUAL, MEMBER
from ridelake.session import cut_lineage

HOLDOUT_MODULUS = 5


def held_out(trips: DataFrame) -> Column:
    """The evaluation fold: (file_id + line_no) mod 5 = 0."""
    return F.pmod(F.col("file_id") + F.col("line_no"), F.lit(HOLDOUT_MODULUS)) == 0


CROSSED = ("company_name", "c_hour", "c_dow", "c_duration", "c_round_trip")


def trip_features(trips: DataFrame) -> DataFrame:
    d = F.col("ride_duration").cast("double")
    base = trips.select(
        "file_id", "line_no", "company_name", "rider_class",
        F.coalesce(F.hour("start_date"), F.lit(24)).cast("double").alias("hour"),
        F.coalesce(F.dayofweek("start_date"), F.lit(0)).cast("double").alias("dow"),
        F.coalesce(F.month("start_date"), F.lit(0)).cast("double").alias("month"),
        F.when(d.isNull(), 0.0).otherwise(F.log1p(F.greatest(d, F.lit(0.0)))).alias("log_duration"),
        F.when(d.isNull(), 1.0).otherwise(0.0).alias("no_duration"),
        F.when(F.col("start_station").isNull() | F.col("end_station").isNull(), 0.5)
        .when(F.col("start_station") == F.col("end_station"), 1.0).otherwise(0.0)
        .alias("round_trip"),
        F.when(F.col("rider_class") == CASUAL, 1.0).when(F.col("rider_class") == MEMBER, 0.0)
        .alias("label"))
    band = F.when(F.col("no_duration") == 1, F.lit(-1)).otherwise(
        F.floor(F.col("log_duration") * 4)).cast("int")

    def cross(col) -> Column:
        return F.concat_ws("|", F.col("company_name"), col.cast("int").cast("string"))

    return base.select(
        "*", cross(F.col("hour")).alias("c_hour"), cross(F.col("dow")).alias("c_dow"),
        cross(band).alias("c_duration"), cross(F.col("round_trip") * 2).alias("c_round_trip"))


def _pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=list(CROSSED), outputCols=[f"{c}_ix" for c in CROSSED],
                            handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=[f"{c}_ix" for c in CROSSED] + ["month"],
                           outputCols=[f"{c}_vec" for c in CROSSED] + ["month_vec"],
                           handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CROSSED] + ["month_vec", "log_duration", "no_duration",
                                                   "round_trip"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                            regParam=1e-3)
    return Pipeline(stages=[indexer, onehot, assemble, lr])


def fit_and_score(classed_trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train on labelled non-held-out trips; score every trip.

    ``classed_trips`` carries canonical trip columns plus ``rider_class``.
    Returns (predictions, scored) where predictions has file_id, line_no,
    predicted_class and p_casual, and scored the features beside them. The
    features are stored, so fitting and scoring don't load the trips again.
    """
    feats = cut_lineage(trip_features(classed_trips))
    train = feats.where(F.col("label").isNotNull() & ~held_out(feats))
    model = _pipeline().fit(train)
    p = vector_to_array("probability")[1]
    scored = model.transform(feats).withColumn("p_casual", p.cast("double")).withColumn(
        "predicted_class", F.when(F.col("p_casual") > 0.5, F.lit(CASUAL)).otherwise(F.lit(MEMBER)))
    preds = scored.select(F.col("file_id").cast("bigint"), F.col("line_no").cast("int"),
                          "predicted_class", "p_casual")
    return preds, scored


def holdout_report(scored: DataFrame) -> DataFrame:
    """Held-out accuracy of the model beside the per-company majority class
    of the training trips."""
    train = scored.where(F.col("label").isNotNull() & ~held_out(scored))
    majority = train.groupBy("company_name").agg(
        F.avg("label").alias("casual_rate")).select(
        F.col("company_name").alias("m_company"),
        F.when(F.col("casual_rate") > 0.5, 1.0).otherwise(0.0).alias("majority"))
    test = scored.where(F.col("label").isNotNull() & held_out(scored)).join(
        majority, F.col("company_name") == F.col("m_company"), "left")
    pred_label = F.when(F.col("predicted_class") == CASUAL, 1.0).otherwise(0.0)
    return test.agg(
        F.count(F.lit(1)).alias("held_out_trips"),
        F.avg((pred_label == F.col("label")).cast("double")).alias("model_accuracy"),
        F.avg((F.coalesce(F.col("majority"), F.lit(0.0)) == F.col("label")).cast("double"))
        .alias("majority_accuracy"))
