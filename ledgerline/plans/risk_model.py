"""Disruption probability of a shipment, learned from earlier shipments.

A Spark ML pipeline: categorical conditions are indexed (unseen or NULL values get
their own index) and one-hot encoded, numeric measures are imputed with training
means, scaled, and fed to an L2-regularised logistic regression, whose probabilities
stay close to the observed base rate. Training and scoring are distributed; the fitted pipeline
is saved so that later runs can score without refitting.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import fold_trim
from ledgerline.plans.risk import distinct_shipments
from ledgerline.session import fresh_output_path
from ledgerline.sources import read_table

CATEGORICAL = ["transport_mode", "product_category", "weather_key", "origin_port", "destination_port"]
NUMERIC = [
    "distance_km", "weight_mt", "fuel_price_index", "geopolitical_risk_score", "carrier_reliability_score", "lead_time_days",
]
SPLIT_DATE = dt.date(2025, 1, 1)


def model_features(shipments: DataFrame) -> DataFrame:
    """Distinct shipments with weather folded to one spelling and numerics as doubles."""
    s = distinct_shipments(shipments).withColumn("weather_key", fold_trim("weather_condition"))
    return s.withColumns({c: F.col(c).cast("double") for c in NUMERIC}).withColumn(
        "label", F.col("disruption_occurred").cast("double")
    )


def disruption_pipeline(reg: float = 0.01) -> Pipeline:
    idx = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep", stringOrderType="alphabetAsc")
    ohe = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    imp = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_im" for c in NUMERIC], strategy="mean")
    num = VectorAssembler(inputCols=[f"{c}_im" for c in NUMERIC], outputCol="_num")
    scale = StandardScaler(inputCol="_num", outputCol="_num_s", withMean=True, withStd=True)
    assemble = VectorAssembler(inputCols=["_num_s", *[f"{c}_oh" for c in CATEGORICAL]], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[idx, ohe, imp, num, scale, assemble, lr])


def train_and_score(shipments: DataFrame, split_date: dt.date = SPLIT_DATE) -> tuple[PipelineModel, DataFrame, float | None]:
    """Fit on rows dated before ``split_date`` with a label; score every row on or after it.

    Every stage of the pipeline reads the rows again, so their distinct features are saved once, in a folder of
    their own. The scored rows are computed from it when they are read.

    Returns (fitted pipeline, scored rows, area under ROC on scored rows with a label).
    """
    spark = shipments.sparkSession
    saved = fresh_output_path(spark, "disruption_features")
    model_features(shipments).select("shipment_id", "date", *CATEGORICAL, *NUMERIC, "label").write.parquet(saved)
    feats = spark.read.parquet(saved)
    train = feats.filter((F.col("date") < F.lit(split_date)) & F.col("label").isNotNull())
    later = feats.filter(F.col("date") >= F.lit(split_date))
    model = disruption_pipeline().fit(train)
    scored = model.transform(later).withColumn("disruption_probability", vector_to_array("probability")[1])
    labelled = scored.filter(F.col("label").isNotNull())
    auc = None
    if not labelled.isEmpty():
        auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC").evaluate(labelled)
    return model, scored.select("shipment_id", "disruption_probability"), auc


def risk_disruption_model(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit, save the model and its held-out AUC, and return the scored later shipments."""
    base = out_dir or fresh_output_path(spark, "disruption_model")
    model, scored, auc = train_and_score(read_table(spark, root, "shipments"))
    model.write().save(f"{base}/model")
    spark.createDataFrame([(json.dumps({"held_out_auc": auc}),)], "metrics string").write.mode("errorifexists").json(f"{base}/metrics")
    scored.write.mode("errorifexists").parquet(f"{base}/scores")
    return spark.read.parquet(f"{base}/scores")
