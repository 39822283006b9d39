"""A risk model that is learned from the labelled feature history, as an alternative to the rule table."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.pipeline import Pipeline
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timefmt import utc_instant
from telemetra.operators.features import ALL_FEATURES
from telemetra.plans import feature_store as FS
from telemetra.session import ensure_checkpoint_dir, source_tag, work_dir

log = logging.getLogger(__name__)


def _inputs(rows: DataFrame) -> DataFrame:
    """Two numbers for each feature: its value (0 if absent) and whether it is absent."""
    values = {f: F.col(f).cast("double") for f in ALL_FEATURES}
    absent = {f: v.isNull() | F.isnan(v) for f, v in values.items()}
    return rows.withColumns({f"in_{f}": F.when(absent[f], 0.0).otherwise(v) for f, v in values.items()}
                            | {f"no_{f}": absent[f].cast("double") for f in ALL_FEATURES})


def fit_risk_model(labelled: DataFrame, trees: int = 40, depth: int = 5, seed: int = 7) -> PipelineModel:
    """Boosted regression trees that estimate ``risk_score`` from the ten features of ``labelled`` rows."""
    ensure_checkpoint_dir(labelled.sparkSession)
    columns = [f"{side}_{f}" for f in ALL_FEATURES for side in ("in", "no")]
    model = GBTRegressor(labelCol="risk_score", predictionCol="predicted_score", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=columns, outputCol="features"), model]).fit(_inputs(labelled))


def score_history(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's ``predicted_score``; absent features are allowed."""
    return model.transform(_inputs(rows)).select(*rows.columns, "predicted_score")


def train_risk_model_job(spark: SparkSession, source_dir: str, end: str = FS.DEFAULT_END, feature_views: list[str] | None = None,
                         model_path: str | None = None) -> DataFrame:
    """Learn from the week before ``end`` except its last day, save the model, and score that day with the saved model.

    ``feature_views`` chooses the views whose features are used. It is an error if either part has no rows.
    """
    stop = utc_instant(end)
    split = F.lit((stop - dt.timedelta(hours=24)).isoformat()).cast("timestamp")
    rows = FS.training_dataset_job(spark, source_dir, end=end, start=(stop - dt.timedelta(hours=168)).isoformat(), feature_views=feature_views)
    known, unseen = rows.where(F.col("event_timestamp") < split), rows.where(F.col("event_timestamp") >= split)
    if known.isEmpty() or unseen.isEmpty():
        raise ValueError("a model needs rows to learn from and rows of the last day to be tested on")
    path = model_path or work_dir(spark, "risk_models", source_tag(source_dir), uuid.uuid4().hex)
    fit_risk_model(known).save(path)
    scored = FS.materialize(score_history(PipelineModel.load(path), unseen).select("vehicle_id", "event_timestamp", "risk_score", "predicted_score"))
    usual = known.agg(F.avg("risk_score")).first()[0]
    error, plain = scored.agg(F.avg(F.pow(F.col("predicted_score") - F.col("risk_score"), 2)), F.avg(F.pow(F.col("risk_score") - usual, 2))).first()
    log.warning("risk model %s: mean squared error %.6f on the last day, %.6f for the mean score", path, error, plain)
    return scored
