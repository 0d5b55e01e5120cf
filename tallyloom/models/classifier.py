"""Train, save and apply logistic regression models on categorical and numeric features."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

# Size of the hashed feature space. Every category, however rare, maps to one coefficient.
COEFFICIENTS = 2**18

# A small L2 penalty keeps the solution unique even though the one-hot features are collinear.
REG_PARAM = 1e-3

# Probabilities are rounded to this many decimals, since further digits depend on summation order.
DECIMALS = 6


@dataclass(frozen=True)
class ClassifierSpec:
    """Defines the label and feature columns of a binary classifier.

    Examples must have the `key`, the boolean `label`, and a `split` of "train", "test" or "open".
    `numbers` returns the numeric features, each scaled to a small range with `signed_log`.
    """

    name: str
    key: str
    label: str
    probability: str
    categories: tuple[str, ...]
    numbers: Callable[[], dict[str, Column]]

    def publish(
        self, examples: DataFrame, warehouse: Warehouse, reuse_model: bool = False
    ) -> DataFrame:
        """Fit on the "train" split, then save the model, its holdout metrics and all scores.

        If the training data does not contain both classes, no model is fit and every score is 0.5.
        With `reuse_model`, only the scores are overwritten.
        """
        df = self._with_features(examples, self.key, "split", self.label)
        if reuse_model:
            return self._store_scores(self._stored_model(warehouse), df, warehouse)

        df = materialize(df.withColumn("target", F.col(self.label).cast("double")))
        train_df = df.filter(F.col("split") == "train")
        model = model_path = None
        if _has_both_classes(train_df):
            model = self._pipeline().fit(train_df)
            model_path = f"{self.name}/_models/{uuid4().hex}"
            model.save(warehouse.path(model_path))

        scored = self._store_scores(model, df, warehouse)
        metrics = quality(
            scored.filter(F.col("split") == "test"), self.label, self.probability
        )
        report = self._quality_table(warehouse).replace(metrics, {"model": model_path})
        log.info("held-out quality of %s: %s", self.name, report.first().asDict())
        return scored

    def score(self, df: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Apply the saved model to any rows with the features; return the key and probability."""
        scored = self._apply(
            self._stored_model(warehouse), self._with_features(df, self.key)
        )
        return scored.select(self.key, self.probability)

    def _store_scores(
        self, model: PipelineModel | None, df: DataFrame, warehouse: Warehouse
    ) -> DataFrame:
        scored = self._apply(model, df).select(
            self.key, "split", self.label, self.probability
        )
        return warehouse.table(self.name).replace(scored)

    def _stored_model(self, warehouse: Warehouse) -> PipelineModel | None:
        table = self._quality_table(warehouse)
        if not table.exists():
            raise FileNotFoundError(
                f"{self.name} has not been trained in {warehouse.folder}"
            )
        model_path = table.notes()["model"]
        return PipelineModel.load(warehouse.path(model_path)) if model_path else None

    def _quality_table(self, warehouse: Warehouse) -> Table:
        """Return the metrics table, whose commit metadata marks the evaluated model as current."""
        return warehouse.table(f"{self.name}_quality")

    def _with_features(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Build features, imputing missing numbers as 0 with an indicator for the model to fit."""
        numeric = {
            name: _finite_or_null(value) for name, value in self.numbers().items()
        }
        return df.select(
            *passthrough_cols,
            *(
                F.concat_ws("=", F.lit(name), name).alias(name)
                for name in self.categories
            ),
            *(F.zeroifnull(value).alias(name) for name, value in numeric.items()),
            *(
                value.isNull().cast("double").alias(f"no_{name}")
                for name, value in numeric.items()
            ),
        )

    def _pipeline(self) -> Pipeline:
        features = [
            *self.categories,
            *self.numbers(),
            *(f"no_{name}" for name in self.numbers()),
        ]
        return Pipeline(
            stages=[
                FeatureHasher(
                    numFeatures=COEFFICIENTS, inputCols=features, outputCol="features"
                ),
                LogisticRegression(labelCol="target", regParam=REG_PARAM),
            ]
        )

    def _apply(self, model: PipelineModel | None, df: DataFrame) -> DataFrame:
        if model is None:
            return df.withColumn(self.probability, F.lit(0.5))
        positive_probability = F.round(
            vector_to_array(F.col("probability"))[1], DECIMALS
        )
        return model.transform(df).withColumn(self.probability, positive_probability)


def signed_log(value: Column | str) -> Column:
    """Apply a signed log transform so that large outliers do not dominate the fit."""
    return F.signum(value) * F.log1p(F.abs(value))


def quality(scored: DataFrame, label_col: str, probability_col: str) -> DataFrame:
    """Return one row with the row count, ROC AUC and Brier score.

    The AUC is null unless both classes are present.
    """
    df = scored.withColumn("target", F.col(label_col).cast("double"))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=probability_col, labelCol="target", numBins=0
    )
    auc = evaluator.evaluate(df) if _has_both_classes(df) else None
    return df.agg(
        F.count("*").alias("test_rows"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        F.avg((F.col(probability_col) - F.col("target")) ** 2).alias("brier_score"),
    )


def _has_both_classes(df: DataFrame) -> bool:
    return bool(df.agg(F.min("target") < F.max("target")).first()[0])


def _finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)
