"""Predicting a lot's SEC outcome from its batch and stability attributes.

The training table is one row per curated lot that has an SEC main peak:
the batch's attributes, the mean of the lot's stability replicates and the
label "SEC main-peak purity reaches the threshold". Lots are split into
training and held-out sets by a hash of the lot id, so the split is the
same on every run and needs no driver-side sampling. The model is a Spark
ML pipeline (median imputation, one-hot categories, scaling, logistic
regression) trained and applied by the executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lablens.functions.predicates import is_false
from lablens.plans.qc import main_peak

Tables = Mapping[str, DataFrame]

# Purity (percent area of the SEC main peak) a lot must reach to pass.
DEFAULT_PURITY_THRESHOLD = 90.0
# One lot in HOLDOUT_BUCKETS goes to the held-out set.
HOLDOUT_BUCKETS = 5

NUMERIC = ["volume_ml", "pi", "mw", "ext_coeff", "tm1_c", "z_ave_dia_nm", "pdi", "tagg_266_c", "tagg_473_c",
           "afucosylated_num"]
CATEGORICAL = ["expression_system", "format", "project"]


def _clean_text(c: str) -> F.Column:
    return F.lower(F.trim(F.col(c)))


def training_table(tables: Tables, threshold: float = DEFAULT_PURITY_THRESHOLD) -> DataFrame:
    """One row per curated lot with an SEC main peak: features, purity, label, split."""
    lots = tables["final_product"].where(is_false("archived")).select(
        F.col("id").alias("final_product_id"), "source_batch_id")
    batches = tables["source_batch"].select(
        F.col("id").alias("source_batch_id"), "volume_ml",
        F.col("final_protein_complex_pi_computed").alias("pi"),
        F.col("final_protein_complex_mw_computed").alias("mw"),
        F.col("final_protein_complex_ext_coeff_computed").alias("ext_coeff"),
        F.col("afucosylated").cast("double").alias("afucosylated_num"),
        *[_clean_text(c).alias(c) for c in CATEGORICAL])
    stability = tables["stability"].groupBy(F.col("sample_id").alias("final_product_id")).agg(
        *[F.avg(c).alias(c) for c in ("tm1_c", "z_ave_dia_nm", "pdi", "tagg_266_c", "tagg_473_c")])
    sec = main_peak(tables["hplc_peak"], "SEC").select(
        F.col("sample").alias("final_product_id"), F.col("purity").alias("sec_purity"))
    rows = (lots.join(sec, "final_product_id")
            .join(batches, "source_batch_id", "left")
            .join(stability, "final_product_id", "left"))
    held_out = F.pmod(F.xxhash64("final_product_id"), F.lit(HOLDOUT_BUCKETS)) == 0
    return rows.withColumns({
        "label": (F.col("sec_purity") >= F.lit(threshold)).cast("double"),
        "split": F.when(held_out, F.lit("test")).otherwise(F.lit("train")),
    })


def pipeline() -> Pipeline:
    imputed = [f"{c}_imp" for c in NUMERIC]
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    onehot = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(stages=[
        Imputer(inputCols=NUMERIC, outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + onehot, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def fit(train: DataFrame) -> PipelineModel:
    """Fit the pipeline on training rows."""
    return pipeline().fit(train)


def _fill_empty_numeric(df: DataFrame) -> DataFrame:
    # Imputer rejects a column whose every training value is NULL; such a
    # column carries no information, so it is zero-filled in that case.
    counts = df.where(F.col("split") == "train").agg(*[F.count(c).alias(c) for c in NUMERIC]).first()
    empty = [c for c in NUMERIC if counts[c] == 0]
    cast = df.withColumns({c: F.col(c).cast("double") for c in NUMERIC})
    return cast.fillna(0.0, subset=empty) if empty else cast


def lot_qc_outcome_predictions(tables: Tables, threshold: float = DEFAULT_PURITY_THRESHOLD) -> DataFrame:
    """Train on the training lots and score every lot.

    Columns: final_product_id, source_batch_id, split, sec_purity, label,
    probability (of reaching the threshold), prediction.
    """
    rows = _fill_empty_numeric(training_table(tables, threshold))
    model = fit(rows.where(F.col("split") == "train"))
    scored = model.transform(rows)
    return scored.select(
        "final_product_id", "source_batch_id", "split", "sec_purity", "label",
        vector_to_array("probability")[1].alias("probability"), "prediction")


def evaluate(predictions: DataFrame) -> DataFrame:
    """Held-out quality: rows, accuracy, majority-class accuracy and area under ROC."""
    test = predictions.where(F.col("split") == "test")
    stats = test.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("_pos"),
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(test)
    return stats.select("rows", "accuracy", F.greatest(F.col("_pos"), 1 - F.col("_pos")).alias("majority_accuracy"),
                        F.lit(auc).alias("auc"))
