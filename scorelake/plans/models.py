"""A label model: predict a row's achievement label from its score, its
change since last year and its indicator, to fill or check missing labels.

Training and scoring are MLlib pipelines over silver, so both scale with the
cluster. One row in five (by a hash of the row's content) is held out to
measure accuracy; every row is scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.numbers import parse_number
from scorelake.plans.silver import silver_rows
from scorelake.profile import DEFAULT_PROFILE

# Labels the model learns; other cleaned labels are treated as unlabelled.
MODEL_LABELS = ("baik", "sedang", "kurang", "rendah", "tinggi")
HOLDOUT_BUCKETS = 5


def model_frame(silver: DataFrame) -> DataFrame:
    """Silver rows with numeric features and a train/test/unlabelled split."""
    score = parse_number("nilai_capaian")
    change = parse_number("perubahan_capaian")
    labelled = F.col("label_capaian").isin(*MODEL_LABELS)
    held_out = F.pmod(F.xxhash64(*DEFAULT_PROFILE.text_columns), F.lit(HOLDOUT_BUCKETS)) == 0
    return silver.select(
        "provinsi", "kabupaten_kota", "npsn", "label_capaian",
        "kode_indikator", F.coalesce(F.col("kode_indikator"), F.lit("(none)")).alias("kode_key"),
        score.alias("score"), change.alias("change"),
        F.coalesce(score, F.lit(0.0)).alias("score_f"), score.isNotNull().cast("double").alias("has_score"),
        F.coalesce(change, F.lit(0.0)).alias("change_f"), change.isNotNull().cast("double").alias("has_change"),
        F.when(~labelled, F.lit("unlabelled")).when(held_out, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def fit_label_model(frame: DataFrame, seed: int = 7):
    """Fit indicator encoding, feature assembly and a random forest."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    stages = [
        StringIndexer(inputCol="kode_key", outputCol="kode_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["kode_idx"], outputCols=["kode_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["score_f", "has_score", "change_f", "has_change", "kode_vec"],
                        outputCol="features"),
        StringIndexer(inputCol="label_capaian", outputCol="label", stringOrderType="alphabetAsc"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=30, maxDepth=6, seed=seed),
    ]
    # Several steps of the fit read the training rows; keep them instead of building silver for each.
    train = frame.where(F.col("split") == "train").select("kode_key", "score_f", "has_score", "change_f", "has_change", "label_capaian").persist()
    try:
        return Pipeline(stages=stages).fit(train)
    finally:
        train.unpersist()


def predict_labels(frame: DataFrame, model) -> DataFrame:
    """Score every row; unlabelled rows get a predicted label too."""
    from pyspark.ml.feature import IndexToString

    labels = model.stages[3].labels
    # Scoring skips the label indexer so unlabelled rows keep their rows.
    scoring = frame
    for stage in model.stages[:3]:
        scoring = stage.transform(scoring)
    scored = model.stages[4].transform(scoring)
    named = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels).transform(scored)
    return named.select("provinsi", "kabupaten_kota", "npsn", "kode_indikator", "score", "change",
                        "label_capaian", "predicted_label", "split")


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Accuracy on held-out rows, and the baseline of always predicting the
    most frequent training label. Per-label counts are one small aggregate;
    the summary folds it without any join."""
    split = F.col("split")
    per_label = (predictions.where(split != "unlabelled").groupBy("label_capaian")
                 .agg(F.count_if(split == "train").alias("train"), F.count_if(split == "test").alias("test"),
                      F.count_if((split == "test") & (F.col("predicted_label") == F.col("label_capaian")))
                      .alias("hits")))
    return per_label.agg(
        (F.sum("hits") / F.sum("test")).alias("accuracy"),
        (F.max_by("test", F.struct("train", "label_capaian")) / F.sum("test")).alias("baseline"),
        F.sum("test").alias("rows"))


def label_from_score_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted label for every silver row, with its train/test split."""
    frame = model_frame(silver_rows(spark, base_dir))
    return predict_labels(frame, fit_label_model(frame))
