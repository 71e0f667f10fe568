"""Predict a track's top-10 probability by logistic regression on audio features and artist reach."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.functions.numbers import clip, round_for_comparison
from chartlens.models.holdout import TEST, filter_split, with_split
from chartlens.settings import AUDIO_FEATURES

INPUT_FEATURES = (*AUDIO_FEATURES, "reach")
L2_PENALTY = 0.01


def build_hit_examples(tracks: DataFrame) -> DataFrame:
    """Add the ``is_top10`` label and ``split`` to the audio dimension table."""
    examples = tracks.withColumn("is_top10", F.col("top10_dummy") >= 0.5)
    return with_split(examples, F.isnotnull("is_top10"))


def _with_reach(tracks: DataFrame) -> DataFrame:
    return tracks.withColumn("reach", F.log1p(clip("artist_followers", 0)))


def fit(train: DataFrame) -> PipelineModel | None:
    """Fit an ``is_top10`` classifier, imputing nulls with the training mean; None for empty input."""
    train = _with_reach(train).withColumn("label", F.col("is_top10").cast("double"))
    mean_exprs = [
        F.zeroifnull(round_for_comparison(F.avg(name))) for name in INPUT_FEATURES
    ]
    row_count, *means = train.agg(F.count("*"), *mean_exprs).first()
    if not row_count:
        return None
    impute_exprs = [
        f"coalesce({name}, {mean}D) AS input_{name}"
        for name, mean in zip(INPUT_FEATURES, means)
    ]
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"input_{name}" for name in INPUT_FEATURES], outputCol="features"
        ),
        LogisticRegression(regParam=L2_PENALTY, probabilityCol="chances"),
    ]
    return Pipeline(stages=stages).fit(train)


def predict(model: PipelineModel | None, tracks: DataFrame) -> DataFrame:
    """Add ``probability``, which is null only when ``model`` is None."""
    if model is None:
        return tracks.withColumn("probability", F.lit(None).cast("double"))
    # A model trained without positive examples has only one class.
    probability = F.zeroifnull(F.get(vector_to_array(F.col("chances")), 1))
    scored = model.transform(_with_reach(tracks))
    return scored.select(*tracks.columns, probability.alias("probability"))


def compute_test_auc(predictions: DataFrame) -> float:
    """Compute the area under the ROC curve on the test split."""
    labelled = filter_split(predictions, TEST).withColumn(
        "label", F.col("is_top10").cast("double")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
