"""Predicting a review's stars from its text with Spark ML.

Text is tokenised into words, hashed into a fixed-size feature space (no
vocabulary to collect on the driver) and weighted by inverse document
frequency.  A multinomial logistic regression gives each review a probability
per whole star; the prediction is the median of that distribution, which
minimises the expected absolute error.  All stages are distributed Spark ML
estimators and the median is a built-in array expression.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of the hashed feature space.
FEATURES = 1 << 18
# The fit ends when an iteration improves the loss by less than this share, or at the latest after so many iterations.
TOLERANCE = 1e-4
ITERATIONS = 200
# Texts are worked off in blocks, and each costs a pass over the whole feature space beside its own words.
BLOCK_MB = 32.0
LOWEST, HIGHEST = 1.0, 5.0


def stars_pipeline(features: int = FEATURES, reg: float = 0.1, iterations: int = ITERATIONS) -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    classes = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=reg, maxIter=iterations, tol=TOLERANCE, family="multinomial",
        maxBlockSizeInMB=BLOCK_MB,
    )
    return Pipeline(stages=[tokens, tf, idf, classes])


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def fit_stars_model(train: DataFrame) -> PipelineModel:
    """Fit on ``text`` (null read as empty) with whole ``stars`` as classes."""
    labelled = train.select(_text(), F.round("stars").cast("double").alias("label"))
    return stars_pipeline().fit(labelled)


def posterior_median(probability: str = "probability") -> Column:
    """Index of the first class whose cumulative probability reaches one half."""
    p = vector_to_array(probability)
    cumulative = F.transform(p, lambda _, i: F.aggregate(F.slice(p, 1, i + 1), F.lit(0.0), lambda a, b: a + b))
    return (F.array_position(F.transform(cumulative, lambda c: c >= 0.5), True) - 1).cast("double")


def predict_stars(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """``review_id, predicted_stars`` in [1, 5]; empty texts get the prior's median."""
    scored = model.transform(reviews.select("review_id", _text()))
    clipped = F.least(F.lit(HIGHEST), F.greatest(F.lit(LOWEST), posterior_median()))
    return scored.select("review_id", clipped.alias("predicted_stars"))
