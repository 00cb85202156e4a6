"""Predict a taxonomy code from an article's title and summary using multinomial naive Bayes."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.learning.features import HOLDOUT, TRAIN, data_split, tokenize_words
from ledgerline.plans.taxonomy import UNKNOWN
from ledgerline.sources.scratch import store

# Size of the hashed feature space. Most features are unused, so smoothing is kept low.
NUM_FEATURES = 2**17
SMOOTHING = 0.01


def predict_categories(articles: DataFrame) -> DataFrame:
    """Return each article with its ``data_split``, ``predicted_category`` and ``confidence``.

    The model is trained only on the text and code of the ``train`` rows. Fitting takes one
    pre-aggregated pass over their terms. Model size is bounded by the taxonomy and `NUM_FEATURES`.
    """
    base_cols = ["article_sk", "article_id", "category_std", "data_split"]
    split = data_split("article_sk", F.col("category_std") == UNKNOWN, "unlabelled")
    texts = store(
        articles.withColumn("data_split", split).select(*base_cols, "title", "summary")
    )
    is_train = F.col("data_split") == TRAIN
    codes = sorted(
        code
        for (code,) in texts.filter(is_train)
        .select("category_std")
        .distinct()
        .collect()
    )
    if not codes:
        return texts.selectExpr(
            *base_cols,
            "string(NULL) AS predicted_category",
            "double(NULL) AS confidence",
        )

    # Title words get double weight. The empty term ensures every article has at least one feature.
    terms = F.concat(
        tokenize_words("title"),
        tokenize_words("title"),
        tokenize_words("summary"),
        F.array(F.lit("")),
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES
    )
    features_df = hashing_tf.transform(texts.withColumn("terms", terms))
    label = F.array_position(F.lit(codes), F.col("category_std")) - 1
    model = NaiveBayes(smoothing=SMOOTHING).fit(
        features_df.filter(is_train).withColumn("label", label)
    )
    probabilities = vector_to_array(F.col("probability"))
    return (
        model.transform(features_df)
        .withColumn("chances", probabilities)
        .withColumn("confidence", F.array_max("chances"))
        .withColumn("place", F.expr("int(array_position(chances, confidence))"))
        .select(
            *base_cols,
            F.element_at(F.lit(codes), F.col("place")).alias("predicted_category"),
            "confidence",
        )
    )


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the holdout set's row count and prediction accuracy."""
    return predictions.filter(F.col("data_split") == HOLDOUT).selectExpr(
        "'accuracy' AS metric",
        "count(*) AS holdout_rows",
        "avg(int(predicted_category = category_std)) AS metric_value",
    )
