"""Build article embeddings by hashing the unigrams and bigrams of the title and summary.

The encoder needs no weights or fitting, so embeddings are deterministic across runs and batches
can be encoded independently. It captures lexical overlap, not synonyms. Embeddings from a neural
model can be stored alongside these under a different model name.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, NGram, Normalizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.learning.features import tokenize_words


def encode_articles(articles: DataFrame, dimensions: int) -> DataFrame:
    """Return an L2-normalized embedding per article, in the `ARTICLE_EMBEDDINGS` schema.

    Articles with no words all get the same embedding.
    """
    ngram_pipeline = PipelineModel(
        [
            StopWordsRemover(
                inputCol="words", outputCol="terms", caseSensitive=True, locale="en_US"
            ),
            NGram(inputCol="terms", outputCol="pairs"),
        ]
    )
    hashing_pipeline = PipelineModel(
        [
            HashingTF(inputCol="features", outputCol="counts", numFeatures=dimensions),
            Normalizer(inputCol="counts", outputCol="unit"),
        ]
    )
    words_df = articles.select(
        "article_id",
        F.concat(tokenize_words("title"), tokenize_words("summary")).alias("words"),
    )
    features = F.expr("IF(size(terms) > 0, concat(terms, pairs), array(''))")
    features_df = ngram_pipeline.transform(words_df).withColumn("features", features)
    return hashing_pipeline.transform(features_df).select(
        "article_id",
        F.lit(f"hashed-terms-{dimensions}").alias("model_name"),
        F.current_timestamp().alias("embedded_at"),
        vector_to_array(F.col("unit"), "float32").alias("embedding"),
    )
