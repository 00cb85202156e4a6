"""Saved searches: filter articles by warehouse attributes, then rank them by cosine similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.vectors import (
    COSINE_SCALE,
    QUERY_CHUNK,
    packed,
    unit_matrix,
    unusable_reason,
)
from ledgerline.operators.selection import top_per_key
from ledgerline.operators.tiles import score_in_tiles
from ledgerline.runtime import register_module_by_value, get_shuffle_partitions
from ledgerline.sources.scratch import store, store_with_metrics

register_module_by_value(__name__)

EMBEDDING_SPACE_KEY = ["model_name", "dimensions"]

# Maps each search filter to its article column and PyArrow comparison function.
SEARCH_FILTERS = {
    "category_code": ("category_std", "equal"),
    "year_min": ("published_year", "greater_equal"),
    "year_max": ("published_year", "less_equal"),
    "min_arr_usd": ("arr_usd", "greater"),
}
HITS_SCHEMA = "search_id bigint, top_k int, article_id string, title string, arr_usd bigint, cosine double"


def hybrid_search(
    searches: DataFrame,
    vectors: DataFrame,
    dim_article: DataFrame,
    fact: DataFrame,
    default_top_k: int,
) -> DataFrame:
    """Return the ``top_k`` articles matching each search's filters, ranked by cosine similarity.

    Null filters are ignored, and a null attribute never matches an active filter. Each block of
    articles is read once per batch of searches and returns only its local top-k results.
    """
    valid_searches, metrics = store_with_metrics(
        searches.filter(unusable_reason("query_vector").isNull())
        .fillna({"top_k": default_top_k})
        .filter("top_k >= 1")
        .selectExpr(
            "search_id AS seeker",
            "model_name",
            "size(query_vector) AS dimensions",
            "query_vector",
            "top_k",
            "criteria.*",
        ),
        most_results=F.max("top_k"),
    )
    article_attributes = dim_article.select(
        "article_id", "title", "category_std", "published_year"
    )
    candidates = store(
        vectors.join(article_attributes, "article_id")
        .join(fact.select("article_id", "arr_usd"), "article_id", "left")
        .withColumn("embedding", packed("embedding"))
        .withColumnRenamed("article_id", "item_id")
    )
    row_counts = (
        valid_searches.groupBy(*EMBEDDING_SPACE_KEY)
        .agg(F.count("*").alias("seeker_count"))
        .join(
            candidates.groupBy(*EMBEDDING_SPACE_KEY).agg(
                F.count("*").alias("candidate_count")
            ),
            EMBEDDING_SPACE_KEY,
        )
    )
    num_tasks = get_shuffle_partitions(searches.sparkSession)
    hits = score_in_tiles(
        valid_searches,
        candidates,
        row_counts,
        EMBEDDING_SPACE_KEY,
        _search_tile,
        HITS_SCHEMA,
        page_rows=QUERY_CHUNK,
        tasks=num_tasks,
    )
    order_by = [F.desc("cosine"), "article_id"]
    return (
        top_per_key(
            hits, ["search_id"], order_by, metrics["most_results"], "result_rank"
        )
        .filter("result_rank <= top_k")
        .select("search_id", "result_rank", "article_id", "title", "arr_usd", "cosine")
    )


def _search_tile(searches: pa.Table, articles: pa.Table) -> pa.Table:
    articles = articles.sort_by("item_id")
    search_indices = []
    article_indices = []
    cosines = []
    if len(searches) and len(articles):
        dot_products = (
            unit_matrix(searches["query_vector"]) @ unit_matrix(articles["embedding"]).T
        )
        scores = np.rint(dot_products * COSINE_SCALE) / COSINE_SCALE + 0.0
        for i, search in enumerate(
            searches.select(["top_k", *SEARCH_FILTERS]).to_pylist()
        ):
            match_indices = np.flatnonzero(_build_filter_mask(articles, search))
            top_indices = match_indices[
                np.argsort(-scores[i, match_indices], kind="stable")[: search["top_k"]]
            ]
            search_indices += [i] * len(top_indices)
            article_indices += top_indices.tolist()
            cosines += scores[i, top_indices].tolist()
    hit_searches = searches.take(pa.array(search_indices, "int64"))
    hit_articles = articles.take(pa.array(article_indices, "int64"))
    return pa.table(
        {
            "search_id": hit_searches["seeker"],
            "top_k": hit_searches["top_k"],
            "article_id": hit_articles["item_id"],
            "title": hit_articles["title"],
            "arr_usd": hit_articles["arr_usd"],
            "cosine": pa.array(cosines, "double"),
        }
    )


def _build_filter_mask(articles: pa.Table, search: dict) -> np.ndarray:
    mask = np.ones(len(articles), bool)
    for filter_name, (column, comparison) in SEARCH_FILTERS.items():
        if search[filter_name] is not None:
            matches = pc.call_function(
                comparison, [articles[column], pa.scalar(search[filter_name])]
            )
            mask &= matches.fill_null(False).to_numpy()
    return mask
