"""Gold layer: builds two dimensions, the fact table, the quarantine and the AI export from silver.

The builders add gold columns and pass the other input columns through. A `Table` selects the
declared columns, and Catalyst prunes any that the caller does not read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import keys
from ledgerline.functions.dates import calendar_parts
from ledgerline.functions.text import trimmed, parse_integer
from ledgerline.operators.joins import Lookup
from ledgerline.operators.key_sets import KeySet
from ledgerline.operators.repeats import Transform, transform_duplicate_keys, identity
from ledgerline.operators.selection import (
    explode_matching_conditions,
    filter_without_pushdown,
    last_per_key,
    last_per_key_with_aggregates,
)
from ledgerline.plans.silver import IS_VALID_OBSERVATION, STAGE_FAILURE_CONDITIONS
from ledgerline.settings import Settings
from ledgerline.tables import ARRIVAL_ORDER, ARTICLE_TEXT, DIM_COMPANY, FACT

# Silver columns required to compute the rows of `observations` and `star`, respectively.
FACT_INPUT_COLUMNS = (
    *ARRIVAL_ORDER,
    "article_id",
    "company_name",
    "match_method",
    "published_date",
    "date_status",
    "arr_usd",
    "arr_status",
)
STAR_INPUT_COLUMNS = (*FACT_INPUT_COLUMNS, "category_raw", "category_std")

FAILURE_KEY = ("source_file", "source_row_num", "failure_stage")
# Silver columns holding the failure reason and the rejected raw value for each stage.
FAILURE_REASON_COLUMNS = {
    "arr_parse": "arr_status",
    "company_match": "match_method",
    "date_parse": "date_status",
}
FAILED_VALUE_COLUMNS = {
    "arr_parse": "revenue_raw",
    "company_match": "company_name_raw",
    "date_parse": "published_date_raw",
}


def size_band(employee_count: Column, settings: Settings) -> Column:
    """Classify the employee count as Small, Medium or Large, or null if it is unknown."""
    return (
        F.when(employee_count <= settings.small_company_max, "Small")
        .when(employee_count <= settings.medium_company_max, "Medium")
        .when(employee_count.isNotNull(), "Large")
    )


def assign_company_keys(silver_companies: DataFrame) -> DataFrame:
    """Drop companies with a null name and add ``company_key``. Keys are not deduplicated."""
    return silver_companies.filter("company_name IS NOT NULL").withColumn(
        "company_key", keys.company_key("company_name")
    )


def companies(
    silver_companies: DataFrame,
    settings: Settings,
    order: Sequence[str] = ("source_row_num",),
) -> DataFrame:
    """Build the company dimension, keeping the last row by `order` for each company key."""
    return (
        assign_company_keys(silver_companies)
        .transform(last_per_key, ["company_key"], [*order, "company_name"])
        .withColumnRenamed("industry", "industry_raw")
        .withColumn(
            "company_size_category", size_band(F.col("employee_count"), settings)
        )
    )


def get_latest_deliveries(silver: DataFrame) -> DataFrame:
    """Return the latest record per article by arrival order, dropping records with a null id."""
    records_with_id = silver.filter("article_id IS NOT NULL").withColumn(
        "_id", trimmed("article_id")
    )
    return last_per_key(records_with_id, ["_id"], ARRIVAL_ORDER).drop("_id")


def articles(silver: DataFrame) -> DataFrame:
    """Build the article dimension from each article's latest delivery, even if parsing failed."""
    return to_article_rows(get_latest_deliveries(silver))


def build_articles_from_stored(
    silver: DataFrame, post_shuffle: Transform = identity
) -> DataFrame:
    """Build `articles` from materialized silver without shuffling articles delivered only once.

    `post_shuffle` is applied to the shuffled rows, which no longer have silver's ordering.
    """

    def transform_unique(records: DataFrame) -> DataFrame:
        return to_article_rows(records.filter("article_id IS NOT NULL"))

    return transform_duplicate_keys(
        silver,
        trimmed("article_id"),
        lambda df: post_shuffle(articles(df)),
        transform_unique,
    )


def build_articles_for_ids(silver: DataFrame, article_ids: DataFrame) -> DataFrame:
    """Build `articles` for `article_ids`, filtering before the shuffle. A few others may pass."""
    trimmed_id = trimmed("article_id").alias("_article")
    records, _ = KeySet(article_ids.select(trimmed_id), ["_article"]).split(
        silver.select("*", trimmed_id)
    )
    return articles(records.drop("_article"))


def to_article_rows(records: DataFrame) -> DataFrame:
    """Map records with a non-null id to the article dimension's keys and column names."""
    return records.withColumns(
        {
            "article_sk": keys.article_key("article_id"),
            "company_key": keys.company_key("company_name"),
            "word_count": parse_integer("word_count"),
            **calendar_parts("published_date", "published"),
        }
    ).withColumnsRenamed(
        {"match_method": "company_match_method", "match_score": "company_match_score"}
    )


def qualifying(silver: DataFrame) -> DataFrame:
    """Filter to valid observations: records with an id, a positive amount, a date and a company."""
    return filter_without_pushdown(silver, F.expr(IS_VALID_OBSERVATION))


def to_observation_rows(records: DataFrame) -> DataFrame:
    """Map valid records to the fact table's keys and column names."""
    return records.withColumnsRenamed(
        {"published_date": "observed_date", "revenue_raw": "source_value_raw"}
    ).withColumns(
        {
            "arr_observation_id": keys.observation_key("article_id"),
            "company_key": keys.company_key("company_name"),
        }
    )


def observations(silver: DataFrame) -> DataFrame:
    """Build one observation per article from its latest valid record, ignoring later failures."""
    return to_observation_rows(get_latest_deliveries(qualifying(silver)))


def build_observations_from_stored(silver: DataFrame) -> DataFrame:
    """Build `observations` from materialized silver without shuffling articles delivered once."""

    def transform_unique(records: DataFrame) -> DataFrame:
        return to_observation_rows(qualifying(records))

    return transform_duplicate_keys(
        silver, trimmed("article_id"), observations, transform_unique
    )


def founding_years(silver_companies: DataFrame) -> Lookup:
    """Build a founding year lookup by exact company name, keeping the last row for each name."""
    latest = last_per_key(silver_companies, ["company_name"], ["source_row_num"])
    return Lookup(latest.select("company_name", "founded_year"), ["company_name"])


def with_company_age(
    observation_rows: DataFrame, founding_year_lookup: Lookup
) -> DataFrame:
    """Add ``company_age_at_obs``, which is negative if the observation predates the founding year."""
    return founding_year_lookup.onto(
        observation_rows, spread_by=["article_id"]
    ).withColumn("company_age_at_obs", F.year("observed_date") - F.col("founded_year"))


def audited_fact(silver: DataFrame, founding_year_lookup: Lookup) -> DataFrame:
    """Build the fact table with the audit columns that the warehouse keeps for later merges."""
    required_columns = {*FACT.columns, *ARRIVAL_ORDER, "company_name"} - {
        "company_age_at_obs"
    }
    valid_observations = to_observation_rows(qualifying(silver)).select(
        *sorted(required_columns)
    )
    first_batch = F.min("batch_id").alias("first_batch_id")
    latest = last_per_key_with_aggregates(
        valid_observations, FACT.key, ARRIVAL_ORDER, first_batch
    )
    return with_company_age(latest, founding_year_lookup).withColumn(
        "updated_at", F.current_timestamp()
    )


def build_audited_fact_from_stored(
    silver: DataFrame, founding_year_lookup: Lookup, post_shuffle: Transform = identity
) -> DataFrame:
    """Build `audited_fact` from materialized silver. See `build_articles_from_stored`."""

    def deduplicate(records: DataFrame) -> DataFrame:
        return post_shuffle(audited_fact(records, founding_year_lookup))

    def transform_unique(records: DataFrame) -> DataFrame:
        audit_columns = {
            "first_batch_id": F.col("batch_id"),
            "updated_at": F.current_timestamp(),
        }
        fact = with_company_age(
            to_observation_rows(qualifying(records)), founding_year_lookup
        ).withColumns(audit_columns)
        return fact if founding_year_lookup.fits_broadcast else post_shuffle(fact)

    return transform_duplicate_keys(
        silver, trimmed("article_id"), deduplicate, transform_unique
    )


def build_fact_versions(silver: DataFrame, founding_year_lookup: Lookup) -> DataFrame:
    """Like `audited_fact`, but keep every valid delivery. Articles must be unique within a batch."""
    first_batch = F.min("batch_id").over(Window.partitionBy(*FACT.key))
    versions = with_company_age(
        to_observation_rows(qualifying(silver)), founding_year_lookup
    )
    return versions.withColumn("first_batch_id", first_batch)


def explode_failures(silver: DataFrame) -> DataFrame:
    """Return one row per record and failed stage, with ``failure_stage`` and ``quarantine_id``."""
    failures = explode_matching_conditions(
        silver, STAGE_FAILURE_CONDITIONS, "failure_stage"
    )
    return failures.withColumn("quarantine_id", keys.quarantine_key(*FAILURE_KEY))


def get_latest_failures(silver: DataFrame) -> DataFrame:
    """Return the latest failure per file, row and stage, deduplicating redelivered files."""
    return last_per_key(explode_failures(silver), FAILURE_KEY, ["batch_id"])


def column_for_failure_stage(columns: Mapping[str, str]) -> Column:
    """Return the value of the column that `columns` maps the row's ``failure_stage`` to."""
    cases = " ".join(
        f"WHEN '{stage}' THEN {column}" for stage, column in columns.items()
    )
    return F.expr(f"CASE failure_stage {cases} END")


def quarantine(silver: DataFrame) -> DataFrame:
    """Build the quarantine table: one row per failed value, with its reason and raw text."""
    return to_quarantine_rows(get_latest_failures(silver))


def build_quarantine_from_stored(
    silver: DataFrame, post_shuffle: Transform = identity
) -> DataFrame:
    """Build `quarantine` from materialized silver. See `build_articles_from_stored`."""

    def transform_unique(records: DataFrame) -> DataFrame:
        return to_quarantine_rows(explode_failures(records))

    failed_records = silver.filter(
        " OR ".join(f"({condition})" for condition in STAGE_FAILURE_CONDITIONS.values())
    )
    source_row_key = F.struct("source_file", "source_row_num")
    return transform_duplicate_keys(
        failed_records,
        source_row_key,
        lambda df: post_shuffle(quarantine(df)),
        transform_unique,
    )


def to_quarantine_rows(failures: DataFrame) -> DataFrame:
    """Map the output of `explode_failures` to the quarantine table's columns."""
    failure_details = {
        "failure_reason": column_for_failure_stage(FAILURE_REASON_COLUMNS),
        "raw_value": column_for_failure_stage(FAILED_VALUE_COLUMNS),
    }
    return failures.withColumns(failure_details).withColumnRenamed(
        "match_candidate", "best_candidate"
    )


def star(
    fact: DataFrame,
    dim_article: DataFrame,
    dim_company: DataFrame,
    text: Sequence[str] = ARTICLE_TEXT,
) -> DataFrame:
    """Inner join facts to the article and company dimensions, dropping unmatched facts.

    `text` lists the article text columns, or a join key used to attach them later.
    """
    article_attributes = dim_article.select(
        "article_id",
        *text,
        "published_date",
        "published_year",
        "category_raw",
        "category_std",
    )
    fact_measures = fact.select(
        "article_id", "company_key", "observed_date", "arr_usd", "company_age_at_obs"
    )
    return (
        Lookup(DIM_COMPANY.public(dim_company), ["company_key"])
        .onto(fact_measures, spread_by=["article_id"], how="inner")
        .join(article_attributes, "article_id")
    )


def ai_articles(
    fact: DataFrame, dim_article: DataFrame, dim_company: DataFrame, settings: Settings
) -> DataFrame:
    """Build the AI export from the fact table and both dimensions."""
    return filter_ai_observations(star(fact, dim_article, dim_company), settings)


def filter_ai_observations(star_rows: DataFrame, settings: Settings) -> DataFrame:
    """Keep rows with an AI category or industry, in the export years and above the ARR threshold."""
    is_ai = F.lit(settings.ai_code).isin(F.col("category_std"), F.col("industry_std"))
    in_year_range = F.col("published_year").between(
        settings.ai_year_min, settings.ai_year_max
    )
    ai_observations = star_rows.filter(
        is_ai & in_year_range & (F.col("arr_usd") > settings.ai_min_arr_usd)
    )
    return ai_observations.withColumnsRenamed(
        {
            "category_raw": "category",
            "industry_raw": "industry",
            "company_age_at_obs": "company_age",
        }
    )


def denormalize_facts(
    fact: DataFrame,
    dim_article: DataFrame,
    dim_company: DataFrame,
    ai_export: DataFrame,
) -> DataFrame:
    """Enrich each fact with its title, company, taxonomy codes and an ``in_ai_export`` flag."""
    company_lookup = Lookup(
        dim_company.select("company_key", "company_name", "industry_std"),
        ["company_key"],
    )
    return (
        company_lookup.onto(fact, spread_by=["article_id"])
        .join(
            dim_article.select("article_id", "title", "category_std"),
            "article_id",
            "left",
        )
        .join(
            ai_export.selectExpr("article_id", "true AS exported"), "article_id", "left"
        )
        .selectExpr(
            "article_id",
            "observed_date",
            "arr_usd",
            "company_age_at_obs",
            "batch_id",
            "title",
            "category_std",
            "company_name",
            "industry_std",
            "exported IS TRUE AS in_ai_export",
        )
    )
