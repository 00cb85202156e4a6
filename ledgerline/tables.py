"""Schema, key and constraint definitions for every stored table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Columns are declared as ``name type``, separated by a comma and a space.

    `audit` columns are stored for merging but excluded from reports and exports.
    Key columns must be unique and non-null; `checks` maps rule names to SQL conditions.

    Files of a `bloom_filtered` table have Bloom filters on the first key column. Merges co-locate
    rows with the same `cluster_by` values, since they tend to be restated together.
    """

    name: str
    schema: str
    audit: str = ""
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    bloom_filtered: bool = False
    cluster_by: tuple[str, ...] = ()
    export_order: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The public column names, in order."""
        return list(_parse_column_types(self.schema))

    @property
    def stored_schema(self) -> str:
        """The DDL schema of the public columns followed by the audit columns."""
        return f"{self.schema}, {self.audit}" if self.audit else self.schema

    @property
    def types(self) -> dict[str, str]:
        """The data type of each public and audit column, keyed by name."""
        return _parse_column_types(self.stored_schema)

    def widened(self, types: Mapping[str, str]) -> Table:
        """Return this definition with any new columns in `types` added to the public schema."""
        added = [
            f"{name} {dtype}" for name, dtype in types.items() if name not in self.types
        ]
        return replace(self, schema=", ".join([self.schema, *added])) if added else self

    def public(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select and cast the public columns, followed by `extra_cols`."""
        return df.selectExpr(*_build_cast_exprs(self.schema), *extra_cols)

    def storable(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select and cast the public and audit columns, followed by `extra_cols`."""
        return df.selectExpr(*_build_cast_exprs(self.stored_schema), *extra_cols)

    def supplied(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Like `storable`, but skip declared columns that are missing from `df`."""
        input_cols = set(df.columns)
        casts = zip(self.types, _build_cast_exprs(self.stored_schema))
        return df.selectExpr(
            *[cast for name, cast in casts if name in input_cols], *extra_cols
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with the stored schema that the optimizer recognizes as empty."""
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.types.items()
        ]
        return spark.range(0).selectExpr(*null_exprs).limit(0)


def _parse_column_types(schema: str) -> dict[str, str]:
    return dict(column.split(" ", 1) for column in schema.split(", "))


def _build_cast_exprs(schema: str) -> list[str]:
    return [
        f"CAST(`{name}` AS {dtype}) AS `{name}`"
        for name, dtype in _parse_column_types(schema).items()
    ]


def _build_string_schema(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} string" for name in names)


# Source fields for articles (in fingerprint order) and for companies.
ARTICLE_FIELDS = (
    "article_id",
    "title",
    "summary",
    "company_name",
    "published_date",
    "category",
    "revenue",
    "url",
    "author",
    "word_count",
)
COMPANY_FIELDS = (
    "founded_year",
    "headquarters",
    "employee_count",
    "industry",
    "is_public",
    "stock_ticker",
)

# Long text fields that are not used by any rule.
ARTICLE_TEXT = ("title", "summary", "url")

# Composite key of an ingested record. Sorting by it gives the arrival order.
ARRIVAL_ORDER = ("batch_id", "source_file", "source_row_num")
_DELIVERY_COLUMNS = ARRIVAL_ORDER[:2]
_LINEAGE_SCHEMA = "batch_id string, source_file string, source_row_num bigint"

# Inputs

ARTICLE_RECORDS = Table(
    "article_records",
    f"{_build_string_schema(ARTICLE_FIELDS)}, source_file string, source_row_num bigint, batch_id string, "
    "ingested_at timestamp",
)
ARTICLE_FILES = Table(
    "article_files", "file_name string, batch_id string, file_text string"
)
COMPANY_FILES = Table("company_files", ARTICLE_FILES.schema)
COMPANY_METADATA = Table(
    "company_metadata",
    f"company_name string, {_build_string_schema(COMPANY_FIELDS)}, source_row_num bigint",
)
COMPANY_ALIASES = Table(
    "company_aliases", "alias_name string, company_name string, is_lossy boolean"
)
CATEGORY_MAP = Table(
    "category_map", "category_code string, entry_num bigint, variants array<string>"
)
ARTICLE_EMBEDDINGS = Table(
    "article_embeddings",
    "article_id string, model_name string, embedded_at timestamp, embedding array<float>",
)
SAVED_SEARCHES = Table(
    "saved_searches",
    "search_id bigint, model_name string, query_vector array<float>, "
    "criteria struct<category_code:string,year_min:int,year_max:int,min_arr_usd:bigint>, top_k int",
)
INPUT_TABLES = (
    ARTICLE_RECORDS,
    ARTICLE_FILES,
    COMPANY_FILES,
    COMPANY_METADATA,
    COMPANY_ALIASES,
    CATEGORY_MAP,
    ARTICLE_EMBEDDINGS,
    SAVED_SEARCHES,
)

# Bronze: raw source data as strings, append-only

BRONZE_ARTICLES = Table(
    "bronze_articles",
    f"{_build_string_schema(ARTICLE_FIELDS)}, source_file string, batch_id string, ingested_at timestamp, "
    "source_row_num bigint",
    audit="added_cells map<string,string>, schema_version string",
    partition_by="batch_id",
)
BRONZE_COMPANIES = Table(
    "bronze_companies",
    f"company_name string, {_build_string_schema(COMPANY_FIELDS)}, missing_fields string, source_file string, "
    "source_row_num bigint, batch_id string, ingested_at timestamp",
    partition_by="batch_id",
)
BRONZE_COMPANY_METADATA = Table("bronze_company_metadata", COMPANY_METADATA.schema)
BRONZE_LOG = Table("bronze_log", "batch_id string, record_count bigint")
# Content hash of each scanned file at a given size and modification time, ingested or not.
FILE_FINGERPRINTS = Table(
    "file_stamps",
    "file_name string, folder string, size bigint, modified_ns bigint, content_sha256 string",
    key=("file_name", "folder"),
)
# `file_name` is the path relative to the inbox, excluding the batch directory.
_FILE_LOG_SCHEMA = "batch_id string, file_name string, content_sha256 string"
ARTICLE_FILE_LOG = Table(
    "article_file_log",
    f"{_FILE_LOG_SCHEMA}, landed boolean, refusal_reason string",
    key=("batch_id", "file_name"),
    partition_by="batch_id",
)
COMPANY_FILE_LOG = Table("company_file_log", _FILE_LOG_SCHEMA)

# Aliases in effect as of the last approval. Approved aliases override the configured list.
STORED_ALIASES = Table(
    "company_aliases",
    COMPANY_ALIASES.schema,
    audit="is_approved boolean",
    key=("alias_name",),
)

# Silver: bronze rows with raw value, parsed value and status columns

SILVER_ARTICLES = Table(
    "silver_articles",
    "source_file string, source_row_num bigint, batch_id string, article_id string, title string, "
    "summary string, url string, author string, word_count string, published_date_raw string, "
    "published_date date, date_status string, date_family string, date_convention_used string, "
    "category_raw string, category_std string, company_name_raw string, company_name string, "
    "match_method string, match_score double, match_candidate string, revenue_raw string, "
    "arr_usd bigint, arr_status string, parse_method string, source_currency string, "
    "fx_rate_applied double, currency_inferred boolean, source_value_hash string",
    key=ARRIVAL_ORDER,
    partition_by="batch_id",
)
SILVER_COMPANIES = Table(
    "silver_companies",
    "company_name string, founded_year int, headquarters string, employee_count int, "
    "industry string, is_public boolean, stock_ticker string, source_row_num bigint, "
    "industry_std string",
    key=("source_row_num",),
)

# Gold: the star schema, the quarantine table and the AI export

DIM_COMPANY = Table(
    "dim_company",
    "company_key string, company_name string, industry_raw string, industry_std string, "
    "founded_year int, headquarters string, employee_count int, company_size_category string, "
    "is_public boolean, stock_ticker string",
    key=("company_key",),
    required=("company_name",),
    export_order=("company_key",),
    bloom_filtered=True,
)
DIM_ARTICLE = Table(
    "dim_article",
    "article_sk string, article_id string, company_key string, title string, summary string, "
    "url string, author string, word_count int, published_date date, published_year int, "
    "published_quarter int, published_month int, category_raw string, category_std string, "
    "date_status string, company_match_method string, company_match_score double",
    audit=_LINEAGE_SCHEMA,
    key=("article_sk",),
    required=("article_id",),
    unique=("article_id",),
    export_order=("article_id",),
    bloom_filtered=True,
    cluster_by=_DELIVERY_COLUMNS,
)
FACT = Table(
    "fact_arr_observation",
    "arr_observation_id string, article_id string, company_key string, observed_date date, "
    "arr_usd bigint, source_currency string, source_value_raw string, parse_method string, "
    "fx_rate_applied double, company_age_at_obs int, date_status string, source_value_hash string, "
    "batch_id string",
    audit="source_file string, source_row_num bigint, first_batch_id string, updated_at timestamp",
    key=("arr_observation_id",),
    required=(
        "article_id",
        "company_key",
        "observed_date",
        "arr_usd",
        "source_currency",
        "source_value_raw",
        "parse_method",
        "fx_rate_applied",
        "date_status",
        "source_value_hash",
        "batch_id",
    ),
    checks={"arr_usd_positive": "arr_usd > 0"},
    export_order=("arr_observation_id",),
    bloom_filtered=True,
    cluster_by=_DELIVERY_COLUMNS,
)
QUARANTINE = Table(
    "quarantine_record",
    "quarantine_id string, source_file string, source_row_num bigint, article_id string, "
    "failure_stage string, failure_reason string, raw_value string, best_candidate string, "
    "match_score double, batch_id string",
    key=("quarantine_id",),
    required=("source_file", "source_row_num", "failure_stage", "batch_id"),
    export_order=("failure_stage", "article_id", "quarantine_id"),
    bloom_filtered=True,
    cluster_by=_DELIVERY_COLUMNS,
)
AI_EXPORT = Table(
    "ai_articles_enriched",
    "article_id string, title string, company_name string, published_date date, category string, "
    "arr_usd bigint, summary string, url string, industry string, founded_year int, "
    "headquarters string, employee_count int, is_public boolean, stock_ticker string, "
    "company_age int, company_size_category string",
    key=("article_id",),
    export_order=("article_id",),
)
# In merge order: dimensions come before the tables that reference them.
STAR_TABLES = (DIM_COMPANY, DIM_ARTICLE, FACT, QUARANTINE)
GOLD_TABLES = (*STAR_TABLES, AI_EXPORT)

# Job logs, reports and rejected records

LOAD_LOG = Table(
    "load_log",
    "batch_id string, table_name string, inserted_rows bigint, updated_rows bigint, "
    "total_rows bigint",
    audit="record_count bigint",
    key=("batch_id", "table_name"),
)
LOAD_REPORT = Table(
    "load_report",
    "batch_id string, accepted boolean, violations bigint, company_rows bigint, "
    "article_rows bigint, fact_rows bigint, quarantine_rows bigint",
    key=("batch_id",),
)
REPLAY_LOG = Table(
    "replay_log",
    "job string, replay_id string, first_batch_id string, batch_id string, record_count bigint, "
    "replayed_at timestamp",
)
LATEST_ARR_CHANGES = Table(
    "latest_arr_changes",
    "batch_id string, company_key string, change_kind string, previous_observed_date date, "
    "previous_arr_usd double, previous_observation_count_on_date bigint, observed_date date, "
    "arr_usd double, observation_count_on_date bigint",
    key=("batch_id", "company_key"),
)
BATCH_CHECKS = Table(
    "batch_checks",
    "batch_id string, rule_name string, rows_checked bigint, violations bigint, passed boolean",
    key=("batch_id", "rule_name"),
)
VIOLATING_RECORDS = Table(
    "violating_records",
    f"{_LINEAGE_SCHEMA}, rule_name string, article_id string, revenue_raw string",
    key=(*ARRIVAL_ORDER, "rule_name"),
    partition_by="batch_id",
)
COMPANY_FILE_PROBLEMS = Table(
    "company_file_problems",
    "problem string, source_name string, subject string, detail string",
)
MASTER_DATA_PROBLEMS = Table("master_data_problems", COMPANY_FILE_PROBLEMS.schema)
DISPLACED_NAMES = Table(
    "displaced_company_names",
    "company_key string, company_name string, source_row_num bigint",
)
MODEL_METRICS = Table(
    "model_metrics",
    "model string, metric string, holdout_rows bigint, metric_value double, measured_at timestamp",
)

# Derived tables

ARR_HISTORY = Table(
    "arr_version_history",
    "arr_observation_id string, version_num int, company_key string, observed_date date, "
    "arr_usd bigint, valid_from_batch string, valid_to_batch string, is_current boolean",
    key=("arr_observation_id", "version_num"),
)
BATCH_SKETCHES = Table(
    "batch_sketches",
    "batch_id string, record_count bigint, articles binary, names binary, authors binary",
    key=("batch_id",),
)

# Vectors

VECTOR_STORE = Table(
    "article_embedding",
    f"{ARTICLE_EMBEDDINGS.schema}, dimensions int, version_count bigint",
    key=("article_id", "model_name"),
    bloom_filtered=True,
)
VECTOR_LOG = Table(
    "article_embedding_log",
    "article_id string, model_name string, embedded_at timestamp, unusable_reason string",
    key=("article_id", "model_name", "embedded_at"),
)
NEIGHBOURS = Table(
    "article_similarity",
    "article_id string, model_name string, neighbour_rank int, similar_article_id string, "
    "cosine double",
    key=("article_id", "model_name", "neighbour_rank"),
    export_order=("article_id", "model_name", "neighbour_rank"),
)
INDEX_VECTORS = Table(
    "article_vectors",
    "article_id string, model_name string, embedding array<float>",
    key=("article_id", "model_name"),
)
# Vectors are serialized as JSON arrays in CSV exports.
VECTOR_EXPORT = Table(
    INDEX_VECTORS.name,
    "article_id string, model_name string, embedding string",
    export_order=INDEX_VECTORS.key,
)
EXTENDED_AI_EXPORT = Table(
    AI_EXPORT.name,
    f"{AI_EXPORT.schema}, embedding string, top_similar_articles string",
    export_order=AI_EXPORT.export_order,
)

# Tables maintained by streaming and refresh jobs

ARR_COUNTS = Table(
    "company_arr_counts",
    "company_key string, observed_date date, arr_usd bigint, observations bigint",
    key=("company_key", "observed_date", "arr_usd"),
)
LATEST_ARR = Table(
    "company_arr_current",
    "company_key string, observed_date date, arr_usd double, observation_count_on_date bigint, "
    "observation_count bigint",
    key=("company_key",),
    bloom_filtered=True,
)
HOURLY_FAILURES = Table(
    "hourly_failures",
    "window_start timestamp, record_count bigint, missing_count bigint, "
    "not_disclosed_count bigint, unparseable_count bigint, fuzzy_count bigint, "
    "no_match_count bigint, parse_failure_rate double",
    key=("window_start",),
)
SEEN_CONTENT = Table(
    "seen_content",
    f"source_value_hash string, article_id string, {_LINEAGE_SCHEMA}, times_seen bigint, "
    "last_batch_id string",
    key=("source_value_hash",),
    bloom_filtered=True,
)
DISTINCT_CONTENT = Table(
    "distinct_content",
    f"source_value_hash string, {_build_string_schema(ARTICLE_FIELDS)}",
    key=("source_value_hash",),
)
RECORD_ARRIVALS = Table(
    "record_arrivals",
    f"{_LINEAGE_SCHEMA}, article_id string, ingested_at timestamp",
    audit="week bigint",
    partition_by="week",
)
VECTOR_ARRIVALS = Table(
    "vector_arrivals",
    "article_id string, model_name string, embedded_at timestamp",
    audit="week bigint",
    partition_by="week",
)
EMBEDDING_LAGS = Table(
    "embedding_lags",
    f"{_LINEAGE_SCHEMA}, model_name string, embedded_at timestamp, article_id string, lag_seconds bigint",
    key=(*ARRIVAL_ORDER, "model_name", "embedded_at"),
)
