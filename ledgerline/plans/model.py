"""End-to-end dataflow from landed records to the gold tables, built lazily."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.functions.amounts import with_amount
from ledgerline.functions.text import article_ref
from ledgerline.operators.joins import Lookup
from ledgerline.operators.selection import union_all
from ledgerline.operators.sizing import repartition_if_small
from ledgerline.plans import gold, silver
from ledgerline.plans.dates import build_convention_lookup, with_date
from ledgerline.plans.matching import NameResolver, ResolvedNames, with_company_match
from ledgerline.plans.taxonomy import Taxonomy
from ledgerline.runtime import run_concurrently
from ledgerline.settings import DEFAULT_SETTINGS, Settings
from ledgerline.sources.scratch import session_cached_property, store


@dataclass(frozen=True, eq=False)
class MasterData:
    """The company list, aliases, taxonomy and settings used to clean articles.

    Derived tables and lookups are built once and reused across batches.
    """

    company_list: DataFrame
    aliases: DataFrame
    category_map: DataFrame
    settings: Settings = DEFAULT_SETTINGS

    def digest(self) -> str:
        """Return a hash of the three tables' rows and the settings, for change detection."""
        row_hash = (
            F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(28)").alias("row_hash")
        )
        sources = (self.company_list, self.aliases, self.category_map)
        hashes = union_all(df.select(row_hash) for df in sources)
        (checksum,) = hashes.agg(F.sum("row_hash")).first()
        return hashlib.sha256(f"{checksum} {self.settings}".encode()).hexdigest()

    @session_cached_property
    def taxonomy(self) -> Taxonomy:
        """Maps categories and industries to codes."""
        return Taxonomy(self.category_map)

    @session_cached_property
    def resolver(self) -> NameResolver:
        """Maps raw company names to canonical names."""
        return NameResolver(self.company_list, self.aliases, self.settings)

    @session_cached_property
    def typed_companies(self) -> DataFrame:
        """`silver_companies` without the industry code."""
        return silver.typed_companies(self.company_list)

    @session_cached_property
    def silver_companies(self) -> DataFrame:
        """The full company list with typed columns and industry codes."""
        return self.taxonomy.with_code(self.typed_companies, "industry", "industry_std")

    @session_cached_property
    def dim_company(self) -> DataFrame:
        """The company dimension, with one row per company key."""
        return tables.DIM_COMPANY.public(
            gold.companies(self.silver_companies, self.settings)
        )

    @session_cached_property
    def founding_years(self) -> Lookup:
        """Founding years by exact company name."""
        return gold.founding_years(self.typed_companies)


@dataclass(frozen=True, eq=False)
class CleanArticles:
    """Builds the silver layer and its derived tables from landed records.

    Date conventions are inferred per batch, so `records` must contain complete batches or be a
    subset of `whole_batches`. Distinct company names are resolved on first use. The tables
    themselves stay lazy, so each caller reads and parses only the columns that it needs.
    """

    records: DataFrame
    master: MasterData
    whole_batches: DataFrame | None = None

    def narrowed_to(self, subset: DataFrame) -> CleanArticles:
        """Materialize `subset` and clean it with the same master data and date conventions."""
        return CleanArticles(store(subset), self.master, self._batches())

    def of_articles(self, articles: DataFrame) -> CleanArticles:
        """Apply `narrowed_to` to all deliveries whose ``article_id`` is in `articles`."""
        id_lookup = Lookup(
            articles.select(article_ref().alias("article")).distinct(), ["article"]
        )
        keyed_records = self.records.withColumn("article", article_ref())
        return self.narrowed_to(
            id_lookup.onto(
                keyed_records, spread_by=tables.ARRIVAL_ORDER, how="left_semi"
            ).drop("article")
        )

    def with_values(self, rows: DataFrame) -> DataFrame:
        """Parse the raw date and amount columns of `rows`, such as rows from `matched`."""
        dated_rows = with_date(rows, "published_date_raw", self.conventions)
        return with_amount(dated_rows, "revenue_raw", self.master.settings)

    @cached_property
    def conventions(self) -> Lookup:
        """The date convention (day-first or month-first) of each batch."""
        return build_convention_lookup(self._batches())

    @cached_property
    def names(self) -> ResolvedNames:
        """The canonical name and match method for each matched raw company name."""
        return self.master.resolver.resolve(self.records)

    @cached_property
    def matched(self) -> DataFrame:
        """All records with their company match. This step is also valid for partial batches."""
        return with_company_match(self._raw(), self.names)

    @cached_property
    def parsed(self) -> DataFrame:
        """All records with company, date and amount, enough to build the fact and quarantine tables."""
        parsed_records, resolved_names = run_concurrently(
            self.records.sparkSession,
            lambda: self.with_values(self._raw()),
            lambda: self.names,
        )
        return with_company_match(parsed_records, resolved_names)

    def stored_outcomes(self) -> DataFrame:
        """Materialize `parsed` without the columns that only the article dimension needs."""
        return store(
            self.parsed.drop(
                *tables.ARTICLE_TEXT, "author", "word_count", "category_raw"
            )
        )

    @cached_property
    def silver(self) -> DataFrame:
        """The complete silver layer: `parsed` with the category code."""
        return self.master.taxonomy.with_code(
            self.parsed, "category_raw", "category_std"
        )

    @property
    def latest_texts(self) -> DataFrame:
        """The latest delivery of each article, before parsing and company matching."""
        return gold.get_latest_deliveries(self._raw())

    @property
    def audited_fact(self) -> DataFrame:
        """The fact table with company age and the warehouse audit columns."""
        return gold.audited_fact(self.parsed, self.master.founding_years)

    @property
    def star(self) -> DataFrame:
        """Observations joined to the article and company dimensions."""
        return self._with_text(self._star_without_text())

    @property
    def ai_selection(self) -> DataFrame:
        """The AI export rows, including the filter columns but excluding article text."""
        return gold.filter_ai_observations(
            self._star_without_text(), self.master.settings
        )

    @property
    def ai_articles(self) -> DataFrame:
        """`ai_selection` with the article text columns."""
        return self._with_text(self.ai_selection)

    def _star_without_text(self) -> DataFrame:
        """Build the star join from one narrow materialized table, so records are parsed once."""
        star_input = store(self.silver.select(*gold.STAR_INPUT_COLUMNS))
        fact = gold.with_company_age(
            gold.observations(star_input), self.master.founding_years
        )
        articles = gold.get_latest_deliveries(star_input).withColumns(
            {
                "published_year": F.year("published_date"),
                "record": F.struct(*tables.ARRIVAL_ORDER),
            }
        )
        return gold.star(fact, articles, self.master.dim_company, text=["record"])

    def _with_text(self, rows: DataFrame) -> DataFrame:
        """Replace the ``record`` join key with the article text columns, preserving column order."""
        texts = silver.nullify_blanks(self.records, tables.ARTICLE_TEXT).select(
            F.struct(*tables.ARRIVAL_ORDER).alias("record"), *tables.ARTICLE_TEXT
        )
        key_index = rows.columns.index("record")
        return (
            Lookup(rows, ["record"])
            .onto(texts, spread_by=["record"], how="inner")
            .select(
                *rows.columns[:key_index],
                *tables.ARTICLE_TEXT,
                *rows.columns[key_index + 1 :],
            )
        )

    def _batches(self) -> DataFrame:
        return self.records if self.whole_batches is None else self.whole_batches

    def _raw(self) -> DataFrame:
        return silver.with_raw_fields(
            repartition_if_small(self.records, tables.ARRIVAL_ORDER)
        )


def build_gold_tables(
    silver_articles: DataFrame, master: MasterData
) -> dict[tables.Table, DataFrame]:
    """Build the five gold tables. Materialize `silver_articles` first, as it is read repeatedly.

    The results can be read repeatedly: the two that require large shuffles are materialized.
    """
    dim_article, observations = run_concurrently(
        silver_articles.sparkSession,
        lambda: gold.build_articles_from_stored(silver_articles),
        lambda: gold.build_observations_from_stored(silver_articles),
    )
    fact = gold.with_company_age(observations, master.founding_years)
    export = gold.ai_articles(fact, dim_article, master.dim_company, master.settings)
    export, quarantine = run_concurrently(
        silver_articles.sparkSession,
        lambda: store(tables.AI_EXPORT.public(export)),
        lambda: store(tables.QUARANTINE.public(gold.quarantine(silver_articles))),
    )
    return {
        tables.DIM_COMPANY: master.dim_company,
        tables.DIM_ARTICLE: dim_article,
        tables.FACT: fact,
        tables.QUARANTINE: quarantine,
        tables.AI_EXPORT: export,
    }
