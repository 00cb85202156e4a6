"""Entity resolution: maps raw company names to canonical names.

Each distinct raw name is resolved once and the results are joined back to the records, so the cost
of resolving a name does not depend on its frequency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import has_text, normalize_match_name
from ledgerline.operators.fuzzy import FuzzyIndex
from ledgerline.operators.joins import Lookup, join_similar_sized, salted_join
from ledgerline.operators.key_sets import KeySet
from ledgerline.operators.sizing import hot_groups
from ledgerline.runtime import run_concurrently
from ledgerline.settings import DEFAULT_SETTINGS, Settings
from ledgerline.sources.scratch import session_cached_property, store

NO_MATCH = "no_match"


def build_registry(
    companies: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a registry with one canonical name per non-empty normalized name (``match_form``).

    When names normalize to the same value, keep the last row's name and the first row's position.
    ``name_count`` is the number of rows merged.
    """
    return (
        companies.withColumn(
            "match_form", normalize_match_name("company_name", settings.legal_suffixes)
        )
        .filter("match_form != ''")
        .groupBy("match_form")
        .agg(
            F.max(F.struct("source_row_num", "company_name"))["company_name"].alias(
                "company_name"
            ),
            F.min("source_row_num").alias("first_row_num"),
            F.count("*").alias("name_count"),
        )
    )


class ResolvedNames(Lookup):
    """Lookup of the canonical name and match method for the `matched` raw names of a record set.

    `inexact` holds all of the records' raw names that have no exact match, resolved or not.
    """

    def __init__(self, matched: DataFrame, inexact: DataFrame) -> None:
        super().__init__(matched, ["company_name_raw"])
        self._inexact = None if self.fits_broadcast else KeySet(inexact, self.keys)

    def onto_records(self, records: DataFrame) -> DataFrame:
        """Join the resolved names back to their source records, or any subset of them.

        If the lookup is too large to broadcast, records whose raw name is not in `inexact` use it
        as their canonical name, and only the remaining records are shuffled.
        """
        spread_by = ["source_file", "source_row_num"]
        if self._inexact is None:
            return self.onto(records, spread_by=spread_by)
        records_to_join, exact_records = self._inexact.split(records)
        joined = self.onto(records_to_join, spread_by=spread_by, like=records)
        raw_name = F.col("company_name_raw")
        exact_match_columns = {
            "company_name": raw_name,
            "match_method": F.when(raw_name.isNotNull(), "exact"),
        }
        return joined.unionByName(exact_records.withColumns(exact_match_columns))


class NameResolver:
    """Resolves raw company names through four tiers: exact, normalized, alias and fuzzy."""

    def __init__(
        self,
        companies: DataFrame,
        aliases: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.companies = companies
        self.aliases = aliases
        self.settings = settings
        self._registry = build_registry(companies, settings)

    @session_cached_property
    def index(self) -> FuzzyIndex:
        """The registry, materialized and indexed for similarity joins."""
        return FuzzyIndex(self._registry, "match_form")

    def direct_matches(self, raw_names: DataFrame) -> DataFrame:
        """Apply exact, normalized and alias matching to distinct ``company_name_raw`` values.

        Adds ``match_form``, ``company_name`` and ``match_method``; the last two are null for
        unmatched names. Exact and alias matches compare raw text. Alias targets are used as is.
        """
        raw_name = F.col("company_name_raw")
        is_exact_match = self.companies.filter(
            F.col("company_name") == raw_name.outer()
        ).exists()
        registry_lookup = self._registry.selectExpr(
            "match_form", "company_name AS registry_name"
        )
        alias_lookup = self.aliases.filter(has_text("company_name")).selectExpr(
            "alias_name AS company_name_raw", "company_name AS alias_target", "is_lossy"
        )
        match_form = normalize_match_name(
            "company_name_raw", self.settings.legal_suffixes
        )
        normalized_names = raw_names.withColumn("match_form", match_form)
        return (
            join_similar_sized(
                normalized_names,
                registry_lookup,
                ["match_form"],
                spread_by=["company_name_raw"],
            )
            .join(alias_lookup, "company_name_raw", "left")
            .withColumn("exact_name", F.when(is_exact_match, raw_name))
            .selectExpr(
                "company_name_raw",
                "match_form",
                "coalesce(exact_name, registry_name, alias_target) AS company_name",
                """CASE WHEN exact_name IS NOT NULL THEN 'exact'
                        WHEN registry_name IS NOT NULL THEN 'normalized'
                        WHEN is_lossy THEN 'alias_lossy'
                        WHEN alias_target IS NOT NULL THEN 'alias'
                   END AS match_method""",
            )
        )

    def closest_entries(
        self, normalized_names: DataFrame, threshold: float
    ) -> DataFrame:
        """Find the best registry entry scoring at least `threshold` for each ``match_form``.

        Returns ``match_form``, ``company_name`` and ``match_score``. Ties go to the earliest entry.
        """
        entries = self.index.entries.withColumnRenamed("match_form", "entry")
        matches = self.index.matches(normalized_names, threshold)
        return (
            join_similar_sized(
                matches, entries, ["entry"], spread_by=["probe"], how="inner"
            )
            .groupBy(F.col("probe").alias("match_form"))
            .agg(
                F.expr(
                    "min_by(company_name, struct(-score, first_row_num, entry)) company_name"
                ),
                F.max("score").alias("match_score"),
            )
        )

    def resolve(
        self, records: DataFrame, name_column: str = "company_name"
    ) -> ResolvedNames:
        """Resolve the company names in `name_column` for use with `with_company_match`.

        Fuzzy matching runs only on names that the cheaper tiers leave unmatched.
        """
        raw_names = records.select(
            F.col(name_column).alias("company_name_raw")
        ).distinct()
        direct_results, _ = run_concurrently(
            records.sparkSession,
            lambda: store(self.direct_matches(raw_names)),
            lambda: self.index,
        )
        unmatched = direct_results.filter(
            "match_method IS NULL AND match_form != ''"
        ).drop("company_name")
        fuzzy_matches = salted_join(
            unmatched,
            self.closest_entries(unmatched, self.settings.accept_score),
            ["match_form"],
            hot=hot_groups(unmatched, ["match_form"]),
            spread_by=["company_name_raw"],
        ).selectExpr("company_name_raw", "company_name", "'fuzzy' AS match_method")
        direct_matches = direct_results.filter("match_method IS NOT NULL").drop(
            "match_form"
        )
        inexact = direct_results.filter("NOT match_method <=> 'exact'")
        return ResolvedNames(direct_matches.unionByName(store(fuzzy_matches)), inexact)


def with_company_match(records: DataFrame, resolved_names: ResolvedNames) -> DataFrame:
    """Add ``company_name`` and ``match_method`` by looking up ``company_name_raw``."""
    return resolved_names.onto_records(records).withColumn(
        "match_method", F.coalesce("match_method", F.lit(NO_MATCH))
    )


def merge_aliases(aliases: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `aliases` by ``alias_name``."""
    return aliases.join(updates, "alias_name", "left_anti").unionByName(updates)


def find_rematched_rows(
    silver: DataFrame, aliases: DataFrame, resolver: NameResolver
) -> DataFrame:
    """Rematch silver rows whose raw name is in `aliases` and return those whose match changed."""
    raw_names = aliases.selectExpr("alias_name AS company_name_raw")
    match = F.struct("company_name", "match_method")
    affected = (
        Lookup(raw_names, ["company_name_raw"])
        .onto(silver, spread_by=["source_file", "source_row_num"], how="left_semi")
        .withColumn("earlier_match", match)
        .drop("company_name", "match_method")
    )
    resolved = with_company_match(
        affected, resolver.resolve(raw_names, "company_name_raw")
    )
    return resolved.filter(~match.eqNullSafe(F.col("earlier_match"))).drop(
        "earlier_match"
    )
