"""Map free-text category and industry labels to taxonomy codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import normalize_label
from ledgerline.operators.joins import Lookup

UNKNOWN = "UNKNOWN"


def explode_label_variants(category_map: DataFrame) -> DataFrame:
    """Return one row per non-blank variant, as ``label_norm``, with its code and entry number."""
    return (
        category_map.select(
            "category_code", "entry_num", F.explode("variants").alias("variant")
        )
        .select(
            normalize_label("variant").alias("label_norm"), "category_code", "entry_num"
        )
        .filter("label_norm != ''")
    )


def build_label_lookup(category_map: DataFrame) -> DataFrame:
    """Map each ``label_norm`` to one ``category_code``, using the last entry on conflicts."""
    return (
        explode_label_variants(category_map)
        .groupBy("label_norm")
        .agg(
            F.max(F.struct("entry_num", "category_code"))["category_code"].alias(
                "category_code"
            )
        )
    )


class Taxonomy:
    """Taxonomy code lookup that can be joined to any table with a label column."""

    def __init__(self, category_map: DataFrame) -> None:
        self._codes = Lookup(build_label_lookup(category_map), ["label_norm"])

    def with_code(
        self,
        df: DataFrame,
        label_col: str,
        output_col: str,
        spread_by: str = "source_row_num",
    ) -> DataFrame:
        """Add the code as `output_col`, or ``UNKNOWN`` if unmapped. Ignores case and spacing."""
        normalized_df = df.withColumn("label_norm", normalize_label(label_col))
        return (
            self._codes.onto(normalized_df, spread_by=[spread_by])
            .withColumn(output_col, F.coalesce("category_code", F.lit(UNKNOWN)))
            .drop("label_norm", "category_code")
        )


def count_label_usage(
    records: DataFrame, companies: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Count the article records and companies that use each label, and add its taxonomy code.

    Frequent ``UNKNOWN`` labels are good candidates to add to the taxonomy.
    """
    occurrences = records.selectExpr(
        "category AS label", "1L AS records", "0L AS companies"
    ).unionByName(
        companies.selectExpr("industry AS label", "0L AS records", "1L AS companies")
    )
    counts = occurrences.groupBy(normalize_label("label").alias("label")).agg(
        F.sum("records").alias("record_count"),
        F.sum("companies").alias("company_count"),
    )
    return taxonomy.with_code(
        counts, "label", "category_std", spread_by="label"
    ).selectExpr("label AS label_norm", "category_std", "record_count", "company_count")
