"""Register the warehouse's tables and reporting views in the Spark catalog for SQL analysts.

They are created as permanent views in the session catalog, so no server is required. Spark's
default catalog is shared by all sessions of an application; with a metastore, the views also
persist across applications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import tables
from ledgerline.jobs.merging import LATEST_VIEW, QUARTERLY_VIEW
from ledgerline.plans import views
from ledgerline.sources.warehouse import Warehouse

REPORTING_VIEWS = {
    f"vw_{LATEST_VIEW}": views.latest_arr_sql,
    f"vw_{QUARTERLY_VIEW}": views.quarterly_arr_sql,
}
PUBLISHED_NAMES = (*[table.name for table in tables.STAR_TABLES], *REPORTING_VIEWS)


def publish_to_catalog(warehouse: Warehouse, namespace: str) -> None:
    """Register `PUBLISHED_NAMES` as views in `namespace`. This is a metadata-only operation.

    The views reflect later loads by any writer that shares the catalog, whether or not that writer
    published them. Publishing is idempotent and can also be used to recreate the views in a new
    catalog.
    """
    warehouse.name_tables(namespace, tables.STAR_TABLES)
    fact_table = f"`{namespace}`.{tables.FACT.name}"
    for name, build_sql in REPORTING_VIEWS.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW `{namespace}`.{name} AS {build_sql(fact_table)}"
        )


def run_query(spark: SparkSession, namespace: str, sql: str) -> DataFrame:
    """Run `sql` against the published views in `namespace`, using a new, isolated session."""
    session = spark.newSession()
    session.sql("USE NAMESPACE IDENTIFIER(:namespace)", {"namespace": f"`{namespace}`"})
    return session.sql(sql)
