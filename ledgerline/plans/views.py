"""Reporting views defined as Spark SQL over a named fact table, so a catalog can persist them.

They are equivalent to `arr_series.compute_latest_arr` and `arr_series.compute_quarterly_arr`. As in
`operators.quantiles`, a fine-grained histogram of amounts locates each group's median, so no task
has to sort all of a company's rows.
"""

from __future__ import annotations

from ledgerline.operators.quantiles import BANDS_PER_LOG
from ledgerline.plans.arr_series import (
    COMPANY_DAY_KEY,
    COMPANY_QUARTER_KEY,
    IS_AMBIGUOUS,
)

# CTEs that derive ``medians`` from ``observed``: each group's ``median`` and ``total`` row count.
MEDIANS_TEMPLATE = """
    amounts AS (
        SELECT {keys}, arr_usd, floor(log1p(arr_usd) * {bands}) AS band, count(*) AS times
        FROM observed GROUP BY ALL),
    bands AS (
        SELECT *, sum(size) OVER (PARTITION BY {keys}) AS total,
               sum(size) OVER (PARTITION BY {keys} ORDER BY band) - size AS below
        FROM (SELECT {keys}, band, sum(times) AS size FROM amounts GROUP BY ALL)),
    middle AS (
        SELECT {keys}, total, double(arr_usd) AS amount,
               below + sum(times) OVER (PARTITION BY {keys}, band ORDER BY arr_usd) AS so_far
        FROM amounts JOIN bands USING ({keys}, band)
        WHERE total BETWEEN 2 * below AND 2 * (below + size)),
    medians AS (
        SELECT {keys}, total, (min(amount) FILTER (WHERE 2 * so_far >= total)
                               + min(amount) FILTER (WHERE 2 * so_far > total)) / 2 AS median
        FROM middle GROUP BY {keys}, total)
"""

LATEST_ARR_TEMPLATE = """
    WITH observed AS (
        SELECT * FROM {fact}
        LEFT SEMI JOIN (SELECT company_key, max(observed_date) AS observed_date
                        FROM {fact} GROUP BY company_key) USING ({keys})),
    {medians}
    SELECT {keys}, median AS arr_usd, total AS observation_count_on_date FROM medians
"""

QUARTERLY_ARR_TEMPLATE = """
    WITH observed AS (
        SELECT *, year(observed_date) AS observed_year, quarter(observed_date) AS observed_quarter
        FROM {fact}),
    {medians}
    SELECT {keys}, median AS median_arr_usd, min_arr_usd, max_arr_usd,
           total AS observation_count, ambiguous_count
    FROM medians
    JOIN (SELECT {keys}, min(arr_usd) AS min_arr_usd, max(arr_usd) AS max_arr_usd,
                 count_if({is_ambiguous}) AS ambiguous_count
          FROM observed GROUP BY ALL) USING ({keys})
"""


def latest_arr_sql(fact: str) -> str:
    """Return SQL for each company's median ARR on its latest observed date in table `fact`."""
    return _render_view_sql(LATEST_ARR_TEMPLATE, fact, ", ".join(COMPANY_DAY_KEY))


def quarterly_arr_sql(fact: str) -> str:
    """Return SQL for ARR median, min, max and counts per company and quarter in table `fact`."""
    return _render_view_sql(
        QUARTERLY_ARR_TEMPLATE, fact, ", ".join(COMPANY_QUARTER_KEY)
    )


def _render_view_sql(template: str, fact: str, keys: str) -> str:
    median_ctes = MEDIANS_TEMPLATE.format(keys=keys, bands=BANDS_PER_LOG)
    return template.format(
        fact=fact, keys=keys, medians=median_ctes, is_ambiguous=IS_AMBIGUOUS
    )
