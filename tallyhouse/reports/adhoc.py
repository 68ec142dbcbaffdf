"""Ad hoc Spark SQL queries that reference warehouse tables by name."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.star import Star
from tallyhouse.plans.warehouse import open_star

QUARTERLY_ITEM_SALES = """
SELECT d.year, d.quarter, p.product_category, s.seller_state,
       count(*) AS item_count,
       count(DISTINCT i.order_id) AS order_count,
       CAST(sum(i.item_total_value) AS DECIMAL(20, 2)) AS item_value
FROM fct_order_items i
JOIN dim_dates d ON d.date_day = CAST(i.order_purchase_timestamp AS DATE)
JOIN dim_products p ON p.product_id = i.product_id
JOIN dim_sellers s ON s.seller_id = i.seller_id
GROUP BY ALL
"""


def register_views(star: Star, names: Iterable[str] | None = None) -> None:
    """Register the named tables (all by default) as temporary views, such as ``raw_orders`` or ``fct_orders``."""
    for name in star if names is None else names:
        star[name].createOrReplaceTempView(name)


def adhoc_sql(
    spark: SparkSession, data_dir: str, query: str = QUARTERLY_ITEM_SALES
) -> DataFrame:
    """Run a SQL query over raw tables and models; by default, item sales by quarter, category and seller state.

    Only the tables whose names appear in the query are loaded.
    """
    star = open_star(spark, data_dir)
    register_views(star, set(re.findall(r"\w+", query.lower())).intersection(star))
    return spark.sql(query)
