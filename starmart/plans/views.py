"""Report views published in the ``dw`` layer, as Spark SQL over the published star tables.

The customer summary aggregates the fact per customer and city before the outer join to
the customer dimension, like :func:`starmart.operators.reports.customers_summary`; means
are one decimal division rounded half up to 16 places.
"""

from __future__ import annotations

_MEAN = ("CAST(CAST(sum(CAST(sf.profit AS DECIMAL(38,16))) AS DECIMAL(38,16)) "
         "/ CAST(count(*) AS DECIMAL(20,0)) AS DECIMAL(38,16))")
_SALES = "CAST(sum(CAST(sf.sales AS DECIMAL(38,4))) AS DECIMAL(38,4))"
_PROFIT = "CAST(sum(CAST(sf.profit AS DECIMAL(38,16))) AS DECIMAL(38,16))"

CUSTOMERS_SUMMARY_VIEW = f"""
WITH per_city AS (
  SELECT sf.cust_id, g.city, g.state, g.country, count(DISTINCT sf.order_id) AS total_orders,
         {_SALES} AS total_sales, {_PROFIT} AS total_profit
  FROM dw.sales_fact sf JOIN dw.geo_dim g ON sf.geo_id = g.geo_id
  GROUP BY sf.cust_id, g.city, g.state, g.country)
SELECT cd.cust_id, cd.customer_id, cd.customer_name, p.city, p.state, p.country,
       CAST(coalesce(p.total_orders, 0) AS BIGINT) AS total_orders, p.total_sales, p.total_profit
FROM dw.customer_dim cd LEFT JOIN per_city p ON cd.cust_id = p.cust_id"""

SALES_BY_CATEGORY_VIEW = f"""
SELECT p.category, count(DISTINCT sf.order_id) AS order_count, {_SALES} AS total_sales,
       {_PROFIT} AS total_profit, {_MEAN} AS avg_profit_per_order
FROM dw.sales_fact sf JOIN dw.product_dim p ON sf.prod_id = p.prod_id
GROUP BY p.category"""

SALES_BY_GEOGRAPHY_VIEW = f"""
SELECT g.country, g.state, g.city, count(DISTINCT sf.order_id) AS order_count,
       {_SALES} AS total_sales, {_PROFIT} AS total_profit, {_MEAN} AS avg_profit_per_order
FROM dw.sales_fact sf JOIN dw.geo_dim g ON sf.geo_id = g.geo_id
GROUP BY g.country, g.state, g.city"""

REPORT_VIEWS = {
    "dw.customers_summary": CUSTOMERS_SUMMARY_VIEW,
    "dw.v_customers_summary": CUSTOMERS_SUMMARY_VIEW,
    "dw.v_sales_by_category": SALES_BY_CATEGORY_VIEW,
    "dw.v_sales_by_geography": SALES_BY_GEOGRAPHY_VIEW,
}
