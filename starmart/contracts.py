"""Table contracts of the warehouse: column types, length limits, keys and descriptions.

The staging layer (``stg``) receives order lines, return notices and regional managers.
The star (``dw``) holds five dimensions around one sales fact. Spark's Parquet tables do not
enforce ``NOT NULL``, ``VARCHAR(n)``, ``NUMERIC(p,s)`` or keys, so these contracts are data
that the validation operators read.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

# Delivered order lines: the 21 staging columns plus the load timestamp.
ORDER_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "city", "state", "postal_code", "region",
    "product_id", "category", "subcategory", "product_name", "sales", "quantity",
    "discount", "profit",
]

DELIVERED_ORDER_LINES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sales", T.DecimalType(18, 4)),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.DecimalType(4, 2)),
    T.StructField("profit", T.DecimalType(28, 16)),
    T.StructField("loaded_at", T.TimestampType()),
])

DELIVERED_CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line_text", T.StringType()),
])

DELIVERED_RETURNS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("returned", T.BooleanType()),
])

DELIVERED_MANAGERS = T.StructType([
    T.StructField("person", T.StringType()),
    T.StructField("region", T.StringType()),
])

# Staging money types: NUMERIC(9,4) sales, NUMERIC(4,2) discount, NUMERIC(21,16) profit.
SALES_TYPE = T.DecimalType(9, 4)
DISCOUNT_TYPE = T.DecimalType(4, 2)
PROFIT_TYPE = T.DecimalType(21, 16)

# Report measure types: exact sums and means of the money columns.
SALES_TOTAL_TYPE = T.DecimalType(38, 4)
PROFIT_TOTAL_TYPE = T.DecimalType(38, 16)
MEAN_SCALE = 16

# Text lengths that the staging layer accepts, in Unicode code points.
ORDER_TEXT_LIMITS = {
    "order_id": 14,
    "ship_mode": 14,
    "customer_id": 8,
    "customer_name": 22,
    "segment": 12,
    "country": 13,
    "city": 17,
    "state": 20,
    "postal_code": 50,
    "region": 7,
    "product_id": 15,
    "category": 15,
    "subcategory": 11,
    "product_name": 127,
}

# Lengths that the source system declares, reported by the length check. Its segment is one
# shorter than 'Small Office', a regular segment that staging therefore accepts.
DECLARED_TEXT_LIMITS = ORDER_TEXT_LIMITS | {"segment": 11}

# A money value fits its staging type when its absolute value stays below this bound.
ORDER_MONEY_BOUNDS = {
    "sales": Decimal("100000"),
    "discount": Decimal("100"),
    "profit": Decimal("100000"),
}
ORDER_MONEY_TYPES = {"sales": SALES_TYPE, "discount": DISCOUNT_TYPE, "profit": PROFIT_TYPE}

# Every staging column is required except postal_code; loaded_at is not a staging column.
ORDER_REQUIRED = [c for c in ORDER_COLUMNS if c != "postal_code"]

# The content of a line: everything that identifies a replayed line, i.e. all but its ids.
LINE_CONTENT = [c for c in ORDER_COLUMNS if c != "row_id"]

# stg.returns and stg.people declared lengths.
RETURNS_TEXT_LIMITS = {"order_id": 25}
MANAGERS_TEXT_LIMITS = {"person": 17, "region": 7}

# Rules applied in order; a rejected line records the first one it breaks.
STAGING_RULES = ("not_null", "text_length", "numeric_range")

# Allowed-value rules that are reported but not enforced by the load.
VALUE_RULES = ("ship_after_order", "discount_in_range", "quantity_positive")

STAGED_ORDER_LINES = T.StructType(
    [f if f.name not in ORDER_MONEY_TYPES else T.StructField(f.name, ORDER_MONEY_TYPES[f.name])
     for f in DELIVERED_ORDER_LINES.fields]
)

# Star tables, with surrogate keys widened to bigint.
SHIPPING_DIM = T.StructType([
    T.StructField("ship_id", T.LongType(), False),
    T.StructField("shipping_mode", T.StringType()),
])
CUSTOMER_DIM = T.StructType([
    T.StructField("cust_id", T.LongType(), False),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
])
GEO_DIM = T.StructType([
    T.StructField("geo_id", T.LongType(), False),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
])
PRODUCT_DIM = T.StructType([
    T.StructField("prod_id", T.LongType(), False),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("segment", T.StringType()),
])
CALENDAR_DIM = T.StructType([
    T.StructField("dateid", T.IntegerType(), False),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("week_day", T.StringType()),
    T.StructField("leap", T.BooleanType()),
])
SALES_FACT = T.StructType([
    T.StructField("sales_id", T.LongType(), False),
    T.StructField("cust_id", T.LongType()),
    T.StructField("order_date_id", T.IntegerType()),
    T.StructField("ship_date_id", T.IntegerType()),
    T.StructField("prod_id", T.LongType()),
    T.StructField("ship_id", T.LongType()),
    T.StructField("geo_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("sales", SALES_TYPE),
    T.StructField("profit", PROFIT_TYPE),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", DISCOUNT_TYPE),
])

# Natural keys of each dimension, in the order keys are ranked.
SHIPPING_KEY = ["shipping_mode"]
CUSTOMER_KEY = ["customer_id"]
GEO_KEY = ["country", "city", "state", "postal_code"]
PRODUCT_KEY = ["product_id", "product_name", "category", "sub_category", "segment"]

# Table and view descriptions published in the catalog.
DESCRIPTIONS = {
    "stg.orders": "Order lines as delivered, typed and validated against the staging contract",
    "stg.people": "Regional managers, one row per person",
    "stg.returns": "Return notices; an order may be noticed several times",
    "dw.shipping_dim": "Shipping modes",
    "dw.customer_dim": "Customers with the name of their latest line",
    "dw.geo_dim": "Delivery locations: country, city, state and postal code",
    "dw.product_dim": "Products per name, category, subcategory and customer segment",
    "dw.calendar_dim": "One row per day covering every order and shipping date",
    "dw.sales_fact": "One row per clean order line with its dimension keys",
    "dw.customers_summary": "Orders, sales and profit per customer and delivery city",
    "dw.v_customers_summary": "Orders, sales and profit per customer and delivery city",
    "dw.v_sales_by_category": "Orders, sales and profit per product category",
    "dw.v_sales_by_geography": "Orders, sales and profit per country, state and city",
}

# What each column of the published tables and views holds.
COLUMN_DESCRIPTIONS = {
    "row_id": "Line id from the source system",
    "order_id": "Store code, order year and order number",
    "order_date": "Day of the order",
    "ship_date": "Day of shipping",
    "ship_mode": "Shipping mode as delivered",
    "customer_id": "Customer id from the source system",
    "customer_name": "Name of the customer",
    "segment": "Customer segment of the line",
    "country": "Country of delivery",
    "city": "City of delivery",
    "state": "State of delivery",
    "postal_code": "Postal code with leading zeros; NULL where a country has none",
    "region": "Sales region",
    "product_id": "Product id from the source system",
    "category": "Product category",
    "subcategory": "Product subcategory",
    "sub_category": "Product subcategory",
    "product_name": "Product name from the catalogue",
    "sales": "Revenue of the line after discount",
    "quantity": "Units sold",
    "discount": "Discount as a fraction of the price",
    "profit": "Profit of the line; negative for losses",
    "loaded_at": "When the line reached the warehouse; NULL for lines from CSV files",
    "person": "Name of the regional manager",
    "returned": "True when the return was accepted",
    "ship_id": "Key of the shipping mode",
    "shipping_mode": "Shipping mode",
    "cust_id": "Key of the customer",
    "geo_id": "Key of the delivery location",
    "prod_id": "Key of the product",
    "dateid": "Day as the number yyyymmdd",
    "year": "Calendar year",
    "quarter": "Quarter of the year",
    "month": "Month of the year",
    "week": "ISO week",
    "date": "Calendar day",
    "week_day": "English name of the weekday",
    "leap": "True in leap years",
    "sales_id": "Key of the fact row",
    "order_date_id": "Day of the order as the number yyyymmdd",
    "ship_date_id": "Day of shipping as the number yyyymmdd",
    "total_orders": "Number of different orders",
    "order_count": "Number of different orders",
    "total_sales": "Sum of sales",
    "total_profit": "Sum of profit",
    "avg_profit_per_order": "Mean profit per order line",
}

STAR_TABLES = ["shipping_dim", "customer_dim", "geo_dim", "product_dim", "calendar_dim", "sales_fact"]
STAR_SCHEMAS = {
    "shipping_dim": SHIPPING_DIM,
    "customer_dim": CUSTOMER_DIM,
    "geo_dim": GEO_DIM,
    "product_dim": PRODUCT_DIM,
    "calendar_dim": CALENDAR_DIM,
    "sales_fact": SALES_FACT,
}

# The nine published tables.
TABLE_SCHEMAS = {
    "stg.orders": STAGED_ORDER_LINES,
    "stg.people": DELIVERED_MANAGERS,
    "stg.returns": DELIVERED_RETURNS,
    **{f"dw.{name}": schema for name, schema in STAR_SCHEMAS.items()},
}
