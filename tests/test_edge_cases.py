"""Edge cases on small hand-built order lines (all names, ids and amounts are made up)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import contracts as C
from starmart.operators import constraints as K
from starmart.operators import quality as Q
from starmart.operators import reports as R
from starmart.operators.dimensions import build_calendar_dim
from starmart.operators.staging import stage_orders
from starmart.plans.star import Star, StarBuild


def line(row_id, **over):
    base = dict(row_id=row_id, order_id=f"AB-2020-{row_id:06d}", order_date=dt.date(2020, 3, 1),
                ship_date=dt.date(2020, 3, 2), ship_mode="Standard", customer_id="AB000001",
                customer_name="Ann Example", segment="Business", country="Westmark", city="Olk",
                state="Normar", postal_code="01234", region="East", product_id="STA-LA-00000001",
                category="Stationery", subcategory="Labels", product_name="Label",
                sales=Decimal("10.0000"), quantity=1, discount=Decimal("0.00"),
                profit=Decimal("1.0000000000000000"), loaded_at=dt.datetime(2020, 3, 3, 8, 0))
    base.update(over)
    return tuple(base[f.name] for f in C.DELIVERED_ORDER_LINES.fields)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, C.DELIVERED_ORDER_LINES)


def test_money_bounds_and_names(spark):
    rows = [line(1, sales=Decimal("99999.9999")), line(2, sales=Decimal("100000.0000")),
            line(3, customer_name=None), line(4, customer_name="N" * 23),
            line(5, customer_name="N" * 22 + "   "), line(6, profit=Decimal("-100000.0000000000000000")),
            line(6, profit=Decimal("-100000.0000000000000000"))]
    staged = stage_orders(lines_df(spark, rows))
    assert sorted(r["row_id"] for r in staged.rows.collect()) == [1, 5]
    assert sorted((r["row_id"], r["rule"]) for r in staged.quarantine.collect()) == [
        (2, "numeric_range"), (3, "not_null"), (4, "text_length"), (6, "numeric_range")]
    cut = staged.rows.where("row_id = 5").first()["customer_name"]
    assert cut == "N" * 22


def test_postal_code_keeps_leading_zero_and_null_codes_share_a_location(spark):
    rows = [line(1), line(2, postal_code=None, order_id="AB-2020-900001"),
            line(3, postal_code=None, order_id="AB-2020-900002", sales=Decimal("3.0000"))]
    build = StarBuild(lines_df(spark, rows))
    geo = sorted((r["postal_code"] or "") for r in build.geo_dim.collect())
    assert geo == ["", "01234"]
    assert build.sales_fact.count() == 3
    assert K.check_unique(build).count() == 0


def test_idle_customer_and_cities(spark):
    rows = [line(1), line(2), line(3, order_id="AB-2020-000001", city="Olk",
                                                              state="Ulfen Coast", postal_code="99999"),
            line(4, customer_id="CD000002", customer_name="Cy Example", profit=Decimal("0E-16"),
                 order_id="AB-2020-000009")]
    build = StarBuild(lines_df(spark, rows))
    idle = spark.createDataFrame([(99, "ZZ000099", "Zed Idle")], C.CUSTOMER_DIM)
    star = Star(build.shipping_dim, build.customer_dim.unionByName(idle), build.geo_dim,
                build.product_dim, build.calendar_dim, build.sales_fact)
    summary = {(r["customer_id"], r["state"]): r for r in R.customers_summary(star).collect()}
    assert summary[("ZZ000099", None)]["total_orders"] == 0
    assert summary[("ZZ000099", None)]["total_sales"] is None
    assert summary[("AB000001", "Normar")]["total_orders"] == 2
    assert summary[("AB000001", "Ulfen Coast")]["total_orders"] == 1
    cities = R.profit_by_city(build).collect()
    assert sorted((r["city"], r["state"]) for r in cities) == [
        ("Olk", "Normar"), ("Olk", "Ulfen Coast")]
    assert Q.negative_profit(build.sales_fact).first()[0] == 0
    assert Q.city_totals(R.profit_by_city(build)).first()["unique_cities"] == 2


def test_top_ten_tie_break(spark):
    rows = [line(i, city=f"City{i:02d}", profit=Decimal("5.0000000000000000"), order_id=f"AB-2020-{i:06d}")
            for i in range(1, 13)]
    build = StarBuild(lines_df(spark, rows))
    top = [r["city"] for r in R.top_cities_by_avg_profit(build).collect()]
    assert top == [f"City{i:02d}" for i in range(1, 11)]


def test_half_up_means(spark):
    rows = [line(1, profit=Decimal("0.0000000000000001")), line(2, profit=Decimal("0E-16"),
                                                               order_id="AB-2020-000777")]
    build = StarBuild(lines_df(spark, rows))
    assert Q.fact_totals(build.sales_fact).first()["avg_profit"] == Decimal("0.0000000000000001")
    neg = [line(1, profit=Decimal("-0.0000000000000001")), line(2, profit=Decimal("0E-16"),
                                                                order_id="AB-2020-000777")]
    build = StarBuild(lines_df(spark, neg))
    assert Q.fact_totals(build.sales_fact).first()["avg_profit"] == Decimal("-0.0000000000000001")


def test_empty_fact(spark, small_build):
    empty = small_build.sales_fact.where(F.lit(False))
    star = Star(small_build.shipping_dim, small_build.customer_dim, small_build.geo_dim,
                small_build.product_dim, small_build.calendar_dim, empty)
    assert sorted(tuple(r) for r in K.orphans(star).collect()) == [
        ("customer_dim", 0), ("geo_dim", 0), ("product_dim", 0), ("shipping_dim", 0)]
    totals = Q.fact_totals(empty).first()
    assert totals["total_records"] == 0 and totals["total_sales"] is None
    assert Q.discount_range(empty).first()["avg_discount"] is None


def test_calendar_day(spark):
    rows = [line(1, order_date=dt.date(2016, 1, 3), ship_date=dt.date(2016, 1, 1))]
    cal = {r["dateid"]: r for r in build_calendar_dim(lines_df(spark, rows)).collect()}
    assert sorted(cal) == [20160101, 20160102, 20160103]
    day = cal[20160103]
    assert (day["week"], day["week_day"], day["leap"], day["quarter"]) == (53, "Sunday", True, 1)


def test_replays_keep_lowest_id(spark):
    same = "AB-2020-000100"
    rows = [line(5, order_id=same), line(3, order_id=same),
            line(9, order_id=same, loaded_at=dt.datetime(2020, 4, 1)),
            line(7, order_id=same, city="Olk ")]
    build = StarBuild(lines_df(spark, rows))
    assert sorted(r["row_id"] for r in build.clean.collect()) == [3, 7]
    assert sorted((r["row_id"], r["kept_row_id"]) for r in build.removed.collect()) == [(5, 3), (9, 3)]


@pytest.mark.parametrize("value,ok", [("Standard", True), ("x" * 14 + "  ", True), ("x" * 15, False)])
def test_trailing_spaces_do_not_count(spark, value, ok):
    staged = stage_orders(lines_df(spark, [line(1, ship_mode=value)]))
    assert (staged.rows.count() == 1) is ok
