"""Staging of CSV files, return notices and managers against reference SQL, plus laws."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import contracts as C
from starmart import jobs
from starmart.operators import staging as ST
from starmart.operators.validation import text_length_violations
from starmart.plans.recovery import CsvQuarantine
from starmart.sources import csv_feed as CSV
from starmart.sources.tables import read_feed_csv, read_managers, read_returns
from tests.oracle import assert_matches


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_stage_orders_csv(spark, folder):
    staged = CSV.stage_feed(read_feed_csv(spark, folder))
    assert_matches(staged.rows, folder, CSV.STAGE_ORDERS_CSV_SQL)


def test_csv_every_body_line_accounted_for(spark, folder):
    feed = read_feed_csv(spark, folder)
    staged = CSV.stage_feed(feed)
    body = feed.dropDuplicates(["file_name", "line_no"]).where("line_no > 1 AND line_text <> ''")
    assert staged.rows.count() + staged.quarantine.count() == body.count()


def test_stage_returns(spark, folder):
    staged = ST.stage_returns(read_returns(spark, folder))
    assert_matches(staged.rows, folder, ST.STAGE_RETURNS_SQL)
    assert staged.rows.count() + staged.quarantine.count() == read_returns(spark, folder).count()


def test_stage_managers(spark, folder):
    assert_matches(ST.stage_managers(read_managers(spark, folder)).rows, folder,
                   ST.STAGE_MANAGERS_SQL)


def test_manager_with_two_regions_is_quarantined(spark):
    # Made-up managers for the test.
    rows = [("Ann Example", "East"), ("Ann Example", "West"), ("Bo Example", "North"),
            ("Bo Example", "North"), (None, "South"), ("Cy Example", "Far Away Land")]
    staged = ST.stage_managers(spark.createDataFrame(rows, "person string, region string"))
    assert sorted(tuple(r) for r in staged.rows.collect()) == [("Bo Example", "North")]
    rules = sorted((r["person"] or "", r["rule"]) for r in staged.quarantine.collect())
    assert rules == [("", "not_null"), ("Ann Example", "primary_key"),
                     ("Ann Example", "primary_key"), ("Cy Example", "text_length")]


def test_csv_parser_edge_cases(spark):
    header = ",".join(["row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
                       "customer_name", "segment", "country", "city", "state", "postal_code",
                       "region", "product_id", "category", "subcategory", "product_name", "sales",
                       "quantity", "discount", "profit"])
    good = ('7,AB-2020-000001,2020-01-02,2020-01-03,Standard,AB000001,"Doe, Jane",Business,'
            'Westmark,Olk,Normar,01234,East,STA-LA-00000001,Stationery,Labels,'
            '"Label ""XL""",12.5000,2,0.10,1.2500000000000000')
    lines = [("f1.csv", 1, "﻿" + header), ("f1.csv", 2, good), ("f1.csv", 3, ""),
             ("f1.csv", 4, good.replace("2020-01-02", "02.01.2020").replace("7,", "8,", 1)),
             ("f1.csv", 5, good.replace(",2,", ",two,").replace("7,", "9,", 1)),
             ("f1.csv", 6, "10,AB-2020-000001,2020-01-02"),
             ("f2.csv", 1, header), ("f2.csv", 2, good), ("f2.csv", 2, good)]
    staged = CSV.stage_feed(spark.createDataFrame(lines, "file_name string, line_no int, line_text string"))
    rows = staged.rows.collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row["file_name"], row["line_no"]) == ("f1.csv", 2)
    assert row["customer_name"] == "Doe, Jane" and row["product_name"] == 'Label "XL"'
    assert row["postal_code"] == "01234"
    reasons = sorted((r["file_name"], r["line_no"], r["reason"]) for r in staged.quarantine.collect())
    assert reasons == [("f1.csv", 4, "parse"), ("f1.csv", 5, "parse"), ("f1.csv", 6, "parse"),
                       ("f2.csv", 2, "duplicate_row")]
    assert staged.rows.where(F.col("sales") == 12.5).count() == 1


def test_small_office_lines_are_staged(spark):
    # A made-up line; every value is written out, so the expected result rests on no shared constant.
    line = (5, "AB-2020-000001", dt.date(2020, 1, 2), dt.date(2020, 1, 3), "Standard", "AB000001", "Jo Example",
            "Small Office", "Westmark", "Olk", "Normar", "01234", "East", "STA-LA-00000001", "Stationery",
            "Labels", "Label", Decimal("12.5"), 2, Decimal("0.1"), Decimal("1.25"), dt.datetime(2020, 1, 4))
    longer = (6, *line[1:7], "Small Offices", *line[8:])
    lines = spark.createDataFrame([line, longer], C.DELIVERED_ORDER_LINES)
    staged = ST.stage_orders(lines)
    assert [(r["row_id"], r["segment"]) for r in staged.rows.collect()] == [(5, "Small Office")]
    assert [tuple(r) for r in staged.quarantine.collect()] == [(6, "text_length")]
    reported = {tuple(r) for r in text_length_violations(lines).collect()}
    assert reported == {(5, "segment", 12, 11), (6, "segment", 13, 11)}


def test_recovered_csv_lines_leave_the_quarantine_once(spark, folder, tmp_path):
    rows = jobs.recover_csv_rejects(spark, folder, root=str(tmp_path))
    assert_matches(rows, folder, CSV.RECOVER_CSV_REJECTS_SQL)
    quarantine = CsvQuarantine(spark, str(tmp_path))
    before = CSV.stage_feed(read_feed_csv(spark, folder))
    assert rows.count() > 0 and rows.count() + quarantine.lines().count() == before.quarantine.count()
    assert rows.join(before.rows, "row_id", "left_semi").isEmpty()
    versions = quarantine.versions()
    again = jobs.recover_csv_rejects(spark, folder, root=str(tmp_path))
    assert quarantine.versions() == versions and sorted(again.collect()) == sorted(rows.collect())
