"""Text, date and number cleansing on hand-made odd values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quaymart.functions import cleanse as C


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_integer_text(spark):
    values = ["40", " 40 ", "+7", "-1", "", None, "40.5", "1.200", "4O", "1_000", "٤٠", "abc", "trinta"]
    assert one_column(spark, values, C.integer_value) == [40, 40, 7, -1] + [None] * 9


def test_dates(spark):
    values = ["1/2/2024", "01/02/2024", "31/12/2019", "29/02/2016", "", None, "31/02/2015", "29/02/2015",
              "00/01/2014", "2016-03-04", "4/5/16", "15-06-2013", " 1/2/2024", "1/2/0000", "001/2/2024"]
    expected = [dt.date(2024, 2, 1), dt.date(2024, 2, 1), dt.date(2019, 12, 31), dt.date(2016, 2, 29)] + [None] * 11
    assert one_column(spark, values, C.parse_dmy) == expected


def test_fee_amounts(spark):
    values = ["1.234,56", "1234,5", "12.50", "1234", "", None, "n/a", "USD 100", "1 234,00", "1,2,3", "-5,10"]
    expected = ["1234.56", "1234.5", "1250", "1234", "0", "0", "0", "0", "0", "0", "-5.1"]
    assert one_column(spark, values, C.fee_text_value) == [Decimal(e) for e in expected]


def test_currency_rounds_half_away_from_zero_once(spark):
    df = spark.createDataFrame([(Decimal("1.25"),), (Decimal("-1.25"),), (Decimal("0.01"),)], "v decimal(20,2)")
    got = [r[0] for r in df.select(C.convert_currency("v")).collect()]
    assert got == [Decimal("1.08"), Decimal("-1.08"), Decimal("0.01")]


def test_weights_and_counts(spark):
    weights = ["12,5", "12.5", "1.234", "1.234,5", "abc", "", None, "0,005"]
    assert one_column(spark, weights, C.weight_text_value) == [
        Decimal(x) for x in ["12.50", "12.50", "1.23", "0.00", "0.00", "0.00", "0.00", "0.01"]]
    counts = ["4", "-1", "x", "2.0", "", None]
    assert one_column(spark, counts, C.count_text_value) == [4, -1, 0, 0, 0, 0]


def test_port_label_never_skips_a_missing_part(spark):
    df = spark.createDataFrame([(1, "Vigo", "Espanha"), (2, None, "Portugal"), (3, "Cork ", None)],
                               "idlocalizacao long, cidade string, pais string")
    got = {r["idlocalizacao"]: r["nomeporto"] for r in C.label_ports(df).collect()}
    assert got == {1: "Porto - Vigo - Espanha", 2: None, 3: None}


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2024, 6, 30),), (dt.date(2024, 7, 1),), (dt.date(9, 1, 5),)],
                               "datacompleta date")
    got = [tuple(r) for r in C.calendar_attributes(df).orderBy("datacompleta").collect()]
    assert got == [(dt.date(9, 1, 5), 5, 1, 9, 1, "0009-01-05"),
                   (dt.date(2024, 6, 30), 30, 6, 2024, 1, "2024-06-30"),
                   (dt.date(2024, 7, 1), 1, 7, 2024, 2, "2024-07-01")]


def test_completed_status_ignores_case_and_accents_but_not_blanks(spark):
    from quaymart.plans.erp import is_completed
    values = ["concluida", "CONCLUIDA", "Concluida", "concluída", "concluida ", "cancelada", None]
    assert one_column(spark, values, lambda c: is_completed(c)) == [True, True, True, True, False, False, None]


def test_line_breaks_are_not_part_of_a_number(spark):
    values = ["40\n", "\n40", "40\r\n"]
    assert one_column(spark, values, C.integer_value) == [None] * 3
    assert one_column(spark, values, C.fee_text_value) == [0] * 3
    assert one_column(spark, ["1/2/2024\n", "\n1/2/2024"], C.parse_dmy) == [None] * 2
