"""Properties: parsing agrees with a direct statement of the rules; cube levels add up."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaymart import jobs
from quaymart.functions import cleanse as C

# Made-up feed field texts: digits, separators, signs, blanks and a few letters.
TEXTS = st.lists(st.text(alphabet="0123456789.,+- /aO", max_size=12), min_size=1, max_size=300)


def integer_rule(t):
    if t is None or not re.fullmatch(r" *[+-]?[0-9]+ *", t):
        return None
    return int(t.strip())


def fee_rule(t):
    cleaned = (t or "").replace(".", "").replace(",", ".")
    if re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", cleaned):
        return Decimal(cleaned.strip()).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return Decimal(0)


def date_rule(t):
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t or "")
    if not m:
        return None
    day, month, year = (int(x) for x in m.groups())
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_integer_and_fee_parsing_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", C.integer_value("t").alias("i"), C.fee_text_value("t").alias("f")).collect()
    for r in rows:
        expected_int = integer_rule(r["t"])
        if expected_int is not None and not -2**31 <= expected_int < 2**31:
            expected_int = None
        assert r["i"] == expected_int, r
        expected_fee = fee_rule(r["t"])
        if abs(expected_fee) < Decimal(10) ** 16:
            assert r["f"] == expected_fee, r


DATES = st.lists(st.builds(lambda d, m, y, pad: (f"{d:02d}" if pad else str(d)) + "/" + (f"{m:02d}" if pad else str(m)) + "/" + f"{y:04d}",
                           st.integers(0, 32), st.integers(0, 13), st.integers(0, 2100), st.booleans()),
                 min_size=1, max_size=300)


@settings(max_examples=5, deadline=None)
@given(DATES)
def test_date_parsing_follows_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", C.parse_dmy("t").alias("d")).collect():
        assert r["d"] == date_rule(r["t"]), r


def test_subtotal_levels_add_up_to_the_totals(spark, small_root):
    totals = jobs.cube_totals(spark, small_root).first()
    sub = jobs.cube_subtotals(spark, small_root)
    for level in range(4):
        sums = sub.where(F.col("level") == level).agg(
            F.sum("receitataxas"), F.sum("contagem_viagens"), F.sum("numdias")).first()
        assert tuple(sums) == (totals["receitataxas"], totals["contagem_viagens"], totals["numdias"])
    assert totals["contagemviagens"] == totals["contagem_viagens"]


def test_fleet_levels_each_add_up_to_the_totals(spark, small_root):
    totals = jobs.cube_totals(spark, small_root).first()
    fleet = jobs.kpi_fleet_resources(spark, small_root).groupBy("level").agg(
        F.sum("voyages").alias("v"), F.sum("days").alias("d"), F.sum("weight").alias("w")).collect()
    assert len(fleet) == 3
    for r in fleet:
        assert (r["v"], r["d"], r["w"]) == (totals["contagem_viagens"], totals["numdias"], totals["teutotal"])
