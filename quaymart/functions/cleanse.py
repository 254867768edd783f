"""Column expressions that clean and convert the raw values of the sources.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.  Text rules are explicit regular
expressions over ASCII characters so that every engine agrees on them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An integer written as text: optional blanks, an optional sign, ASCII digits.
# \z is the very end; $ would let a final line break pass.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
# A fee after dots are dropped and the comma became the point: digits with at
# most one point, digits on at least one side of it.
AMOUNT_TEXT = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *\z"
# A weight after the comma became the point: same shape as an amount.
WEIGHT_TEXT = AMOUNT_TEXT
# day/month/year with one or two digit day and month and a four digit year.
DMY_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def port_label(city: str | Column, country: str | Column) -> Column:
    """'Porto - <city> - <country>', NULL when either part is NULL (never skipped)."""
    return F.concat(F.lit("Porto - "), _col(city), F.lit(" - "), _col(country))


def label_ports(places: DataFrame) -> DataFrame:
    """Port label of every place, keeping its id and country."""
    return places.select(
        "idlocalizacao",
        port_label("cidade", "pais").alias("nomeporto"),
        "pais",
    )


def semester(month: Column) -> Column:
    """1 for January to June, 2 for July to December."""
    return F.when(month <= 6, F.lit(1)).otherwise(F.lit(2))


def calendar_columns(date: str | Column) -> dict[str, Column]:
    d = _col(date)
    return {
        "semestre": semester(F.month(d)),
        "ano": F.year(d),
        "mes": F.month(d),
        "dia": F.dayofmonth(d),
    }


def calendar_attributes(rows: DataFrame, date: str = "datacompleta") -> DataFrame:
    """Add day, month, year, semester and the ISO text of a date column."""
    cols = calendar_columns(date)
    return rows.select(
        "*",
        cols["dia"].alias("dia"),
        cols["mes"].alias("mes"),
        cols["ano"].alias("ano"),
        cols["semestre"].alias("semestre"),
        F.date_format(_col(date), "yyyy-MM-dd").alias("texto"),
    )


def voyage_days(end: str | Column, start: str | Column) -> Column:
    """Whole days from start to end; negative when the end comes first, NULL if a date is NULL."""
    return F.datediff(_col(end), _col(start))


def convert_currency(amount: str | Column, rate: str = "0.86") -> Column:
    """Exact decimal conversion, rounded half away from zero to cents once."""
    return F.round(_col(amount) * F.lit(Decimal(rate)), 2)


def is_integer_text(text: str | Column) -> Column:
    """True when the text is an integer as written in the feed; NULL counts as not."""
    return F.coalesce(_col(text).rlike(INTEGER_TEXT), F.lit(False))


def _number(text: Column, well_formed: Column, kind: str) -> Column:
    """The number a well-formed text stands for, else NULL; one too large for ``kind`` stops the job."""
    too_large = F.raise_error(F.concat(F.lit(f"number too large for {kind}: "), text)).cast(kind)
    return F.when(well_formed, F.coalesce(F.trim(text).try_cast(kind), too_large))


def integer_value(text: str | Column) -> Column:
    """Integer value of valid integer text, else NULL."""
    t = _col(text)
    return _number(t, is_integer_text(t), "int")


def parse_dmy(text: str | Column) -> Column:
    """day/month/four-digit-year text to a date; NULL unless it is a real date from year 1."""
    t = _col(text)
    well_formed = t.rlike(DMY_TEXT) & (F.substring_index(t, "/", -1) != F.lit("0000"))
    return F.when(well_formed, F.try_to_date(t, "d/M/yyyy"))


def fee_text_value(text: str | Column) -> Column:
    """USD fee written as '1.234,56': every '.' dropped, ',' read as the point; 0 when unreadable."""
    cleaned = F.translate(F.coalesce(_col(text), F.lit("")), ",.", ".")
    value = _number(cleaned, cleaned.rlike(AMOUNT_TEXT), "decimal(20,4)")
    return F.coalesce(value, F.lit(Decimal("0")).cast("decimal(20,4)"))


def weight_text_value(text: str | Column) -> Column:
    """Weight written as '12,5' or '12.5', rounded to cents; 0 when unreadable."""
    cleaned = F.replace(F.coalesce(_col(text), F.lit("")), F.lit(","), F.lit("."))
    # The third decimal alone decides how the second is rounded.
    value = _number(F.regexp_replace(cleaned, r"(\.\d{3})\d+", "$1"), cleaned.rlike(WEIGHT_TEXT), "decimal(24,3)")
    return F.round(F.coalesce(value, F.lit(Decimal("0")).cast("decimal(24,3)")), 2)


def count_text_value(text: str | Column) -> Column:
    """Container count: the integer value of the text, 0 when it is not an integer."""
    return F.coalesce(integer_value(text), F.lit(0))


def parse_feed_dates(lines: DataFrame) -> DataFrame:
    """Departure and arrival dates of every feed line, NULL when invalid."""
    return lines.select(
        "ficheiro", "linha",
        parse_dmy("datachegada").alias("datachegada"),
        parse_dmy("datapartida").alias("datapartida"),
    )


def parse_feed_amounts(lines: DataFrame, rate: str = "0.86") -> DataFrame:
    """Fee of every feed line in USD and converted to EUR."""
    usd = fee_text_value("taxa")
    return lines.select(
        "ficheiro", "linha",
        usd.alias("fee_usd"),
        convert_currency(usd, rate).cast("decimal(10,2)").alias("receitataxas"),
    )


def parse_feed_quantities(lines: DataFrame) -> DataFrame:
    """Container count and weight of every feed line; 0 when bad, blank or absent."""
    return lines.select(
        "ficheiro", "linha",
        count_text_value("numerocontentares").alias("numcontentores"),
        weight_text_value("peso").cast("decimal(10,2)").alias("teutotal"),
    )
