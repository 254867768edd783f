"""Dashboard figures of the voyage mart: revenue, trip duration, fleet use and finance.

Each is one star join and one aggregate.  The approximate figures use
sketches (HyperLogLog for distinct ships, a quantile summary for trip days)
whose partial states merge across tasks, so they cost one shuffle of small
states however many facts a country has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaymart.model import FOREIGN_KEYS, PRIMARY_KEYS, Star
from quaymart.operators.cube import cube_by, star_join


def revenue_by_origin_country(star: Star) -> DataFrame:
    """Fee revenue in EUR and voyages per origin country."""
    return cube_by(star, ["pais"]).select("pais", F.col("contagem_viagens").alias("voyages"),
                                          F.col("receitataxas").alias("revenue"))


def trip_duration(star: Star) -> DataFrame:
    """Voyages and total, mean, shortest and longest days by origin port and arrival year."""
    joined = star_join(star, ["idorigem", "nomeporto", "ano"])
    agg = joined.groupBy("idorigem", "nomeporto", "ano").agg(
        F.count(F.lit(1)).alias("voyages"),
        F.sum("numdias").cast("long").alias("total_days"),
        F.min("numdias").alias("min_days"),
        F.max("numdias").alias("max_days"))
    return agg.select("idorigem", "nomeporto", "ano", "voyages", "total_days",
                      (F.col("total_days").cast("double") / F.col("voyages")).alias("mean_days"),
                      "min_days", "max_days")


def fleet_resources(star: Star) -> DataFrame:
    """Voyages, days at sea, containers and weight per company, per ship and per driver.

    One grouping-sets aggregate: the facts are expanded three ways and
    shuffled once, instead of being scanned three times.
    """
    facts = star.viagens.select("empresabarco_idempresabarco", "barco_idbarco", "condutor_idcondutor",
                                "numdias", "numcontentores", "teutotal")
    grouped = facts.groupingSets(
        [["empresabarco_idempresabarco"], ["barco_idbarco"], ["condutor_idcondutor"]],
        "empresabarco_idempresabarco", "barco_idbarco", "condutor_idcondutor",
    ).agg(F.grouping_id().alias("_gid"),
          F.count(F.lit(1)).alias("voyages"),
          F.sum("numdias").cast("long").alias("days"),
          F.sum("numcontentores").cast("long").alias("containers"),
          F.sum("teutotal").cast("decimal(20,2)").alias("weight"))
    # grouping_id bits follow the column order: company=4, ship=2, driver=1 when rolled up.
    level = (F.when(F.col("_gid") == 3, F.lit("empresabarco"))
             .when(F.col("_gid") == 5, F.lit("barco"))
             .otherwise(F.lit("condutor")))
    member = (F.when(F.col("_gid") == 3, F.col("empresabarco_idempresabarco"))
              .when(F.col("_gid") == 5, F.col("barco_idbarco"))
              .otherwise(F.col("condutor_idcondutor")))
    return grouped.select(level.alias("level"), member.cast("long").alias("member_id"),
                          "voyages", "days", "containers", "weight")


def finance_by_voyage_type(star: Star) -> DataFrame:
    """Revenue, voyages and revenue per voyage for every voyage type, types without facts included."""
    per_type = cube_by(star, ["idtipoviagem"]).select(
        "idtipoviagem", F.col("contagem_viagens").alias("voyages"), F.col("receitataxas").alias("revenue"))
    joined = star.tipoviagem.join(per_type, "idtipoviagem", "left")
    voyages = F.coalesce(F.col("voyages"), F.lit(0)).cast("long")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(20,2)")
    return joined.select(
        "idtipoviagem", "descricaotipoviagem", voyages.alias("voyages"), revenue.alias("revenue"),
        F.try_divide(revenue.cast("double"), F.when(voyages > 0, voyages.cast("double")))
        .alias("revenue_per_voyage"))


def approx_distinct_ships_by_origin_country(star: Star, rsd: float = 0.01) -> DataFrame:
    """Exact voyages and an estimate of distinct ships per origin country (HyperLogLog++)."""
    agg = star_join(star, ["pais"]).groupBy("pais").agg(
        F.count(F.lit(1)).alias("voyages"),
        F.approx_count_distinct("barco_idbarco", rsd).alias("_est"))
    return agg.select("pais", "voyages", F.least(F.col("_est"), F.col("voyages")).cast("long")
                      .alias("ships_estimate"))


def approx_trip_duration_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Exact voyages and approximate median and 90th percentile of trip days per origin country."""
    agg = star_join(star, ["pais"]).groupBy("pais").agg(
        F.count(F.lit(1)).alias("voyages"),
        F.percentile_approx("numdias", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("pais", "voyages", F.col("_q")[0].cast("int").alias("p50_days"),
                      F.col("_q")[1].cast("int").alias("p90_days"))


def double_counted_voyages(star: Star, last_erp_fact: int) -> DataFrame:
    """Voyages with two or more facts: same arrival date, origin port, ship and driver by name.

    Facts up to id ``last_erp_fact`` came from the operational tables, the others
    from feed files.  ``surplus`` is the revenue beyond the highest single fact.

    Nearly every fact is a voyage of its own, so facts are grouped by numbers: the
    least id of the members that share a name.  Only repeated voyages get their names.
    """
    voyage = {"datacompleta": "tempo_idtempo", "nomeporto": "localizacaoorigem_idorigem", "nomebarco": "barco_idbarco",
              "nomecondutor": "condutor_idcondutor"}
    facts = star.viagens.select(*voyage.values(), "receitataxas", (F.col("idviagens") <= last_erp_fact).alias("from_erp"))
    names = {}
    for attribute, fk in voyage.items():
        dim = FOREIGN_KEYS[fk]
        members = star.table(dim).select(F.col(PRIMARY_KEYS[dim]).alias(fk), attribute).dropna()
        names[attribute] = members.groupBy(attribute).agg(F.min(fk).alias(f"_{attribute}"))
        facts = facts.join(members.join(names[attribute], attribute).drop(attribute), fk).drop(fk)
    repeated = facts.groupBy(*[f"_{attribute}" for attribute in voyage]).agg(
        F.count(F.lit(1)).alias("facts"), F.count_if("from_erp").alias("erp_facts"),
        F.sum("receitataxas").cast("decimal(20,2)").alias("revenue"),
        F.max("receitataxas").alias("highest")).where("facts > 1")
    for attribute in voyage:
        repeated = repeated.join(names[attribute], f"_{attribute}")
    return repeated.select(*voyage, "facts", "erp_facts", (F.col("facts") - F.col("erp_facts")).alias("feed_facts"),
                           "revenue", (F.col("revenue") - F.col("highest")).cast("decimal(20,2)").alias("surplus"))


def fleet_utilisation(star: Star) -> DataFrame:
    """Share of each year that each ship spent at sea, days of overlapping voyages counted once.

    A voyage occupies the ``numdias`` days that end with its arrival.  Voyages of
    equal ship, arrival and length are counted first, so what meets in one window
    is bounded by the calendar however often a ship sails.  Going back in time, a
    voyage adds the days before the earliest start seen so far.
    """
    trips = (star_join(star, ["datacompleta"]).where("numdias > 0")
             .groupBy("barco_idbarco", F.col("datacompleta").alias("last"), "numdias").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("first", F.date_sub("last", F.col("numdias") - 1)))
    later = Window.partitionBy("barco_idbarco").orderBy(F.desc("last"), F.desc("numdias")).rowsBetween(
        Window.unboundedPreceding, -1)
    trips = trips.withColumn("fresh", F.least("last", F.date_sub(F.min("first").over(later), 1)))
    years = trips.withColumn("ano", F.explode(F.sequence(F.year("first"), F.year("last"))))
    opening, closing = F.make_date("ano", F.lit(1), F.lit(1)), F.make_date("ano", F.lit(12), F.lit(31))

    def days(end: str) -> Column:
        return F.greatest(F.datediff(F.least(end, closing), F.greatest("first", opening)) + 1, F.lit(0))

    return years.groupBy("barco_idbarco", "ano").agg(
        F.sum(days("fresh")).cast("int").alias("days_at_sea"),
        F.sum(days("last") * F.col("n")).cast("long").alias("voyage_days")).select(
        "*", (F.col("days_at_sea") / (F.datediff(closing, opening) + 1)).alias("utilisation"))
