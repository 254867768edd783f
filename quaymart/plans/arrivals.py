"""Ships still under way to the port: when each should arrive, judged by past trips, and what it carries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymart.functions.cleanse import voyage_days
from quaymart.model import DEFAULTS, PortSettings
from quaymart.operators.keys import likely_related
from quaymart.plans.erp import bound_for_port, completed_arrivals


def expected_arrivals(viagem: DataFrame, localizacao: DataFrame, contentores: DataFrame,
                      s: PortSettings = DEFAULTS) -> DataFrame:
    """One row per voyage that has left for the port and not arrived, with its expected arrival and load.

    The expected length is the median (of an even number, the lower middle) of the
    completed trips from the same origin; for an unknown origin, or one without such
    trips, of all completed trips.  ``trips`` says how many those are.  Trips
    without a date, or with an arrival before their departure, do not count.

    The median is taken over counts per length, which tasks combine before the
    shuffle, so a port that most ships come from costs no more than another.
    """
    under_way = bound_for_port(
        viagem.where((F.lower("status") == F.lit(s.under_way_status)) & F.col("datapartida").isNotNull()
                     & F.col("datachegada").isNull()), localizacao, s)
    past = completed_arrivals(viagem, localizacao, s).where("datachegada >= datapartida").select(
        "localizacao_idlocalizacao", voyage_days("datachegada", "datapartida").alias("days"))
    figures = [F.count(F.lit(1)).alias("_trips"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").alias("_days")]
    by_origin, overall = past.groupBy("localizacao_idlocalizacao").agg(*figures), past.agg(*figures)

    load = (likely_related(contentores, "viagem_idviagem", under_way, "idviagem")
            .groupBy(F.col("viagem_idviagem").alias("idviagem"))
            .agg(F.count(F.lit(1)).alias("_containers"), F.sum("pesocontentor").alias("_weight")))
    days = F.coalesce("_days", overall.select("_days").scalar()).cast("int")
    return (under_way.join(by_origin, "localizacao_idlocalizacao", "left").join(load, "idviagem", "left")
            .select("idviagem", "barco_idbarco", "localizacao_idlocalizacao", "datapartida",
                    F.coalesce("_trips", overall.select("_trips").scalar()).alias("trips"), days.alias("expected_days"),
                    F.date_add("datapartida", days).alias("expected_arrival"),
                    F.coalesce("_containers", F.lit(0)).cast("long").alias("containers"),
                    F.coalesce("_weight", F.lit(0)).cast("decimal(22,2)").alias("weight")))
