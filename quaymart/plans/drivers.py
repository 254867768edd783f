"""Drivers as persons: which members of the driver dimension are the same one."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaymart.model import Star


def _accented() -> tuple[str, str]:
    """Every single character that is a letter with accents, and the letters without them."""
    pairs = []
    for c in map(chr, range(0x80, 0xFFFF)):
        base = unicodedata.normalize("NFD", c)
        if len(base) > 1 and base[0].isalpha() and all(map(unicodedata.combining, base[1:])):
            pairs.append((c, base[0]))
    return "".join(c for c, _ in pairs), "".join(base for _, base in pairs)


def plain_text(column: str) -> Column:
    """Lower-case text without accents and spaces."""
    return F.translate(F.regexp_replace(F.lower(column), r"[\s\p{Z}\p{Mn}]+", ""), *_accented())


def link_drivers(star: Star) -> DataFrame:
    """Per driver member: the lowest id of its person, that person's members, and the voyages of all of them.

    Members with the same age whose name and certificate differ at most in case,
    accents and spaces are one person.  Where both sexes occur among them, the men,
    the women and those of unknown sex are a person each.  A member without a name,
    age or certificate is a person of its own.
    """
    voyages = star.viagens.groupBy(F.col("condutor_idcondutor").alias("idcondutor")).agg(F.count(F.lit(1)).alias("_voyages"))
    name, certificate, sex = plain_text("nomecondutor"), plain_text("tipocertificado"), F.upper("sexo")
    # The parts hold no line break, so no two different keys read the same.
    alike = F.when((name != "") & (certificate != "") & F.col("idadecondutor").isNotNull(),
                   F.concat_ws("\n", name, F.col("idadecondutor").cast("string"), certificate))
    members = star.condutor.join(voyages, "idcondutor", "left").select(
        "idcondutor", F.coalesce(alike, F.col("idcondutor").cast("string")).alias("_alike"),
        F.when(sex.isin("M", "F"), sex).otherwise("").alias("_sex"), F.coalesce("_voyages", F.lit(0)).alias("_voyages"))

    # At most three rows of each kind are left for the windows.
    by_sex = members.groupBy("_alike", "_sex").agg(
        F.min("idcondutor").alias("_least"), F.count(F.lit(1)).alias("_members"), F.sum("_voyages").alias("_voyages"))
    all_alike = Window.partitionBy("_alike")
    person = Window.partitionBy("_alike", "_person")
    persons = (by_sex.withColumn("_both", F.count_if(F.col("_sex") != "").over(all_alike) == 2)
               .withColumn("_person", F.when(F.col("_both"), F.col("_sex")).otherwise(""))
               .select("_alike", "_sex", F.min("_least").over(person).alias("person_id"),
                       F.sum("_members").over(person).alias("members"), F.sum("_voyages").over(person).alias("voyages")))
    return members.drop("_voyages").join(persons, ["_alike", "_sex"]).select("idcondutor", "person_id", "members", "voyages")
