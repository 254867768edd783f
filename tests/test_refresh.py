"""Corrections of a loaded mart, with changes to the source tables made up for the tests."""

import pytest
from pyspark.sql import functions as F
from test_mart_store import same

from quaymart import jobs
from quaymart.model import FACT_COLUMNS, FOREIGN_KEYS
from quaymart.operators import cube as Q
from quaymart.plans import build as B
from quaymart.plans import feed as FD
from quaymart.plans.refresh import refresh_mart, replace_feed_files
from quaymart.session import scratch_path
from quaymart.sources.mart import MartStore

MEASURES = ["receitataxas", "numcontentores", "teutotal", "contagemviagens", "numdias"]


@pytest.fixture
def store(spark, small_root):
    return jobs.published_mart(spark, small_root).clone(scratch_path(spark, "mart"))


def by_id(store):
    return {r["idviagens"]: tuple(r) for r in store.read().viagens.select(FACT_COLUMNS).collect()}


def with_dates(star, facts):
    """Facts without ids that depend on the order of loads: their own, the date's and the type's."""
    return (facts.join(star.tempo.select(F.col("idtempo").alias("tempo_idtempo"), "datacompleta"), "tempo_idtempo")
            .join(star.tipoviagem.withColumnRenamed("idtipoviagem", "tipoviagem_idtipoviagem"), "tipoviagem_idtipoviagem")
            .select(*MEASURES, "datacompleta", "descricaotipoviagem",
                    *[c for c in FOREIGN_KEYS if c not in ("tempo_idtempo", "tipoviagem_idtipoviagem")]))


def test_refresh_follows_the_voyages_and_leaves_other_facts(spark, small_root, store):
    erp = jobs._erp(spark, small_root)
    before, base, sources = by_id(store), store.current(), store.sources()
    loaded = sorted((r["idviagem"], r["idviagens"]) for r in sources.where("idviagem IS NOT NULL").collect())
    assert len(loaded) + sources.where("linha IS NOT NULL").count() == len(before)
    (gone, gone_fact), (dearer, dearer_fact), (moved, moved_fact) = loaded[0], loaded[1], loaded[2]
    late = erp["viagem"].where(F.col("idviagem") == dearer).first()
    status = F.when(F.col("idviagem") == gone, "cancelada").otherwise(F.col("status"))
    viagem = erp["viagem"].withColumn("status", status).withColumn("datachegada", F.when(
        F.col("idviagem") == moved, F.lit("2031-05-06").cast("date")).otherwise(F.col("datachegada")))
    new_id = viagem.agg(F.max("idviagem")).first()[0] + 1
    viagem = viagem.unionByName(spark.createDataFrame([late], viagem.schema).withColumn("idviagem", F.lit(new_id)))
    taxas = erp["taxas"].unionByName(spark.createDataFrame([(dearer,)], "viagem_idviagem long").withColumn(
        "valor", F.lit(100).cast("decimal(12,2)")))
    changed = erp | {"viagem": viagem, "taxas": taxas}

    report = {r["change"]: r["voyages"] for r in refresh_mart(store, changed).collect()}
    assert report == {"added": 1, "changed": 2, "removed": 1}
    after = by_id(store)
    assert set(before) - set(after) == {gone_fact}
    assert set(after) - set(before) == {base.high["viagens"] + 1}
    assert {i for i in after if i in before and after[i] != before[i]} == {dearer_fact, moved_fact}
    assert after[dearer_fact][1] == before[dearer_fact][1] + 86

    fresh = MartStore(spark, scratch_path(spark, "mart"))
    whole, star = B.load_erp(fresh, changed), store.read()
    of_erp = star.viagens.join(store.sources().where("idviagem IS NOT NULL"), "idviagens", "left_semi")
    assert same(with_dates(star, of_erp), with_dates(whole, whole.viagens))
    assert same(Q.cube_by(star, ["ano", "mes", "pais"]), Q.cube_by(star.with_tables(), ["ano", "mes", "pais"]))
    assert store.current().rows["viagens"] == len(after)
    # Facts of other years stay in the files they had.
    kept = [f for f in store.current().tables["viagens"] if "arrival_year=" in f]
    assert kept and all(f.split("/arrival_year=")[0] in base.tables["viagens"] for f in kept)

    number = store.current().number
    assert refresh_mart(store, changed).isEmpty() and store.current().number == number


def test_a_file_delivered_again_replaces_its_earlier_self(spark, small_root, store):
    lines = FD.blank_nulls(jobs._feed(spark, small_root))
    before, base = by_id(store), store.current()
    facts = store.sources().where("linha IS NOT NULL").orderBy("ficheiro", "linha").collect()
    name = facts[0]["ficheiro"]
    of_file = [r for r in facts if r["ficheiro"] == name]
    gone, dearer = of_file[0], of_file[1]
    again = lines.where((F.col("ficheiro") == name) & (F.col("linha") != gone["linha"])).withColumn(
        "taxa", F.when(F.col("linha") == dearer["linha"], "1.000,00").otherwise(F.col("taxa")))
    refused = FD.feed_rejects(lines).agg(F.min("ficheiro")).first()[0]
    mended = lines.where(F.col("ficheiro") == refused).withColumn("idadecondutor", F.lit("50")).withColumn(
        "capacidadeteu", F.lit(""))
    still_bad = lines.where(F.col("ficheiro") == name).withColumn("idadecondutor", F.lit("old"))

    assert replace_feed_files(store, still_bad).isEmpty() and by_id(store) == before
    assert name in {r["ficheiro"] for r in FD.read_quarantine(spark, f"{store.root}/quarantine").collect()}

    delivery = again.unionByName(mended)
    report = {r["ficheiro"]: tuple(r)[1:] for r in replace_feed_files(store, delivery).collect()}
    after = by_id(store)
    new = sorted(set(after) - set(before))
    assert report == {name: (0, 1, 1, len(of_file) - 2), refused: (len(new), 0, 0, 0)}
    assert new and new == list(range(base.high["viagens"] + 1, base.high["viagens"] + 1 + len(new)))
    assert set(before) - set(after) == {gone["idviagens"]}
    assert {i for i in after if i in before and after[i] != before[i]} == {dearer["idviagens"]}
    assert float(after[dearer["idviagens"]][1]) == 860.0
    assert FD.read_quarantine(spark, f"{store.root}/quarantine").isEmpty()
    assert {name, refused} <= {r["ficheiro"] for r in store.committed_files().collect()}

    number = store.current().number
    replace_feed_files(store, delivery)
    assert by_id(store) == after and store.current().number == number
