"""The mart store: years and totals, loads at the same time, unchanged dimensions, clean-up and checks while writing."""

import os
import re

import pytest
from pyspark.sql import functions as F
from test_plans import plan

from quaymart import jobs
from quaymart.functions.cleanse import weight_text_value
from quaymart.operators import checks
from quaymart.operators import cube as Q
from quaymart.operators.keys import likely_related
from quaymart.plans import build as B
from quaymart.plans.erp import is_completed
from quaymart.session import scratch_path
from quaymart.sources.folders import remove
from quaymart.sources.mart import MartStore


@pytest.fixture
def store(spark, small_root):
    return jobs.published_mart(spark, small_root).clone(scratch_path(spark, "mart"))


def same(a, b):
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_a_slice_of_one_year_reads_only_its_files(spark, small_root, store):
    star = store.read()
    found = Q.cube_slice(star, {"ano": [2019]}, ["descricaotipoviagem"])
    assert re.search(r"PartitionFilters: \[[^]]*arrival_year#\d+ = 2019", plan(found))
    read = star.facts_by_year.where("arrival_year = 2019").inputFiles()
    assert 0 < len(read) and all("arrival_year=2019" in f for f in star.facts_by_year.where("arrival_year = 2019")
                                 .select("_metadata.file_path").distinct().toPandas()["file_path"])
    assert same(found, Q.cube_slice(star.with_tables(), {"ano": [2019]}, ["descricaotipoviagem"]))


def test_totals_follow_every_load_and_are_read_instead_of_facts(spark, small_root, store):
    before = store.current()
    B.load_feed(store, jobs._feed(spark, small_root))
    star = store.read()
    assert store.current().totals["members"][:-1] == before.totals["members"]
    plain = star.with_tables()  # the same tables without their stored totals
    for found, counted in [
            (Q.cube_totals(star), Q.cube_totals(plain)), (Q.cube_by(star, ["ano", "mes", "pais"]), Q.cube_by(plain, ["ano", "mes", "pais"])),
            (Q.cube_by(star, ["descricaotipoviagem"]), Q.cube_by(plain, ["descricaotipoviagem"])),
            (Q.cube_subtotals(star, ["ano", "semestre", "mes"]), Q.cube_subtotals(plain, ["ano", "semestre", "mes"]))]:
        assert same(found, counted)
        assert "/facts/" in plan(counted) or "load=" in plan(counted)
        assert not [f for f in found.inputFiles() if "/facts/" in f]
    assert "/facts/" in "".join(Q.cube_by(star, ["nomebarco"]).inputFiles())  # totals do not know ships


def test_two_loads_at_once_both_land(spark, small_root):
    both = jobs.load_two_deliveries(spark, small_root)
    once = jobs.published_mart(spark, small_root).clone(scratch_path(spark, "mart"))
    headers, lines = jobs._delivery(spark, small_root)
    B.load_feed(once, lines, headers=headers)
    assert same(both.drop("idviagens"), jobs._facts_with_members(once.read()).drop("idviagens"))
    assert both.select("idviagens").distinct().count() == both.count()


def test_a_repeated_erp_load_writes_no_dimensions(spark, small_root, store):
    before, erp = store.current(), jobs._erp(spark, small_root)
    B.load_erp(store, erp, full_reload=False)
    after = store.current()
    assert {n for n in after.tables if after.tables[n] != before.tables[n]} == {"viagens"}
    # A ship gets another name, and a new one comes in.
    ships = erp["barco"].withColumn("nomebarco", F.when(F.col("idbarco") == 3, "Outro").otherwise(F.col("nomebarco")))
    B.load_erp(store, {**erp, "barco": ships}, full_reload=False)
    last = store.current()
    assert {n for n in last.tables if last.tables[n] != after.tables[n]} == {"viagens", "barco"}
    assert store.read().barco.where("idbarco = 3").first()["nomebarco"] == "Outro"
    assert store.read().barco.count() == before.rows["barco"]


def test_clean_up_keeps_what_readers_need(spark, small_root):
    store = MartStore(spark, scratch_path(spark, "mart"))
    jobs._three_loads(spark, small_root, store)
    with pytest.raises(checks.CheckFailed):
        store.publish(append={"viagens": store.read().viagens})
    history, kept = store.history().collect(), store.read().viagens.collect()
    assert store.clean(grace_seconds=3600).count() == 0
    gone = store.clean(keep=2, grace_seconds=0).collect()
    assert gone and all(r["deleted"] for r in gone) and any("/staging/" in r["folder"] for r in gone)
    assert all(r["bytes"] > 0 for r in gone if "/facts/" in r["folder"])
    assert store.history().collect() == history and sorted(store.read().viagens.collect()) == sorted(kept)
    assert store.clean(keep=2, grace_seconds=0).count() == 0
    rows = {(r["version_no"], r["mart_table"]): (r["readable"], r["rows"]) for r in store.stored_versions().collect()}
    assert len(rows) == 21 and rows[1, "viagens"] == (False, None) and rows[3, "viagens"] == (True, len(kept))
    assert rows[2, "barco"][0] and os.listdir(f"{store.root.removeprefix('file:')}/quarantine")


def test_only_folders_of_this_process_can_be_removed(spark, tmp_path):
    kept = tmp_path / "kept"
    kept.mkdir()
    assert not remove(spark, str(kept)) and kept.exists()


def test_children_of_other_voyages_go_before_the_shuffle(spark, small_root):
    text = plan(jobs.voyage_children(spark, small_root))
    for child in ("idcontentor", "valor"):
        scan = next(i for i, line in enumerate(text.splitlines()) if "FileScan" in line and child in line)
        above = [line for line in text.splitlines()[:scan]][::-1]
        assert "BroadcastHashJoin" in "".join(above[:next(i for i, x in enumerate(above) if "Exchange hashpartitioning" in x)])
    rows = spark.range(3000).toDF("k")
    left = likely_related(rows, "k", rows.where("k % 3 = 0"), "k")
    assert 1000 <= left.count() <= 1010 and left.where("k % 3 = 0").count() == 1000


def test_weights_are_rounded_once_and_odd_letters_are_no_status(spark):
    weights = {"1,00496": "1.00", "0,00499996": "0.00", "1.005": "1.01", "-1.005": "-1.01", "2." + "4" * 40: "2.44"}
    found = spark.createDataFrame([(w,) for w in weights], "w string").select("w", weight_text_value("w").cast("string"))
    assert {r[0]: r[1] for r in found.collect()} == weights
    # Made-up status texts: accents and case count for nothing, invisible and full-width characters do.
    texts = {"CONCLUÍDA": True, "concluida": True, "concluída".replace("í", "í"): True, "con​cluida": False,
             "con­cluida": False, "concluida\u0007": False, "ｃoncluida": False, "concluida ": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_completed("t"))
    assert {r[0]: r[1] for r in rows.collect()} == texts
