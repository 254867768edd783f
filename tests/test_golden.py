"""The hand-worked mart: every fact, member and failure case checked value by value."""

from decimal import Decimal

import golden
import pytest
from pyspark.sql import functions as F

from quaymart.operators import checks
from quaymart.plans import build as B
from quaymart.plans.erp import LoadBlocked
from quaymart.plans.feed import read_quarantine
from quaymart.plans.kpis import revenue_by_origin_country
from quaymart.session import scratch_path
from quaymart.sources.commits import NumberTaken
from quaymart.sources.mart import MartStore
from quaymart.streaming.revenue import read_revenue, start_revenue_by_country

FACT_KEYS = ["receitataxas", "numcontentores", "teutotal", "numdias", "tempo_idtempo",
             "localizacaoorigem_idorigem", "tipoviagem_idtipoviagem", "empresabarco_idempresabarco",
             "condutor_idcondutor", "barco_idbarco"]


def names(files):
    return sorted(r["ficheiro"] for r in files.collect())


def refused(fold):
    return names(fold.report.where("status = 'refused'"))


def facts_by_id(star):
    return {r["idviagens"]: tuple(r[c] for c in FACT_KEYS) for r in star.viagens.collect()}


@pytest.fixture(scope="module")
def folds(spark):
    erp = golden.erp_frames(spark)
    feed = golden.feed_frame(spark)
    return B.feed_star(erp, feed), B.feed_star(erp, feed, as_written=True)


def test_facts_default_mode(folds):
    facts = facts_by_id(folds[0].star)
    assert facts == {
        1: (Decimal("129.00"), 3, Decimal("60.00"), 5, 1, 1, 1, 1, 1, 1),
        2: (Decimal("0.00"), 0, Decimal("0.00"), 2, 2, 1, 1, 1, 1, 2),
        3: (Decimal("1061.67"), 4, Decimal("12.50"), 3, 2, 1, 3, 2, 2, 1),
        4: (Decimal("1075.00"), 0, Decimal("0.00"), 0, 3, 1, 3, 2, 1, 3),
    }


def test_facts_as_written(folds):
    facts = facts_by_id(folds[1].star)
    assert facts[1][:3] == (Decimal("387.00"), 3, Decimal("120.00"))
    assert facts[3][5] == 5 and facts[4][5] == 5
    assert facts[2] == facts_by_id(folds[0].star)[2]


def test_totals_and_counts(folds):
    totals = folds[0].star.viagens.agg(F.sum("receitataxas"), F.sum("numcontentores"), F.sum("teutotal"),
                                       F.sum("numdias"), F.sum("contagemviagens"), F.count("*")).first()
    assert tuple(totals) == (Decimal("2265.67"), 7, Decimal("72.50"), 10, 4, 4)
    written = folds[1].star.viagens.agg(F.sum("receitataxas"), F.sum("teutotal")).first()
    assert tuple(written) == (Decimal("2523.67"), Decimal("132.50"))


def test_members(folds):
    star = folds[0].star
    dates = {r["idtempo"]: (str(r["datacompleta"]), r["semestre"]) for r in star.tempo.collect()}
    assert dates == {1: ("2024-06-30", 1), 2: ("2024-07-01", 2), 3: ("2024-01-02", 1)}
    types = {r["idtipoviagem"]: r["descricaotipoviagem"] for r in star.tipoviagem.collect()}
    assert types == {1: "Comercial", 2: "Pesca", 3: "Viagem CSV"}
    origins = {r["idorigem"]: r["nomeporto"] for r in star.localizacaoorigem.collect()}
    assert origins == {1: "Porto - Vigo - Espanha", 4: "Porto - Brest - Franca", 5: "Porto - Cork - Irlanda"}
    drivers = {r["idcondutor"]: (r["nomecondutor"], r["sexo"]) for r in star.condutor.collect()}
    assert drivers == {1: ("Rui Lopes", "U"), 2: ("Rui Lopes", "M"), 3: ("Eva Reis", "F")}
    ships = {r["idbarco"]: (r["nomebarco"], r["capacidadeteu"], r["paisbarco"]) for r in star.barco.collect()}
    assert ships[3] == ("Boreal", 0, "Desconhecido") and ships[4] == ("Cisne", 100, "Desconhecido")
    companies = {r["idempresabarco"]: r["nomeempresabarco"] for r in star.empresabarco.collect()}
    assert companies == {1: "Mar Alto", 2: "Empresa Desconhecida"}
    written = {r["idorigem"]: r["nomeporto"] for r in folds[1].star.localizacaoorigem.collect()}
    assert written[5] == "Porto - Vigo - Espanha" and written[6] == "Porto - Cork - Irlanda"


def test_a_bad_age_on_a_kept_line_rejects_the_whole_file(spark):
    lines = list(golden.FEED_LINES)
    lines[3] = lines[3].replace("figueiradafoz", "FigueiraDaFoz")
    fold = B.feed_star(golden.erp_frames(spark), golden.feed_frame(spark, golden.feed_rows(lines)))
    assert names(fold.files) == [] and refused(fold) == ["viagens_a.csv"]
    assert fold.star.viagens.count() == 2
    assert fold.star.empresabarco.count() == 1 and fold.star.tipoviagem.count() == 2


def test_each_file_stands_alone(spark):
    bad = list(golden.FEED_LINES)
    bad[3] = bad[3].replace("figueiradafoz", "FigueiraDaFoz")
    rows = golden.feed_rows(bad, "viagens_b.csv") + golden.feed_rows(golden.FEED_LINES, "viagens_a.csv")
    fold = B.feed_star(golden.erp_frames(spark), golden.feed_frame(spark, rows))
    assert names(fold.files) == ["viagens_a.csv"] and refused(fold) == ["viagens_b.csv"]
    assert fold.star.viagens.count() == 4


def test_null_arrival_date_blocks_the_erp_load(spark):
    voyages = golden.ERP_ROWS["viagem"] + [(14, None, None, "Comercial", "CONCLUIDA", 1, 1, 1, 2)]
    with pytest.raises(LoadBlocked) as err:
        B.erp_star(golden.erp_frames(spark, {"viagem": voyages}))
    assert [r["idviagem"] for r in err.value.rows.collect()] == [14]


def _publish(spark, erp):
    store = MartStore(spark, scratch_path(spark, "golden"))
    fold = B.feed_star(erp, golden.feed_frame(spark))
    return store, fold


def test_overflowing_values_are_reported_not_truncated(spark):
    ships = [(1, "Aurora do Mar Grande!", Decimal("120.500"), "Portugal", "Carga", 500, 1),
             golden.ERP_ROWS["barco"][1]]
    fees = [(10, Decimal("116279070.00"))]  # 100,000,000.20 EUR after conversion
    store, fold = _publish(spark, golden.erp_frames(spark, {"barco": ships, "taxas": fees}))
    found = {(r["column_name"], r["row_id"]) for r in checks.check_column_limits(fold.star).collect()}
    assert ("nomebarco", 1) in found and ("receitataxas", 1) in found
    with pytest.raises(checks.CheckFailed) as err:
        store.publish(replace=fold.star.tables())
    assert err.value.check == "column_limits"
    assert store.current() is None


def test_failed_publish_keeps_the_previous_version(spark):
    store, fold = _publish(spark, golden.erp_frames(spark))
    first = store.publish(replace=fold.star.tables(), files=fold.files)
    orphan = fold.star.viagens.limit(1).withColumn("barco_idbarco", F.lit(99).cast("long")) \
        .withColumn("idviagens", F.lit(5).cast("long"))
    with pytest.raises(checks.CheckFailed) as err:
        store.publish(append={"viagens": orphan})
    assert err.value.check == "foreign_keys"
    assert store.current().number == first.number
    assert store.read().viagens.count() == 4


def test_duplicate_member_ids_are_caught(spark):
    store, fold = _publish(spark, golden.erp_frames(spark))
    doubled = fold.star.with_tables(barco=fold.star.barco.unionByName(fold.star.barco.where("idbarco = 1")))
    rows = checks.check_unique_keys(doubled).collect()
    assert [(r["mart_table"], r["id"], r["occurrences"]) for r in rows] == [("barco", 1, 2)]


def test_a_resumed_load_skips_committed_files_and_a_plain_one_adds_them_again(spark):
    store = MartStore(spark, scratch_path(spark, "golden-twice"))
    erp = golden.erp_frames(spark)
    B.load_erp(store, erp)
    B.load_feed(store, golden.feed_frame(spark))
    B.load_feed(store, golden.feed_frame(spark), resume=True)
    assert store.read().viagens.count() == 4
    B.load_feed(store, golden.feed_frame(spark))
    assert store.read().viagens.count() == 6 and store.read().condutor.count() == 3
    assert names(store.committed_files()) == ["viagens_a.csv"]


def test_upsert_is_idempotent(spark, folds):
    from quaymart.operators.dimensions import upsert_dimension
    from quaymart.plans.erp import dim_ship
    staged = dim_ship(golden.erp_frames(spark)["barco"])
    once = upsert_dimension(folds[0].star.barco, staged, "idbarco")
    twice = upsert_dimension(once, staged, "idbarco")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == folds[0].star.barco.count()


def test_appended_rows_may_not_reuse_an_existing_id(spark):
    store, fold = _publish(spark, golden.erp_frames(spark))
    store.publish(replace=fold.star.tables(), files=fold.files)
    reused = fold.star.viagens.where("idviagens = 2")
    with pytest.raises(checks.CheckFailed) as err:
        store.publish(append={"viagens": reused})
    assert err.value.check == "unique_keys"
    fresh = fold.star.viagens.where("idviagens = 2").withColumn("idviagens", F.lit(9).cast("long"))
    version = store.publish(append={"viagens": fresh})
    assert version.high["viagens"] == 9 and store.read().viagens.count() == 5


def test_compaction_keeps_the_rows(spark):
    store = MartStore(spark, scratch_path(spark, "golden-compact"))
    B.load_erp(store, golden.erp_frames(spark))
    B.load_feed(store, golden.feed_frame(spark))
    before = sorted(store.read().viagens.collect())
    assert len(store.current().tables["viagens"]) == 2
    store.compact()
    assert len(store.current().tables["viagens"]) == 1
    assert sorted(store.read().viagens.collect()) == before
    assert names(store.committed_files()) == ["viagens_a.csv"]


def test_feed_load_reports_members_and_facts_per_file(folds):
    report = {"ficheiro": "viagens_a.csv", "status": "accepted", "missing": "", "lines": 4, "facts": 2,
              "new_drivers": 2, "new_ships": 2, "new_origins": 1, "new_dates": 1}
    assert [r.asDict() for r in folds[0].report.collect()] == [report]
    assert [r.asDict() for r in folds[1].report.collect()] == [report | {"new_origins": 2}]


def test_feed_returns_after_a_full_reload(spark):
    store = MartStore(spark, scratch_path(spark, "golden-reload"))
    for _ in range(2):
        B.load_erp(store, golden.erp_frames(spark))
        B.load_feed(store, golden.feed_frame(spark))
        assert store.read().viagens.count() == 4


def test_loads_keep_staging_reports_and_quarantine(spark):
    store = MartStore(spark, scratch_path(spark, "golden-reports"))
    B.load_erp(store, golden.erp_frames(spark))
    counts = {r["staging_table"]: r["rows"] for r in store.report().collect()}
    assert counts == {"stg_barco": 2, "stg_localizacao": 2, "stg_empresa": 1, "stg_condutor": 1,
                      "stg_tipo_viagem": 2, "stg_tempo": 2, "stg_fact_viagens": 2}
    bad = list(golden.FEED_LINES)
    bad[3] = bad[3].replace("figueiradafoz", "FigueiraDaFoz")
    rows = golden.feed_rows(bad, "viagens_b.csv") + golden.feed_rows()
    for _ in range(2):  # a file refused twice is in the quarantine once
        B.load_feed(store, golden.feed_frame(spark, rows), resume=True)
    assert [tuple(r) for r in read_quarantine(spark, f"{store.root}/quarantine").collect()] == [
        ("viagens_b.csv", 5, "idadecondutor", "abc")]
    history = {r["version_no"]: r for r in store.history().collect()}
    assert [(n, history[n]["feed_files"], history[n]["viagens"]) for n in sorted(history)] == [
        (1, [], 2), (2, ["viagens_a.csv"], 4)]
    assert history[1]["published_at"] <= history[2]["published_at"]


def test_a_mart_with_accepted_orphans_can_be_compacted_and_loaded_again(spark):
    store = MartStore(spark, scratch_path(spark, "golden-orphans"))
    B.load_erp(store, golden.erp_frames(spark))
    extra = store.read().viagens.drop("idviagens").withColumn("barco_idbarco", F.when(F.col("numdias") == 5, -1).otherwise(1))
    added = {r["idviagens"]: (r["barco_idbarco"], r["orphan"]) for r in B.load_extra(store, extra).collect()}
    assert sorted(added) == [3, 4] and sorted(added.values()) == [(-1, True), (1, False)]
    store.compact()
    B.load_erp(store, golden.erp_frames(spark), full_reload=False)
    assert store.read().viagens.count() == 6
    assert [r["barco_idbarco"] for r in store.accepted_orphans().collect()] == [-1]


def test_revenue_stream_follows_new_origins_and_reloads(spark):
    store = MartStore(spark, scratch_path(spark, "golden-stream"))
    output, checkpoint = scratch_path(spark, "revenue"), scratch_path(spark, "stream")
    more = golden.feed_rows([golden.FEED_LINES[0].replace("Vigo;Espanha", "Cork;Irlanda")], "viagens_c.csv")
    for step in (lambda: B.load_erp(store, golden.erp_frames(spark)),
                 lambda: B.load_feed(store, golden.feed_frame(spark, more)),  # brings a port of a new country
                 lambda: B.load_erp(store, golden.erp_frames(spark))):
        step()
        start_revenue_by_country(store, output, checkpoint).awaitTermination()
        assert sorted(read_revenue(spark, output).collect()) == sorted(revenue_by_origin_country(store.read()).collect())


def test_merging_members_twice_changes_nothing_more(spark):
    ships = golden.ERP_ROWS["barco"] + [(7, *golden.ERP_ROWS["barco"][1][1:])]
    store = MartStore(spark, scratch_path(spark, "golden-merge"))
    B.load_erp(store, golden.erp_frames(spark, {"barco": ships}))
    once = B.merge_duplicate_members(store)
    assert [tuple(r) for r in store.report().collect()] == [("barco", 2, 7, 2)]
    assert sorted(r["barco_idbarco"] for r in once.viagens.collect()) == [1, 7]
    assert sorted(r["idbarco"] for r in once.barco.collect()) == [1, 7]
    assert sorted(B.merge_duplicate_members(store).viagens.collect()) == sorted(once.viagens.collect())


def test_a_commit_number_is_taken_once(spark):
    store = MartStore(spark, scratch_path(spark, "golden-race"))
    B.load_erp(store, golden.erp_frames(spark))
    with pytest.raises(NumberTaken):
        store.log.add(1, {"number": 1})
    assert store.read().viagens.count() == 2
