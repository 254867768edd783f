"""Each stage of the corpus pipeline on small tables with odd rows: who stays, and that nobody else goes."""

import corpus_pipeline as P
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _found int, id string"
WORDS = ("harbour crane vessel cargo tide pilot anchor quay rope signal buoy wind chart deck engine cabin bridge keel "
         "mast sail port ship dock load crew watch light fog storm bay").split()


def text(seed, n=40):
    return " ".join(WORDS[(seed * 7 + i * (seed % 5 + 1) + i * i) % len(WORDS)] + str((seed + i) % 9) for i in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    def write(labels, benchmark=()):
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)
    return write


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", len(t or ""), 1, "x") for i, t in rows], SCHEMA)


@pytest.mark.parametrize("labels", [[], [(99, 1, 1)], [(1, 1, 1), (2, None, 1)], [(1, 1, None)]])
def test_without_labels_of_both_kinds_nothing_is_toxic(spark, folder, labels):
    rows = docs(spark, [(1, text(1)), (2, text(2)), (None, None), (3, "")])
    assert P.drop_toxic(spark, rows, folder(labels)).count() == 4


def test_copies_go_row_by_row(spark):
    rows = docs(spark, [(3, text(1)), (5, text(1)), (5, text(2)), (7, text(3)), (7, text(3)), (None, text(3)), (None, text(4))])
    kept = P.drop_near_duplicates(spark, rows.repartition(3), "")
    assert kept.columns == rows.columns
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept.collect()) == sorted(
        [("3", text(1)), ("5", text(2)), ("7", text(3)), ("None", text(4))])


def test_contaminated_documents_go_and_others_keep_their_columns(spark, folder):
    rows = docs(spark, [(1, text(1)), (2, text(2)), (3, None), (4, "")])
    kept = P.drop_contaminated(spark, rows, folder([], [("q", text(2)), (None, None)])).collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 3, 4] and {r["_found"] for r in kept} == {1}


def test_repeated_passages_are_cut(spark):
    rows = docs(spark, [(1, text(1)), (2, "Before. " + text(1) + " After."), (3, None), (3, "")])
    kept = {(r["doc_id"], r["text"]): r["n_chars"] for r in P.drop_repeated_text(spark, rows, "").collect()}
    assert kept == {(1, text(1)): len(text(1)), (2, "Before.  After."): 15, (3, None): None, (3, ""): 0}


def test_empty_tables_stay_empty(spark, folder):
    root, rows = folder([]), docs(spark, [])
    for name, stage in P.STAGES:
        assert stage(spark, rows, root).count() == 0, name
