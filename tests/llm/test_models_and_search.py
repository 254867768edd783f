"""Classifiers by held-out accuracy, vector search and reply links against plain versions."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaymart.llm import top_k
from quaymart.llm.language import train_language
from quaymart.llm.quality import train_quality
from quaymart.llm.quotations import conversations
from quaymart.llm.toxicity import train_toxicity

# Two invented vocabularies that stand for languages, and an invented insult.
LEFT = ["bal", "omi", "ruk", "teba", "lon", "asi", "duv", "pira"]
RIGHT = ["zhek", "wyx", "quor", "gnim", "jhaf", "xolv", "kwep", "vruz"]


def labelled(spark, make, count=240):
    rng = random.Random(3)
    rows = [(i, *make(rng, i % 2)) for i in range(count)]
    return spark.createDataFrame([*rows, (count, None, None), (count + 1, "", None)], "doc_id long, text string, label int")


def accuracy(docs, score, threshold):
    scored = docs.where("doc_id % 3 = 0").select("label", score.alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in scored)
    known = [r for r in scored if r["label"] is not None]
    return sum((r["s"] >= threshold) == r["label"] for r in known) / len(known)


def training(docs):
    return docs.where("doc_id % 3 <> 0").select(F.col("doc_id").alias("id"), "label")


def test_toxicity_learns_an_insult(spark):
    docs = labelled(spark, lambda rng, k: (" ".join(
        rng.sample(rng.choices(LEFT, k=40) + ["you", "SCOUNDREL!"] * k, 40 + 2 * k)), k))
    assert accuracy(docs, train_toxicity(docs, training(docs), l1=0.5).score("text"), 0.3) > 0.95


def test_quality_learns_noise(spark):
    docs = labelled(spark, lambda rng, k: ((" " if k else "%% ").join(
        w if k else w.upper() for w in rng.choices(LEFT, k=60)), k))
    assert accuracy(docs, train_quality(docs, training(docs)).score("text"), 0.5) > 0.95


def test_without_labels_no_text_is_toxic_and_quality_is_undecided(spark):
    docs = labelled(spark, lambda rng, k: ("bal omi", k), 4)
    none = training(docs).limit(0)
    for model, score in ((train_toxicity(docs, none), 0.0), (train_quality(docs, none), 0.5)):
        assert {r["s"] for r in docs.select(model.score("text").alias("s")).collect()} == {score}
    model = train_language(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r["p"]["lang"] for r in docs.select(model.predict("text").alias("p")).collect()} == {"und"}


def test_language_by_vocabulary(spark):
    docs = labelled(spark, lambda rng, k: (" ".join(rng.choices(RIGHT if k else LEFT, k=12)), k)).withColumn(
        "lang", F.when(F.col("label") == 1, "right").when(F.col("label") == 0, "left"))
    model = train_language(docs.where("doc_id % 3 <> 0"))
    found = docs.union(spark.createDataFrame([(-3, "12 + 7", None, None)], docs.schema)).select(
        "doc_id", "lang", model.predict("text").alias("p")).collect()
    assert all(r["p"]["lang"] == (r["lang"] or "und") for r in found)


def test_language_of_very_long_texts(spark):
    # Two invented languages with the same letters, each with its own common and countless rare words.
    rng = random.Random(4)

    def text(k, size):
        return " ".join(rng.choice((LEFT, RIGHT)[k]) if rng.random() < 0.6 else
                        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(size))

    short = [(i, text(i % 2, 60), str(i % 2)) for i in range(200)]
    long = [(i, text(i % 2, 200_000), str(i % 2)) for i in range(4)]
    schema = "doc_id long, text string, lang string"
    model = train_language(spark.createDataFrame(short, schema))
    found = spark.createDataFrame(long, schema).select("lang", model.predict("text").alias("p")).collect()
    assert [r["p"]["lang"] for r in found] == [r["lang"] for r in found]


@pytest.mark.parametrize("size", [1, 1e6])  # products of the larger ones exceed what doubles hold exactly
def test_top_k_equals_all_products(spark, size):
    rng = random.Random(8)
    rows = [(i, [rng.uniform(-1, 1) * (1 + i % 5) * size for _ in range(24)]) for i in range(300)]
    rows += [(i, rows[20][1]) for i in range(400, 440)]
    rows += [(300, rows[20][1]), (301, rows[20][1]), (302, None), (303, [0.5, None]), (304, [math.nan]),
             (305, [math.inf]), (306, []), (None, [1.0]), (320, [2.0, 1.0]), (340, [0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    got = {}
    for r in top_k.top_k(table, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows
             if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    want = {q: sorted(((i, sum(a * b for a, b in zip(whole[q], v, strict=False))) for i, v in whole.items() if i != q),
                      key=lambda x: (-x[1], x[0]))[:7] for q in whole if q % 20 == 0}
    assert got == want
    assert top_k.top_k(table.limit(0), F.lit(True)).count() == 0


def test_blocks_of_short_vectors_are_not_shipped(spark):
    axes = np.eye(4)
    body = {n: top_k.packed_block(list(range(30)), [np.full(4, n)] * 30, axes) for n in (1, 2, 50, 100)}
    blocks = spark.createDataFrame(list(body.values()), "longest double, block binary")
    asked = spark.createDataFrame([(body[2][1], body[100][1])], "queries binary, block binary")
    queries = asked.mapInArrow(lambda b: top_k._with_least(b, 5), top_k.QUERY_BLOCKS)
    assert [r["longest"] for r in top_k.block_pairs(queries, blocks).collect()] == [200.0]


def test_replies_follow_their_quotes(spark):
    # Made-up mail: b answers a, c answers b, d quotes a passage that many write, e quotes nobody known.
    mail = [("a", 1, "Shall we meet?\nBring the plans."), ("b", 2, "> Shall we   MEET?\n> Bring the plans.\n\nYes, at noon."),
            ("c", 3, ">> Shall we meet?\n> Yes, at noon.\nGood."), ("d", 4, "> Good.\n\nFine."), ("f", 5, "Good."),
            ("e", 6, "> Never said\nWhat?"), ("g", 7, None), (None, 8, "> Good.\nNo id")]
    rows = conversations(spark.createDataFrame(mail, "id string, sent int, text string")).collect()
    got = {r["id"]: (r["conversation_id"], r["depth"], r["parent"], r["text"]) for r in rows}
    assert got == {"a": ("a", 0, None, "Shall we meet?\nBring the plans."), "b": ("a", 1, "a", "Yes, at noon."),
                   "c": ("a", 2, "b", "Good."), "d": ("a", 3, "c", "Fine."), "f": ("f", 0, None, "Good."),
                   "e": ("e", 0, None, "What?"), "g": ("g", 0, None, ""), None: (None, 0, None, "No id")}
    assert [r["id"] for r in rows if r["conversation_id"] == "a"] == ["a", "b", "c", "d"]


def test_whole_quotes_find_their_message(spark):
    # Made-up mail: every line of c is in an earlier message, and a disclaimer outweighs the words above it.
    note = "This message is meant for its reader alone and must not be passed on."
    mail = [("a", 1, f"Minutes attached.\n{note}"), ("b", 2, "Friday works."), ("c", 3, f"Friday works.\n{note}"),
            ("d", 4, f"Berth nine is free.\n\nCall the pilot.\n{note}"),
            ("whole", 5, f"> Friday works.\n> {note}\n\nSee you."), ("wrapped", 6, f"> Friday\n> works. {note}\n\nFine."),
            ("paragraph", 7, f"> Call the pilot.\n> {note}\nDone."), ("lines", 8, f"> Berth nine is free.\n> {note}\nGood."),
            ("nested", 9, f">> Friday works.\n>> {note}\n> Lost mail\nHm.")]
    rows = conversations(spark.createDataFrame(mail, "id string, sent int, text string")).collect()
    assert {r["id"]: r["parent"] for r in rows} == {"a": None, "b": None, "c": None, "d": None, "whole": "c",
                                                    "wrapped": "c", "paragraph": "d", "lines": "d", "nested": "c"}
