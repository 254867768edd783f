"""The queries over a folder of small tables: held-out rows, cut-offs, digests and odd rows."""

import random
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import xxhash

from quaymart.llm import queries
from quaymart.llm.samples import fit, hashed_share
from quaymart.llm.toxicity import ftrl

WORDS = {"left": ["bal", "omi", "ruk", "teba", "lon", "asi"], "right": ["zhek", "wyx", "quor", "gnim", "jhaf", "xolv"]}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts in two invented languages; every third one holds an invented insult."""
    rng = random.Random(6)
    made = {i: " ".join(rng.choices(WORDS["right" if i % 2 else "left"], k=40) + ["Scoundrel"] * (i % 3 == 0))
            for i in range(300)}
    return made | {300: None, 301: "", 302: "12 + 7", 303: made[5], 304: "bal omi"}


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, ("right" if i % 2 else "left") if i < 300 else None, "s") for i, t in texts.items()]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string"),
        "labels": ([(i, int(i % 3 == 0), i % 2) for i in range(300)] + [(None, 1, 1), (7, None, None)],
                   "doc_id long, toxic int, quality int"),
        "benchmark": ([("b", texts[8]), ("a", texts[8]), ("c", "Omi!"), (None, None)], "item_id string, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def by_id(frame):
    rows = frame.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("query, folds, held, limit", [(queries.toxicity, 4, 2, 0.3), (queries.quality, 3, 1, 0.5)])
def test_scores_have_a_held_out_fold_and_a_cut_off(spark, root, texts, query, folds, held, limit):
    rows = by_id(query(spark, root))
    assert rows.keys() == texts.keys()
    for i, r in rows.items():
        assert r["held_out"] == (crc32(str(i).encode()) % folds == held)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= limit)


def test_languages_of_held_out_documents(spark, root, texts):
    rows = by_id(queries.language(spark, root))
    assert rows.keys() == texts.keys()
    for i, r in rows.items():
        assert r["held_out"] == (crc32(str(i).encode()) % 4 == 2) and 0 <= r["score"] <= 1
        assert i >= 303 or r["lang_pred"] == ("und" if i >= 300 else "right" if i % 2 else "left")


def test_contaminated_documents_and_their_items(spark, root, texts):
    rows = by_id(queries.decontamination(spark, root))
    copied, short = rows[8], rows[304]
    assert copied["n_hit"] == copied["n_words"] == len(texts[8].split()) and copied["contaminated"]
    assert copied["n_items"] == 3 and copied["items_sha256"] == sha256(b"a,b,c").hexdigest()
    assert (short["n_words"], short["n_hit"], short["items_sha256"]) == (2, 1, sha256(b"c").hexdigest())
    assert (rows[300]["n_words"], rows[300]["n_items"], rows[300]["contaminated"]) == (0, 0, False)


def test_fingerprints_are_majorities_of_shingle_hashes(spark, root, texts):
    rows = by_id(queries.simhash_groups(spark, root))
    for i, text in texts.items():
        words = (text or "").lower().split()
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert rows[i]["fingerprint"] == f"{want:016x}"
    assert rows[303]["component_id"] == rows[5]["component_id"] and rows[301]["component_id"] == 300


def test_token_counts_and_round_trips(spark, root, texts):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    counts, trips = by_id(queries.token_counts(spark, root)), by_id(queries.byte_pair_round_trip(spark, root))
    for i, text in texts.items():
        raw = (text or "").encode()
        assert (counts[i]["n_bytes"], counts[i]["n_tokens"]) == (len(raw), len(library.encode(text or "")))
        assert counts[i]["over_limit"] is False and trips[i]["decoded_sha256"] == sha256(raw).hexdigest()


def test_repeated_documents_lose_their_text(spark, root, texts):
    rows = by_id(queries.repeated_text(spark, root))
    size = len(texts[303])
    assert tuple(rows[303])[1:] == (size, size, 1, sha256(b"").hexdigest())
    assert tuple(rows[300])[1:] == (0, 0, 0, sha256(b"").hexdigest())


def test_samples_are_bounded_and_do_not_depend_on_partitions(spark):
    rows = [(i, i % 10 == 0, str(i) * 3) for i in range(20_000)] + [(5, False, "a repeated id")] * 5000 + [(None, True, "x")]
    table = spark.createDataFrame(rows, "id long, label boolean, text string")
    share = hashed_share(table, 300)
    assert "Window" not in share._jdf.queryExecution().toString()
    assert share.select("id").distinct().count() < 1000
    whole, again = (fit(hashed_share(table.repartition(n), 300), lambda t: t.to_pylist(), 300) for n in (2, 7))
    assert whole == again and sorted(r["label"] for r in whole) == [False] * 300 + [True] * 300
    small = fit(share, lambda t: t.to_pylist(), 300, most_bytes=900)
    assert 800 < sum(len(r["text"]) for r in small) <= 900
    assert fit(table.limit(0), lambda t: t, 300) is None


def test_weights_equal_a_plain_version_of_the_update():
    rng = random.Random(0)
    rows = [sorted(rng.sample(range(12), rng.randint(0, 6))) for _ in range(80)]
    labels = [int(3 in r) for r in rows]
    alpha, beta, l1, l2 = 0.5, 1.0, 0.4, 0.1
    z, n = dict.fromkeys([*range(12), "bias"], 0.0), dict.fromkeys([*range(12), "bias"], 0.0)

    def weight(i):
        limit = 0 if i == "bias" else l1
        if abs(z[i]) <= limit:
            return 0.0
        return -(z[i] - (limit if z[i] > 0 else -limit)) / ((beta + n[i] ** 0.5) / alpha + l2)

    for _ in range(3):
        for row, label in zip(rows, labels, strict=True):
            w = {i: weight(i) for i in [*row, "bias"]}
            g = 1 / (1 + np.exp(-sum(w.values()))) - label
            for i in w:
                z[i] += g - ((n[i] + g * g) ** 0.5 - n[i] ** 0.5) / alpha * w[i]
                n[i] += g * g
    model = ftrl([np.array(r, np.int64) for r in rows], np.array(labels), 3, alpha, beta, l1, l2)
    want = {i: weight(i) for i in range(12) if weight(i)}
    assert dict(zip(model.coordinates.tolist(), model.weights, strict=True)) == pytest.approx(want)
    assert model.bias == pytest.approx(weight("bias")) and 0 < len(want)
