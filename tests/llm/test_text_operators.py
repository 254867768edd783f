"""Text operators against plain versions of the same rules, over small made-up rows."""

import os
import random
import re
from base64 import b64encode
from hashlib import sha256
from string import ascii_lowercase
from time import process_time

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaymart.llm import repeated_text
from quaymart.llm.bpe import decode_ids, encode_texts, round_trip
from quaymart.llm.decontaminate import contamination, is_contaminated
from quaymart.llm.repeated_text import find_repeated, without_repeated
from quaymart.llm.simhash import near_duplicates
from quaymart.llm.token_counts import Counter, count_tokens, piece_merges

# Invented texts with the cases that tokenisers and byte offsets stumble over.
ODD = ["", " ", "  two  spaces ", "a" * 300, "don't <|endoftext|> stop", "naïve café 東京 😀\n\n\tx", "x y z 12345",
       "<s> ▁mark</s>", "é" * 40, "\x00\x1c nul", "word " * 400]
SCHEMA = "doc_id long, text string, spans string, found int"


def invented(count, seed=0):
    rng = random.Random(seed)
    words = ["ba", "lo", "tiré", "mun", "sel", "or", "quil", "dan", "ß", "ven", "pa", "ru"]
    return [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = invented(60)
    texts += [texts[3], texts[3], texts[5] + " " + texts[6], "start " + texts[7], *ODD, *ODD]
    rows = [(i * 7 % 1009, t, "clashing name", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (2000, None, None, None)], SCHEMA).repartition(3).cache()


def same_as_plain_windows(docs):
    got = {r["id"]: r for r in find_repeated(docs).collect()}
    seen = set()
    for i, text in sorted((r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()):
        windows = [text[k:k + 50] for k in range(len(text) - 49)]
        covered = np.zeros(len(text), bool)
        for k, window in enumerate(windows):
            covered[k:k + 50] |= window in seen
        seen.update(windows)
        assert bytes(got[i]["kept"]) == np.frombuffer(text, np.uint8)[~covered].tobytes()
        assert got[i]["n_bytes"] == len(text)
        assert sum(s["end"] - s["start"] for s in got[i]["spans"]) == covered.sum()
    assert len(got) == docs.count()


@pytest.mark.parametrize("crowd", [repeated_text.CROWD, 2, 0])
def test_repeated_text_equals_plain_windows(docs, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    same_as_plain_windows(docs)


def test_a_common_line_between_all_kinds_of_neighbours(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "CROWD", 100)
    rng = random.Random(2)
    line = "the same line of forty-odd bytes everywhere"
    around = [["".join(rng.choices("abcdefgh ", k=rng.randint(3, 60))) for _ in range(2)] for _ in range(3000)]
    rows = [(i, f"{a}{line}{b}") for i, (a, b) in enumerate(around)] + [(3000, "short"), (3001, None)]
    same_as_plain_windows(spark.createDataFrame(rows, "doc_id long, text string").repartition(6))


def test_removal_keeps_columns_and_whole_characters(spark, docs):
    out = without_repeated(docs)
    assert out.schema.simpleString() == docs.schema.simpleString()
    rows = {r["doc_id"]: r for r in out.collect()}
    assert len(rows) == docs.count() and rows[2000]["text"] is None
    shared = "é" * 40
    pair = spark.createDataFrame([(1, shared), (2, "x" + shared + "y"), (None, shared)], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in without_repeated(pair).collect()} == {1: shared, 2: "xy", None: ""}


def test_contamination_equals_plain_search(spark, docs):
    texts = [r["text"] or "" for r in docs.orderBy("doc_id").collect()]
    long = max(texts, key=len)
    items = [(1, " ".join(texts[20].split()[:20])), (10, "QUIL dan"), (2, None), (None, "ba lo"), (1, long), (3, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return word.findall("".join(c.lower() if c.isascii() else c for c in text or ""))

    windows = {}
    for item, text in items:
        found = words(text)
        width = min(13, len(found))
        for k in range(len(found) - width + 1 if found else 0):
            windows.setdefault(tuple(found[k:k + width]), set()).add(item)
    found = docs.select("doc_id", "text", contamination("text", benchmark).alias("c"))
    for r in found.withColumn("bad", is_contaminated(F.col("c"))).collect():
        have, hit, met = words(r["text"]), set(), set()
        for window, ids in windows.items():
            for k in range(len(have) - len(window) + 1):
                if tuple(have[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    met |= ids
        assert (r["c"]["n_words"], r["c"]["n_hit"]) == (len(have), len(hit))
        assert r["c"]["items"] == sorted(str(i) for i in met if i is not None)
        assert r["bad"] == (len(hit) > 0 and 20 * len(hit) >= len(have))


def test_simhash_components_equal_all_pairs(spark):
    texts = invented(40, seed=5) + [None, "", "one", "one"]
    base = invented(1, seed=9)[0] * 9
    texts += [base + f" tail{i}" for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(
        spark.createDataFrame([(None, base)], "doc_id long, text string"))
    rows = near_duplicates(docs).where("id IS NOT NULL").collect()
    prints = {r["id"]: r["fingerprint"] % (1 << 64) for r in rows}
    component = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            component[i] = min(component[j] for j, b in prints.items() if (a ^ b).bit_count() <= 3)
    assert {r["id"]: r["component_id"] for r in rows} == component
    assert prints[40] == prints[41] == 0 and len(set(component.values())) < len(component)


def test_byte_level_tokens_equal_the_library(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = docs.select("text", encode_texts("text", path).alias("ids"), round_trip("text", path).alias("trip"))
    for r in rows.withColumn("back", decode_ids("ids", path)).collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == ids and r["trip"]["n_tokens"] == len(ids)
        assert r["back"] == library.decode(ids, skip_special_tokens=False) == (r["text"] or "")
        assert r["trip"]["ids_sha256"] == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["trip"]["decoded_sha256"] == sha256(r["back"].encode()).hexdigest()


def test_piece_counts_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    for r in docs.select("text", count_tokens("text", path).alias("n")).collect():
        assert r["n"] == len(library.encode(r["text"] or ""))


def test_long_unbroken_texts_are_counted_quickly(spark):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, rng = SentencePieceProcessor(model_file=path), random.Random(1)
    # Made-up texts without a space: an encoded file, letters, one letter, few letters, characters that are no piece.
    texts = [b64encode(rng.randbytes(300_000)).decode(), "".join(rng.choices(ascii_lowercase, k=200_000)), "a" * 200_001,
             "".join(rng.choices("acgt", k=200_000)), "".join(rng.choices("ab\U00013000\U00013001", k=50_000))]
    merges = piece_merges(path)
    started = process_time()
    counts = Counter(merges).count(texts)
    assert process_time() - started < 10
    assert counts == [len(library.encode(t)) for t in texts]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert find_repeated(none).count() == without_repeated(none).count() == near_duplicates(none).count() == 0
    benchmark = spark.createDataFrame([], "item_id long, text string")
    found = docs.select(contamination("text", benchmark).alias("c"))
    assert found.where("c.n_hit > 0 OR size(c.items) > 0").count() == 0
