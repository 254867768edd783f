"""Source divergence, near vectors and prefix tries against plain versions, on small rows with odd ones among them."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quaymart.llm import divergence, near_vectors, prefix_trie


def plain_divergence(docs, least_docs, top):
    words = [(lang or "", source or "", [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in
                                         re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")])
             for lang, source, text in docs]
    seen, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, found in words:
        seen[lang].update(set(found))
        counts[lang, source].update(found)
    out = []
    for lang, source in counts:
        kept = {t for t, n in seen[lang].items() if n >= least_docs}
        groups = {s: {t: n for t, n in c.items() if t in kept} for (a, s), c in counts.items() if a == lang}
        whole = Counter()
        for c in groups.values():
            whole.update(c)

        def share(c, kept=kept):
            return {t: 1 + 1000000000 * (c.get(t, 0) + 1) // (sum(c.values()) + len(kept)) for t in kept}

        p = share(groups[source])
        pairs = [(s, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for s, q in
                 ((s, share(c)) for s, c in groups.items() if s != source)]
        q = share(whole)
        terms = [(t, (p[t] - q[t]) ** 2 // q[t]) for t in groups[source] if p[t] > q[t]]
        for part, rows in (("pair", pairs), ("term", terms)):
            rows.sort(key=lambda r: (-r[1], r[0].encode()))
            out += [(lang, source, part, item, value, i + 1) for i, (item, value) in
                    enumerate(rows if part == "pair" else rows[:top])]
    return sorted(out)


def test_divergence_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(divergence, "GROUPS", 3)  # so that small tables fill several cells
    monkeypatch.setattr(divergence, "TERMS", 7)
    pick = random.Random(5)
    vocabulary = ["Ship", "ship", "Über", "über", "maré", "x1y", "don't", "port", "AÉa", "日本", "load", "crane"]
    docs = [(pick.choice(["en", "pt", None, "solo"]), pick.choice(["a", "b", "c", "", None, "ç", "d", "e", "f", "g"]),
             " ".join(pick.choices(vocabulary, k=pick.randrange(9)))) for _ in range(150)]
    docs += [("en", "a", None), ("rare", "a", "once"), ("rare", "b", "twice"), ("en", "a", "ship " * 5000)] * 2
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, source string, text string, term int")
    found = divergence.source_divergence(table.repartition(5), top=4)
    assert sorted(map(tuple, found.collect())) == plain_divergence(docs, 3, 4)
    assert divergence.source_divergence(table.limit(0)).count() == 0


def plain_links(rows, least):
    def unit(v):
        if v is None or not v or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v, float)
        return v / np.sqrt(v @ v)

    units = [unit(v) if label is not None else None for _, v, label in rows]
    links = [{j for j in range(len(rows)) if i != j and u is not None and units[j] is not None
              and rows[i][2] == rows[j][2] and u @ units[j] >= least} for i, u in enumerate(units)]
    out = []
    for i, row in enumerate(rows):
        reached, new = {i}, {i}
        while new:
            new = set().union(*(links[j] for j in new)) - reached
            reached |= new
        out.append((row[0], len(links[i]), min(rows[j][0] for j in reached)))
    return sorted(out)


@pytest.mark.parametrize("tile", [4096, 5])
def test_near_vectors_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(near_vectors, "TILE", tile)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 9))
    rows = [(centres[k % 12] + rng.normal(size=9) * rng.choice([0.02, 0.1, 0.2]), k % 3) for k in range(240)]
    rows += [(centres[0] * 2, 0), (centres[0], 0), (centres[0], 0), (-centres[0], 0), (centres[0], None)]
    rows = [(900 - i, [float(x) for x in v], label) for i, (v, label) in enumerate(rows)]
    rows += [(1, None, 0), (2, [0.0] * 9, 0), (3, [1.0, None] + [0.0] * 7, 0), (4, [float("nan")] * 9, 0), (5, [], 0),
             (6, [float("inf")] * 9, 0), (7, [1e200] * 9, 1), (8, [1e-200] * 9, 2), (9, [3e200] * 9, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(7)
    scaled = [(i, [x / 1e200 for x in v] if i in (7, 9) else [1.0] * 9 if i == 8 else v, label) for i, v, label in rows]
    assert sorted(map(tuple, near_vectors.near_vectors(table).collect())) == plain_links(scaled, 0.98)
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


def plain_trie(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        parents = {n for n in (n[:-1] for n in below if n)}
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children),
                    sum(n not in parents for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in below if n),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("cells", [prefix_trie.SKETCH_CELLS, 64])
def test_trie_equals_plain_version(spark, monkeypatch, cells):
    monkeypatch.setattr(prefix_trie, "SKETCH_CELLS", cells)  # 64 cells: collisions all over
    pick = random.Random(8)
    # Made-up chat turns.
    says = [("user", "hi there"), ("user", "hi there you"), ("bot", ""), ("", "a  b\tc"), ("bot", "yes")]
    conversations = {c: pick.choices(says, k=pick.randrange(7)) for c in range(5, 90)}
    conversations |= {c: [("user", "ship ahoy")] * 3 for c in range(100, 130)} | {200: [("user", "long")] * 400}
    rows = [(c, i if i else None, role or None, text or None) for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(6)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.prefix_trie(table, ids)
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(conversations)
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0
    alone = prefix_trie.prefix_trie(table.limit(0), ids.where("conv_id < 7")).collect()
    assert [tuple(r)[:7] for r in alone] == [(5, 0, None, 2, 0, 1, 0)]
