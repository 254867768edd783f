"""How far the sources of each language differ in their words, as whole-number divergences.

Every (language, source) group gives each of its language's common terms a
share of a thousand million.  The pairs of groups and the terms form a cube
that is cut along all three axes: a task owns one cell (groups, groups, terms),
gets the two slices of counts that meet in it, and sums its part of every
pair's divergence.  The parts of a pair are then added up along the terms.
Words are counted per block of texts before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaymart.llm.texts import ASCII_LOWER, WORD_BYTES, blocks, word_spans
from quaymart.session import materialize

#: Groups and terms along the sides of a cell.
GROUPS = 32
TERMS = 8192

WHOLE = 1_000_000_000

_LETTERS = WORD_BYTES.copy()
_LETTERS[48:58] = False
_LETTERS[65:91] = True


def _block_counts(group: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array, pa.Array]:
    """Group, term, occurrences and texts of every term of every group within a block of texts."""
    start, end, bounds = word_spans(data, offsets, _LETTERS)
    text = np.repeat(np.arange(len(group)), np.diff(bounds))
    ends = np.r_[0, np.cumsum(end - start)]
    words = pa.Array.from_buffers(pa.large_string(), len(start), [
        None, pa.py_buffer(ends), pa.py_buffer(ASCII_LOWER[data[_LETTERS[data]]])]).dictionary_encode()
    terms = max(1, len(words.dictionary))
    in_text, times = np.unique(text * terms + words.indices.to_numpy(), return_counts=True)
    key = group[in_text // terms] * terms + in_text % terms
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0][:len(key)])
    if not len(first):
        return first, pa.array([], pa.string()), pa.array([], pa.int64()), pa.array([], pa.int64())
    key = key[order][first]
    return (key // terms, words.dictionary.take(pa.array(key % terms)).cast(pa.string()),
            pa.array(np.add.reduceat(times[order], first)), pa.array(np.diff(np.r_[first, len(order)])))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, sources = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
        width = max(1, len(sources.dictionary))
        group = langs.indices.to_numpy().astype(np.int64) * width + sources.indices.to_numpy()
        for a, b, data, offsets in blocks(batch["text"]):
            found, term, n, docs = _block_counts(group[a:b], data, offsets)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(found // width)), sources.dictionary.take(pa.array(found % width)),
                 term, n, docs], ["lang", "source", "term", "n", "docs"])


def _share(n: str, total: str, terms: str) -> Column:
    """1 + floor(WHOLE * (n + 1) / (total + terms)), exact for counts of any size."""
    return F.expr(f"1 + ({WHOLE} * cast({n} + 1 as decimal(20, 0))) div cast({total} + {terms} as decimal(20, 0))")


def _divergence(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _cell(cell: pa.Table) -> pa.Table:
    """Each ordered pair of groups of a cell with its divergence over the cell's terms.

    Rows without a term give each group's share of the terms that it lacks.
    """
    names = cell["source"].combine_chunks().dictionary_encode()
    source, share = names.indices.to_numpy(), cell["p"].to_numpy()
    marker = cell["term"].combine_chunks().is_null().to_numpy(zero_copy_only=False)
    absent, side = np.zeros(len(names.dictionary), np.int64), np.zeros(len(names.dictionary), np.int64)
    absent[source[marker]], side[source[marker]] = share[marker], cell["block"].to_numpy()[marker]
    terms = cell["term"].combine_chunks().filter(pa.array(~marker)).dictionary_encode()
    p = np.repeat(absent[:, None], len(terms.dictionary), 1)
    p[source[~marker], terms.indices.to_numpy()] = share[~marker]
    within = cell["low"][0].as_py() == cell["high"][0].as_py()
    at, item, value = [], [], []
    for b in range(len(p)):
        others = np.flatnonzero((side != side[b]) | within)
        others = others[others != b]
        gap = p[others] - p[b]
        at.append(others)
        item.append(np.full(len(others), b))
        value.append((gap * gap // p[b]).sum(1))
    at, item, value = (np.concatenate(x).astype(np.int64) for x in (at, item, value))
    rest = (absent[at] - absent[item]) ** 2 // np.maximum(absent[item], 1)
    return pa.table({"lang": pa.repeat(cell["lang"][0], len(at)), "source": names.dictionary.take(pa.array(at)),
                     "item": names.dictionary.take(pa.array(item)), "value": value,
                     "seen": np.full(len(at), p.shape[1]), "rest": rest})


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      least_docs: int = 3, top: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) for every group of equal language and source.

    Part ``pair`` ranks the other sources of the language by how far this group diverges from them, and
    part ``term`` the ``top`` terms that it uses more than its language does.  Terms are runs of letters,
    A-Z in lower case, that occur in ``least_docs`` documents of the language.  Null texts, languages and
    sources count as empty; every row counts as a document, repeated ones too.  A language without common
    terms has divergences of 0, and an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = materialize(
        docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    common = (counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
              .where(F.col("docs") >= least_docs).drop("docs"))
    used = materialize(counts.drop("docs").join(common, ["lang", "term"]), "common-terms")

    langs = common.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = (docs.select("lang", "source").distinct()
              .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]))
    sizes = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / GROUPS).alias("blocks"))
    groups = materialize(groups.join(sizes, "lang").withColumns({
        "block": F.expr("pmod(xxhash64(source), blocks)"),
        "parts": F.greatest(F.lit(1), F.ceil(F.col("terms") / TERMS))}), "groups")

    shares = used.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total", "terms"))
    part = F.expr("pmod(xxhash64(term), parts)").alias("part")
    absent = F.when(F.col("terms") > 0, _share("0", "total", "greatest(terms, 1)")).otherwise(1)
    slices = shares.select("lang", "source", "term", "p", "block", "blocks", part).unionByName(groups.select(
        "lang", "source", F.lit(None).cast("string").alias("term"), absent.alias("p"), "block", "blocks",
        F.explode(F.expr("sequence(0, parts - 1)")).alias("part")))
    cells = (slices.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("lang", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "part", "source", "term", "p", "block"))
    partial = cells.groupBy("lang", "low", "high", "part").applyInArrow(
        _cell, "lang string, source string, item string, value long, seen long, rest long")
    pairs = (partial.groupBy("lang", "source", "item", "rest")
             .agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
             .join(groups.select("lang", "terms").distinct(), "lang")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     (F.col("value") + (F.col("terms") - F.col("seen")) * F.col("rest")).alias("value")))
    telling = (shares.withColumn("q", _share("lang_n", "lang_total", "terms")).where("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       _divergence("p", "q").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = F.row_number().over(order)
    return pairs.withColumn("rank", ranked).unionByName(
        telling.withColumn("rank", ranked).where(F.col("rank") <= top))
