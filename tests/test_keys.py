"""Consecutive keys, minting by first appearance, and lookups, including a very hot key."""

from pyspark.sql import functions as F

from quaymart.operators.keys import match_natural_key, mint_keys, natural_key_index, sequence_keys, unrelated


def test_sequence_keys_are_consecutive_and_follow_the_order(spark):
    rows = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k")).repartition(13)
    numbered = sequence_keys(rows, ["k"], "n", start=101).collect()
    assert sorted(r["n"] for r in numbered) == list(range(101, 5101))
    assert all(r["n"] == r["k"] + 101 for r in numbered)


def test_sequence_keys_do_not_depend_on_the_input_partitioning(spark):
    base = spark.range(0, 2000).select((F.col("id") % 37).alias("a"), F.col("id").alias("b"))
    one = {(r["a"], r["b"]): r["n"] for r in sequence_keys(base.coalesce(1), ["a", "b"], "n").collect()}
    many = {(r["a"], r["b"]): r["n"] for r in sequence_keys(base.repartition(17), ["a", "b"], "n").collect()}
    assert one == many


def test_sequence_keys_of_nothing(spark):
    empty = spark.createDataFrame([], "k long")
    assert sequence_keys(empty, ["k"], "n").count() == 0


def test_mint_keys_by_first_appearance_with_a_key_holding_a_third_of_rows(spark):
    # Lines 0..2999; key 'hot' sits on every third line from line 1, the others are unique.
    lines = spark.range(0, 3000).select(
        F.lit("f").alias("ficheiro"), F.col("id").alias("linha"),
        F.when(F.col("id") % 3 == 1, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id"))).alias("key"))
    existing = spark.createDataFrame([("k0", 7), ("k3", 9)], "key string, id long")
    minted = mint_keys(lines, ["key"], ["ficheiro", "linha"], existing, ["key"], "id", high=9)
    got = {r["key"]: r["id"] for r in minted.collect()}
    assert len(got) == 2000 - 2 + 1
    assert got["hot"] == 10
    assert got["k2"] == 11
    assert sorted(got.values()) == list(range(10, 10 + len(got)))
    index = natural_key_index(existing.unionByName(minted.select("key", "id")), ["key"], "id")
    matched = match_natural_key(lines, index, ["key"], ["key"], "id", "member")
    assert matched.where(F.col("member").isNull()).count() == 0
    assert matched.where(F.col("key") == "hot").select("member").distinct().collect()[0][0] == 10


def test_null_key_parts_never_match_but_group_together(spark):
    rows = spark.createDataFrame([("a", None, 1), ("a", None, 2), ("b", 1, 3)], "n string, c int, linha long")
    existing = spark.createDataFrame([("a", None, 5)], "n string, c int, id long")
    minted = mint_keys(rows, ["n", "c"], ["linha"], existing, ["n", "c"], "id", high=5)
    assert sorted((r["n"], r["c"], r["id"]) for r in minted.collect()) == [("a", None, 6), ("b", 1, 7)]
    index = natural_key_index(spark.createDataFrame([("a", None, 5), ("a", None, 8)], "n string, c int, id long"),
                              ["n", "c"], "id")
    assert [(r["id"], r["members"]) for r in index.collect()] == [(8, 2)]


def test_unrelated_rows_are_those_of_an_anti_join_and_are_filtered_before_it(spark):
    rows = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 != 0, F.col("id") % 700).alias("k"), F.col("id").alias("v"))
    keys = spark.range(0, 700, 7).select(F.col("id").alias("key")).unionByName(
        spark.createDataFrame([(7,), (None,), (5000,)], "key long"))
    found = unrelated(rows, "k", keys, "key")
    wanted = rows.join(keys, F.col("k") == F.col("key"), "left_anti")
    assert found.columns == rows.columns
    assert sorted(r["v"] for r in found.collect()) == sorted(r["v"] for r in wanted.collect())
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    anti = plan[plan.index("LeftAnti"):]
    assert "_bits" in anti[:anti.index("Range (0, 3000")]
