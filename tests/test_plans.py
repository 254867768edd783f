"""Physical plans: pushed-down scans, no Python UDFs, no cartesian products, no single-task windows."""

import re
from decimal import Decimal
from types import SimpleNamespace

from quaymart import jobs
from quaymart.plans import erp as E
from quaymart.plans.kpis import double_counted_voyages
from quaymart.sources.erp import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_voyage_filter_reaches_the_scan_and_prunes_columns(spark, small_root):
    viagem = read_table(spark, small_root, "viagem")
    text = plan(E.completed_arrivals(viagem, read_table(spark, small_root, "localizacao"))
                .select("idviagem"))
    # The accent-insensitive status test runs in Spark; the NULL filters and the pruning reach Parquet.
    assert "PushedFilters: [IsNotNull(status), IsNotNull(localizacao_idlocalizacao1)]" in text
    assert "ReadSchema: struct<idviagem:bigint,status:string,localizacao_idlocalizacao1:bigint>" in text
    assert "PushedFilters: [IsNotNull(cidade), IsNotNull(pais), IsNotNull(idlocalizacao)]" in text


def test_measures_aggregate_children_before_the_join(spark, small_root):
    text = plan(jobs.voyage_measures(spark, small_root))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
    assert text.count("HashAggregate") >= 4
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_cube_queries_have_no_python_and_no_cartesian_product(spark, small_root):
    for job in (jobs.cube_by, jobs.cube_subtotals, jobs.kpi_fleet_resources, jobs.kpi_revenue_by_origin_country,
                jobs.star_join, jobs.cube_members):
        text = plan(job(spark, small_root))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_fact_windows_are_partitioned(spark, small_root):
    text = plan(jobs.load_erp(spark, small_root))
    assert "SinglePartition" not in text


def test_numbering_moves_only_the_partition_counts_to_one_task(spark):
    from pyspark.sql import functions as F

    from quaymart.operators.keys import sequence_keys
    rows = spark.range(0, 20000).select((F.col("id") * 13 % 20000).alias("k"))
    out = sequence_keys(rows, ["k"], "n")
    out.write.format("noop").mode("overwrite").save()
    lines = plan(out).splitlines()
    single = [i for i, line in enumerate(lines) if "SinglePartition" in line]
    assert single
    for i in single:
        below = "\n".join(lines[i:i + 4])
        assert "_seq_part" in below and "HashAggregate" in below


def test_repeated_voyages_are_grouped_by_numbers_not_names(spark):
    def members(rows, schema):
        return spark.createDataFrame(rows, schema)

    tables = {
        "tempo": members([(1, "2020-01-01")], "idtempo long, datacompleta string"),
        "localizacaoorigem": members([(1, "Porto - A - B"), (2, None)], "idorigem long, nomeporto string"),
        "barco": members([(1, "Vega"), (2, "Vega"), (3, "vega")], "idbarco long, nomebarco string"),
        "condutor": members([(7, "Rui"), (8, "Rui"), (9, "Ana")], "idcondutor long, nomecondutor string")}
    facts = spark.createDataFrame(
        [(1, Decimal(5), 1, 1, 1, 7), (2, Decimal(3), 1, 1, 2, 8), (3, Decimal(1), 1, 1, 2, 7), (4, Decimal(1), 1, 1, 3, 7),
         (5, Decimal(1), 1, 1, 1, 9), (6, Decimal(1), 1, 2, 1, 9), (7, Decimal(1), 1, 2, 1, 9)],
        "idviagens long, receitataxas decimal(10,2), tempo_idtempo long, localizacaoorigem_idorigem long, "
        "barco_idbarco long, condutor_idcondutor long")
    star = SimpleNamespace(viagens=facts, facts_by_year=None, table=tables.__getitem__, **tables)
    found = double_counted_voyages(star, 2)
    assert [tuple(r) for r in found.collect()] == [
        ("2020-01-01", "Porto - A - B", "Vega", "Rui", 3, 2, 1, Decimal(9), Decimal(4))]
    sums = [line for line in plan(found).splitlines() if "Aggregate(" in line and "sum(receitataxas" in line]
    assert sums and not any(re.search(r"\bnome", line) for line in sums)
