"""Every job against its plain-SQL statement, run by DuckDB on the same small tables."""

import pytest
from support import diff

from quaymart import jobs
from quaymart.plans import mart_sql as S

PAIRS = {
    "label_ports": (jobs.label_ports, S.LABEL_PORTS),
    "calendar_attributes": (jobs.calendar_attributes, S.CALENDAR_ATTRIBUTES),
    "completed_arrivals": (jobs.completed_arrivals, S.COMPLETED_ARRIVALS),
    "voyage_duration": (jobs.voyage_duration, S.VOYAGE_DURATION),
    "erp_null_date_blockers": (jobs.erp_null_date_blockers, S.ERP_NULL_DATE_BLOCKERS),
    "dim_ship": (jobs.dim_ship, S.DIM_SHIP),
    "dim_company": (jobs.dim_company, S.DIM_COMPANY),
    "dim_driver": (jobs.dim_driver, S.DIM_DRIVER),
    "dim_origin": (jobs.dim_origin, S.DIM_ORIGIN),
    "dim_voyage_type": (jobs.dim_voyage_type, S.DIM_VOYAGE_TYPE),
    "dim_date": (jobs.dim_date, S.DIM_DATE),
    "voyage_company": (jobs.voyage_company, S.VOYAGE_COMPANY),
    "voyage_children": (jobs.voyage_children, S.VOYAGE_CHILDREN),
    "voyage_measures": (jobs.voyage_measures, S.VOYAGE_MEASURES),
    "voyage_measures_as_written": (jobs.voyage_measures_as_written, S.VOYAGE_MEASURES_AS_WRITTEN),
    "erp_facts": (jobs.erp_facts, S.ERP_FACTS),
    "erp_facts_as_written": (jobs.erp_facts_as_written, S.ERP_FACTS_AS_WRITTEN),
    "voyage_fanout_report": (jobs.voyage_fanout_report, S.VOYAGE_FANOUT_REPORT),
    "lookup_key": (jobs.lookup_key, S.LOOKUP_KEY),
    "new_members": (jobs.new_members, S.NEW_MEMBERS),
    "natural_key_index": (jobs.natural_key_index, S.NATURAL_KEY_INDEX),
    "duplicate_natural_keys": (jobs.duplicate_natural_keys, S.DUPLICATE_NATURAL_KEYS),
    "key_high_water": (jobs.key_high_water, S.KEY_HIGH_WATER),
    "erp_scan": (jobs.erp_scan, S.ERP_SCAN),
    "stage_snapshot": (jobs.stage_snapshot, S.STAGE_SNAPSHOT),
    "feed_scan": (jobs.feed_scan, S.FEED_SCAN),
    "parse_feed_dates": (jobs.parse_feed_dates, S.PARSE_FEED_DATES),
    "parse_feed_amounts": (jobs.parse_feed_amounts, S.PARSE_FEED_AMOUNTS),
    "parse_feed_quantities": (jobs.parse_feed_quantities, S.PARSE_FEED_QUANTITIES),
    "feed_destination_filter": (jobs.feed_destination_filter, S.FEED_DESTINATION_FILTER),
    "feed_rejects": (jobs.feed_rejects, S.FEED_REJECTS),
    "feed_file_audit": (jobs.feed_file_audit, S.FEED_FILE_AUDIT),
    "match_natural_key": (jobs.match_natural_key, S.MATCH_NATURAL_KEY),
    "feed_drivers": (jobs.feed_drivers, S.FEED_DRIVERS),
    "feed_ships": (jobs.feed_ships, S.FEED_SHIPS),
    "feed_origins": (jobs.feed_origins, S.FEED_ORIGINS),
    "feed_origins_as_written": (jobs.feed_origins_as_written, S.FEED_ORIGINS_AS_WRITTEN),
    "feed_dates": (jobs.feed_dates, S.FEED_DATES),
    "feed_facts": (jobs.feed_facts, S.FEED_FACTS),
    "default_members": (jobs.default_members, S.DEFAULT_MEMBERS),
    "load_counts": (jobs.load_counts, S.LOAD_COUNTS),
    "load_erp": (jobs.load_erp, S.LOAD_ERP),
    "load_feed": (jobs.load_feed, S.LOAD_FEED),
    "build_mart": (jobs.build_mart, S.BUILD_MART),
    "build_mart_as_written": (jobs.build_mart_as_written, S.BUILD_MART_AS_WRITTEN),
    "append_extra_facts": (jobs.append_extra_facts, S.APPEND_EXTRA_FACTS),
    "merge_duplicate_members": (jobs.merge_duplicate_members, S.MERGE_DUPLICATE_MEMBERS),
    "source_reconciliation": (jobs.source_reconciliation, S.SOURCE_RECONCILIATION),
    "expected_arrivals": (jobs.expected_arrivals, S.EXPECTED_ARRIVALS),
    "link_drivers": (jobs.link_drivers, S.LINK_DRIVERS),
    "double_counted_voyages": (jobs.double_counted_voyages, S.DOUBLE_COUNTED_VOYAGES),
    "kpi_fleet_utilisation": (jobs.kpi_fleet_utilisation, S.KPI_FLEET_UTILISATION),
    "quarantine_report": (jobs.quarantine_report, S.QUARANTINE_REPORT),
    "stream_kpi_revenue_by_origin_country": (jobs.stream_kpi_revenue_by_origin_country,
                                             S.KPI_REVENUE_BY_ORIGIN_COUNTRY),
    "mart_scan": (jobs.mart_scan, S.MART_SCAN),
    "publish_mart": (jobs.publish_mart, S.PUBLISH_MART),
    "star_join": (jobs.star_join, S.STAR_JOIN),
    "cube_totals": (jobs.cube_totals, S.CUBE_TOTALS),
    "cube_by": (jobs.cube_by, S.CUBE_BY),
    "cube_slice": (jobs.cube_slice, S.CUBE_SLICE),
    "cube_subtotals": (jobs.cube_subtotals, S.CUBE_SUBTOTALS),
    "cube_members": (jobs.cube_members, S.CUBE_MEMBERS),
    "kpi_revenue_by_origin_country": (jobs.kpi_revenue_by_origin_country, S.KPI_REVENUE_BY_ORIGIN_COUNTRY),
    "kpi_trip_duration": (jobs.kpi_trip_duration, S.KPI_TRIP_DURATION),
    "kpi_fleet_resources": (jobs.kpi_fleet_resources, S.KPI_FLEET_RESOURCES),
    "kpi_finance_by_voyage_type": (jobs.kpi_finance_by_voyage_type, S.KPI_FINANCE_BY_VOYAGE_TYPE),
    "check_unique_keys": (jobs.check_unique_keys, S.CHECK_UNIQUE_KEYS),
    "check_foreign_keys": (jobs.check_foreign_keys, S.CHECK_FOREIGN_KEYS),
    "check_not_null": (jobs.check_not_null, S.CHECK_NOT_NULL),
    "check_column_limits": (jobs.check_column_limits, S.CHECK_COLUMN_LIMITS),
    "update_members": (jobs.update_members_job, S.UPDATE_MEMBERS),
    "upsert_dimension": (jobs.upsert_dimension_job, S.UPSERT_DIMENSION),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, small_root, small_duck, name):
    job, sql = PAIRS[name]
    got = job(spark, small_root).collect()
    expected = small_duck.execute(sql).fetchall()
    assert diff(got, expected) == ""


def test_erp_append_doubles_every_fact(spark, small_root, small_duck):
    facts = jobs.load_erp_append(spark, small_root).collect()
    once = small_duck.execute(S.LOAD_ERP).fetchall()
    assert len(facts) == 2 * len(once)
    ids = sorted(r["idviagens"] for r in facts)
    assert ids == list(range(1, len(facts) + 1))
    first = {r["idviagens"]: r for r in facts}
    n = len(once)
    for i in range(1, n + 1):
        a, b = first[i].asDict(), first[i + n].asDict()
        a.pop("idviagens"), b.pop("idviagens")
        assert a == b


def test_integrity_report_sums_the_checks(spark, small_root):
    report = {r["check_name"]: r for r in jobs.mart_integrity_report(spark, small_root).collect()}
    fk = jobs.check_foreign_keys(spark, small_root).collect()
    assert report["foreign_keys"]["offending"] == sum(r["facts"] for r in fk)
    assert report["foreign_keys"]["passed"] == (not fk)
    assert report["unique_keys"]["offending"] == 0 and report["unique_keys"]["passed"]


def test_approximate_figures_stay_within_bounds(spark, small_root, small_duck):
    star_sql = S.STAR + """
        SELECT o.pais, count(*) AS n, count(DISTINCT f.barco_idbarco) AS ships,
               list(f.numdias ORDER BY f.numdias) AS days
        FROM s_viagens f JOIN s_origem o ON o.idorigem = f.localizacaoorigem_idorigem GROUP BY 1"""
    exact = {r[0]: r for r in small_duck.execute(star_sql).fetchall()}
    ships = {r["pais"]: r for r in jobs.approx_distinct_ships_by_origin_country(spark, small_root).collect()}
    quant = {r["pais"]: r for r in jobs.approx_trip_duration_quantiles(spark, small_root).collect()}
    assert set(ships) == set(exact) == set(quant)
    import math
    for pais, (_, n, distinct, days) in exact.items():
        assert ships[pais]["voyages"] == n
        assert abs(ships[pais]["ships_estimate"] - distinct) <= round(0.05 * distinct)
        assert ships[pais]["ships_estimate"] <= n
        for q, col in [(0.5, "p50_days"), (0.9, "p90_days")]:
            value = quant[pais][col]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(days) if d == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_staging_written_twice_leaves_one_copy(spark, small_root):
    from quaymart.plans import build as B
    from quaymart.session import scratch_path
    from quaymart.sources.mart import read_staging, staging_counts, write_staging
    staged = B.extract_erp(jobs._erp(spark, small_root)).staging()
    root = scratch_path(spark, "staging-twice")
    once = sorted(staging_counts(write_staging(spark, root, staged)).collect())
    twice = sorted(staging_counts(write_staging(spark, root, staged)).collect())
    assert once == twice == sorted(staging_counts(read_staging(spark, root)).collect())
    facts = read_staging(spark, root)["stg_fact_viagens"]
    assert facts.count() == dict(once)["stg_fact_viagens"]
    assert [f.name for f in facts.schema.fields][:2] == ["fk_barco", "fk_origem"]
