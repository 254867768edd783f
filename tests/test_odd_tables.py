"""The small copy of the tables with NULLs, repeated rows and repeated keys."""

import pytest
from support import data_dir, diff, duck

from quaymart import jobs
from quaymart.plans import mart_sql as S
from quaymart.plans.erp import LoadBlocked


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.mark.parametrize("name", ["completed_arrivals", "voyage_children", "voyage_measures",
                                  "voyage_measures_as_written", "erp_facts", "parse_feed_dates",
                                  "parse_feed_amounts", "parse_feed_quantities", "feed_rejects", "feed_file_audit",
                                  "duplicate_natural_keys", "dim_voyage_type", "lookup_key", "new_members",
                                  "erp_null_date_blockers", "label_ports", "feed_scan", "expected_arrivals"])
def test_row_level_jobs_on_odd_tables(spark, odd, name):
    got = getattr(jobs, name)(spark, odd).collect()
    assert diff(got, duck(odd).execute(getattr(S, name.upper())).fetchall()) == ""


def test_erp_load_stops_on_voyages_without_dates(spark, odd):
    blockers = {r["idviagem"] for r in jobs.erp_null_date_blockers(spark, odd).collect()}
    assert blockers
    with pytest.raises(LoadBlocked) as err:
        jobs.load_erp(spark, odd)
    assert {r["idviagem"] for r in err.value.rows.collect()} == blockers


@pytest.mark.parametrize("name", ["feed_drivers", "feed_ships", "feed_origins", "feed_origins_as_written",
                                  "feed_dates", "key_high_water", "quarantine_report"])
def test_feed_members_need_no_loadable_voyages(spark, odd, name):
    got = getattr(jobs, name)(spark, odd).collect()
    assert diff(got, duck(odd).execute(getattr(S, name.upper())).fetchall()) == ""
