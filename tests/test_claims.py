import pytest
from pyspark.sql import functions as F

from quarry.plans import claims
from tests.oracle import assert_matches_sql

CASES = [
    (claims.run_stays_per_facility, claims.STAYS_PER_FACILITY_SQL),
    (claims.run_emergency_stays, claims.EMERGENCY_STAYS_SQL),
    (claims.run_emergency_visits, claims.EMERGENCY_VISITS_SQL),
    (claims.run_procedure_volume, claims.PROCEDURE_VOLUME_SQL),
    (claims.run_stays_per_procedure, claims.STAYS_PER_PROCEDURE_SQL),
    (claims.run_facility_activity_report, claims.FACILITY_ACTIVITY_REPORT_SQL),
    (claims.run_parse_admission_dates, claims.PARSE_ADMISSION_DATES_SQL),
    (claims.run_procedures_by_region_month, claims.PROCEDURES_BY_REGION_MONTH_SQL),
    (claims.run_procedures_by_region_month_valid, claims.PROCEDURES_BY_REGION_MONTH_VALID_SQL),
    (claims.run_validate_claims, claims.VALIDATE_CLAIMS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_claims_match_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(job(spark, root), sql, root)


def test_approx_stays_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    approx = claims.run_approx_stays_per_facility(spark, root)
    exact = claims.run_stays_per_facility(spark, root)
    rows = approx.join(exact, "eta_num", "full").collect()
    assert rows
    for r in rows:
        assert r.nb_sej is not None and r.nb_sej_approx is not None
        assert abs(r.nb_sej_approx - r.nb_sej) <= 0.05 * r.nb_sej


def test_valid_stay_rules(spark):
    # Error code dropped, NULL code kept, denied facility dropped.
    stays = spark.createDataFrame(
        [("1", "a", "90Z00Z", 8, 5), ("1", "b", "01C031", 8, 5), ("1", "c", None, None, 5), ("750090011", "d", "01C031", 8, 5)],
        "eta_num string, rsa_num string, grg_ghm string, ent_mod int, ent_prv int",
    )
    got = {r.rsa_num for r in claims.valid_stays(stays).collect()}
    assert got == {"b", "c"}
    assert claims.emergency_stays(stays).collect()[0].nb_urg_hosp == 1


def test_one_row_per_facility_for_visits(spark):
    # Visits of one facility in both sectors are summed into one row.
    acts = spark.createDataFrame(
        [("5", "ATU", 2, "state"), ("5", "ATU", 3, "private"), ("5", "ACE", 9, "state")],
        "eta_num string, act_cod string, act_nbr int, sector string",
    )
    stays = spark.createDataFrame([("5", "s1", "01", 8, 5)], "eta_num string, rsa_num string, grg_ghm string, ent_mod int, ent_prv int")
    rows = claims.emergency_visits(acts, stays).collect()
    assert [(r.eta_num, r.nb_urg_ext, r.nb_urg_hosp) for r in rows] == [("5", 5, 1)]


def test_packed_dates_and_region(spark):
    df = spark.createDataFrame([("13", "a", 1022019), ("13", "b", 15112019), ("13", "c", 31022019)], "eta_num string, rsa_num string, ent_dat int")
    got = {r.rsa_num: (r.month, r.day) for r in claims.admission_dates(df).collect()}
    assert got == {"a": (2, 1), "b": (11, 15), "c": (None, None)}
    assert df.select(claims.region_of(F.col("eta_num"))).first()[0] == "HAUTS_DE_FRANCE"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_stays_match_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(claims.run_facility_monthly_stays(spark, root), claims.FACILITY_MONTHLY_STAYS_SQL, root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_procedures_match_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(claims.run_procedure_codes_by_facility_top(spark, root), claims.PROCEDURE_CODES_BY_FACILITY_TOP_SQL, root)
