import pytest

from quarry.plans import epidemic
from tests.oracle import assert_matches_sql

CASES = [
    (epidemic.run_national_daily, epidemic.NATIONAL_DAILY_SQL),
    (epidemic.run_regional_daily, epidemic.REGIONAL_DAILY_SQL),
    (epidemic.run_regional_stack_bands, epidemic.REGIONAL_STACK_BANDS_SQL),
    (epidemic.run_regional_rea_wide, epidemic.REGIONAL_REA_WIDE_SQL),
    (epidemic.run_panel_consistency, epidemic.PANEL_CONSISTENCY_SQL),
    (epidemic.run_load_epidemic_panel, epidemic.LOAD_EPIDEMIC_PANEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_epidemic_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(job(spark, root), sql, root)


def test_regional_daily_region_filter(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    names = [r[0] for r in epidemic.run_regional_daily(spark, root).select("nom_reg").distinct().limit(2).collect()]
    kept = epidemic.run_regional_daily(spark, root, regions=names[:1])
    assert {r[0] for r in kept.select("nom_reg").distinct().collect()} == set(names[:1])
    assert epidemic.run_regional_daily(spark, root, regions=[]).count() == 0


def test_ratio_is_null_on_zero(spark):
    panel = spark.createDataFrame([(1, 0, "2020-03-20", 3, 0, 1), (2, 0, "2020-03-20", 1, 0, 1)], "reg int, cl_age90 int, jour string, hosp int, rea int, dc int")
    row = epidemic.national_daily(panel).first()
    assert row.hosp == 4 and row.rea == 0 and row.ratio is None
