import pytest
from pyspark.sql import functions as F

from quarry.plans import stays
from quarry.sources import csv_io, csv_types
from tests.oracle import assert_matches_sql

CASES = [
    (stays.run_stay_records, stays.STAY_RECORDS_SQL),
    (stays.run_procedures_done_together, stays.PROCEDURES_DONE_TOGETHER_SQL),
    (csv_types.run_load_claims_inferred, csv_types.LOAD_CLAIMS_INFERRED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, data_dir, folder, job, sql):
    assert_matches_sql(job(spark, f"{data_dir}/{folder}"), sql, f"{data_dir}/{folder}")


def test_tables_by_stay_join_without_a_shuffle(spark, data_dir, scratch_dir):
    records = stays.run_stay_records(spark, f"{data_dir}/sf0.001", f"{scratch_dir}/records", "records_to_join")
    procedures = spark.read.parquet(f"{data_dir}/sf0.001/stay_procedures.parquet")
    procedures = stays.write_by_stay(procedures, "procedures_to_join", f"{scratch_dir}/procedures")
    joined = records.hint("merge").join(procedures, ["eta_num", "rsa_num"]).groupBy("eta_num", "rsa_num").count()
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() > 0


def test_a_stay_with_many_codes_is_paired_in_blocks(spark):
    rows = [("1", "1", f"C{k:03d}") for k in range(150)] * 2 + [("1", "2", "C000"), ("1", "2", "C149"), ("1", "3", "C000"), ("9", "9", "C001")]
    procedures = spark.createDataFrame(rows, "eta_num string, rsa_num string, cdc_act string")
    known = spark.createDataFrame([("1", "1", None), ("1", "2", "05"), ("1", "3", "05")], "eta_num string, rsa_num string, grg_ghm string")
    found = {(r.code_a, r.code_b): r for r in stays.procedures_done_together(procedures, known).collect()}
    assert len(found) == 150 * 149 // 2 and all(a < b for a, b in found)
    both = found["C000", "C149"]
    assert (both.stays, both.stays_a, both.stays_b, both.lift) == (2, 3, 2, 1.0)
    assert stays.procedures_done_together(procedures.limit(0), known).collect() == []


def test_types_follow_from_all_values(spark, scratch_dir):
    rows = [("01", "1", "1.50", "x", None, "9" * 19), ("-7", None, "2", "1", "", "1"), ("-0", "3", "-3", "", None, "2")]
    names = ["code", "whole", "decimal", "text", "none", "meta.long"]
    csv_io.write_csv(spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in names)).repartition(3), scratch_dir)
    table, report = csv_types.read_csv_inferred(spark, scratch_dir, keep=["code"])
    found = {r["column"]: (r["type"], r["rows"], r["filled"], r["changed"]) for r in report.collect()}
    assert found == {
        "code": ("bigint", 3, 3, 2),
        "whole": ("bigint", 3, 2, 0),
        "decimal": ("double", 3, 3, 0),
        "text": ("string", 3, 2, 0),
        "none": ("string", 3, 0, 0),
        "meta.long": ("double", 3, 3, 0),
    }
    assert [t for _, t in table.dtypes] == ["string", "bigint", "double", "string", "string", "double"]
    assert sorted(r.code for r in table.where(F.col("decimal") != 0).collect()) == ["-0", "-7", "01"]
