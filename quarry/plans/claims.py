"""Hospital claims: stay, emergency and procedure counts per facility, admission dates, regional
monthly procedure counts and table checks.

A stay is the pair (eta_num, rsa_num). A stay row is *valid* when its group code (grg_ghm) is NULL
or does not start with '90' (the error groups) and its facility is not on the deny-list of
facilities registered twice. Distinct stays are counted by first reducing to one row per stay key,
which spreads even a very busy facility over many shuffle partitions, and then counting with a
map-side partial aggregation.

Each ``*_SQL`` constant states the same result in SQL over the tables named as views; tests compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import bucket_label, packed_date
from quarry.operators.relational import exclude_prefix, exclude_values, semi_join, sum_or_zero
from quarry.session import work_path
from quarry.sources import read_table

# Facility numbers registered both under a geographic and a legal number; their rows are left
# out of the counts by default so those facilities are not counted twice.
DEFAULT_DENY_LIST = (
    "750090011",
    "750090012",
    "130090013",
    "130090014",
    "690090015",
    "690090016",
    "920090017",
    "940090018",
)

# Region labels, picked by the facility number modulo 10.
REGION_LABELS = (
    "CORSICA",
    "BRETAGNE",
    "ILE_DE_FRANCE",
    "HAUTS_DE_FRANCE",
    "ALSACE_FRANCHE_COMTE",
    "NORMANDIE",
    "AQUITAINE",
    "OCCITANIE",
    "BOURGOGNE",
    "OUTRE-MER",
)

ERROR_GROUP_PREFIX = "90"
EMERGENCY_VISIT_CODE = "ATU"  # outpatient activity: emergency visit without admission
PRIVATE_SECTOR = "private"  # billing table to which the deny-list doesn't apply
STAY_KEY = ("eta_num", "rsa_num")


# --------------------------------------------------------------------------------------------
# Building blocks
# --------------------------------------------------------------------------------------------


def valid_stays(stays: DataFrame, deny_list: Sequence[str] = DEFAULT_DENY_LIST) -> DataFrame:
    """Stay rows that are not in error and not at a denied facility."""
    return exclude_values(exclude_prefix(stays, "grg_ghm", ERROR_GROUP_PREFIX), "eta_num", deny_list)


def is_emergency_admission() -> F.Column:
    """Entry from home (mode 8) through the emergency unit (origin 5); NULL never matches."""
    return F.coalesce((F.col("ent_mod") == 8) & (F.col("ent_prv") == 5), F.lit(False))


def stays_by_facility(stays: DataFrame, deny_list: Sequence[str] = DEFAULT_DENY_LIST) -> DataFrame:
    """Per facility with a valid row: nb_sej distinct valid stays and nb_urg_hosp emergency ones.

    One shuffle on the stay key reduces repeated rows, then counts are partial-aggregated per facility.
    """
    per_stay = (
        valid_stays(stays, deny_list)
        .groupBy(*STAY_KEY)
        .agg(F.max(is_emergency_admission().cast("int")).alias("emergency"))
    )
    return per_stay.groupBy("eta_num").agg(
        F.count(F.lit(1)).alias("nb_sej"),
        F.sum("emergency").cast("bigint").alias("nb_urg_hosp"),
    )


def emergency_visit_rows(acts: DataFrame, deny_list: Sequence[str] = DEFAULT_DENY_LIST) -> DataFrame:
    """Outpatient 'ATU' rows; rows of denied facilities are left out, but for the private sector's."""
    denied = (F.col("sector") != PRIVATE_SECTOR) & F.col("eta_num").isin(list(deny_list))
    return acts.filter((F.col("act_cod") == EMERGENCY_VISIT_CODE) & ~F.coalesce(denied, F.lit(False)))


def valid_procedures(procedures: DataFrame, stays: DataFrame, deny_list: Sequence[str] = DEFAULT_DENY_LIST) -> DataFrame:
    """Procedure rows of non-denied facilities whose stay has at least one valid row."""
    return semi_join(exclude_values(procedures, "eta_num", deny_list), valid_stays(stays, deny_list), STAY_KEY)


def region_of(eta_num: F.Column | str) -> F.Column:
    return bucket_label(eta_num, REGION_LABELS)


# --------------------------------------------------------------------------------------------
# Queries on DataFrames
# --------------------------------------------------------------------------------------------


def stays_per_facility(stays: DataFrame, deny_list: Sequence[str] = DEFAULT_DENY_LIST) -> DataFrame:
    """nb_sej: distinct valid stays per facility."""
    return (
        valid_stays(stays, deny_list)
        .select(*STAY_KEY)
        .distinct()
        .groupBy("eta_num")
        .agg(F.count(F.lit(1)).alias("nb_sej"))
    )


def emergency_stays(stays: DataFrame, deny_list: Sequence[str] = DEFAULT_DENY_LIST) -> DataFrame:
    """nb_urg_hosp: distinct valid stays that began with an emergency admission."""
    return (
        valid_stays(stays, deny_list)
        .filter(is_emergency_admission())
        .select(*STAY_KEY)
        .distinct()
        .groupBy("eta_num")
        .agg(F.count(F.lit(1)).alias("nb_urg_hosp"))
    )


def emergency_visits(acts: DataFrame, stays: DataFrame, deny_list: Sequence[str] = DEFAULT_DENY_LIST) -> DataFrame:
    """Per facility: nb_urg_ext emergency visits (summed over both sectors) beside nb_urg_hosp.

    Both sides are aggregated before they meet, so the final join works on one row per facility.
    """
    visits = emergency_visit_rows(acts, deny_list).groupBy("eta_num").agg(sum_or_zero("act_nbr").alias("nb_urg_ext"))
    hosp = emergency_stays(stays, deny_list)
    return visits.join(hosp, "eta_num", "full").select(
        "eta_num",
        F.coalesce("nb_urg_ext", F.lit(0)).cast("bigint").alias("nb_urg_ext"),
        F.coalesce("nb_urg_hosp", F.lit(0)).cast("bigint").alias("nb_urg_hosp"),
    )


def most_frequent_code(procedures: DataFrame) -> DataFrame:
    """One-row frame with the procedure code of most rows (ties: smallest code)."""
    return (
        procedures.groupBy("cdc_act")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("cdc_act"))
        .limit(1)
        .select("cdc_act")
    )


def procedure_volume(
    procedures: DataFrame,
    stays: DataFrame,
    code: str | None = None,
    deny_list: Sequence[str] = DEFAULT_DENY_LIST,
) -> DataFrame:
    """nb_act: times one procedure code was performed per facility during valid stays.

    Without ``code``, the most frequent code is used (computed lazily; a one-row broadcast).
    """
    if code is not None:
        picked = procedures.filter(F.col("cdc_act") == F.lit(code))
    else:
        picked = procedures.join(F.broadcast(most_frequent_code(procedures)), "cdc_act", "left_semi")
    return (
        valid_procedures(picked, stays, deny_list)
        .groupBy("eta_num")
        .agg(sum_or_zero("nbr_exe_act").alias("nb_act"))
    )


def stays_per_procedure(procedures: DataFrame, stays: DataFrame, deny_list: Sequence[str] = DEFAULT_DENY_LIST) -> DataFrame:
    """nb_sej: distinct valid stays (eta_num, rsa_num) per procedure code."""
    return (
        valid_procedures(procedures, stays, deny_list)
        .select("cdc_act", *STAY_KEY)
        .distinct()
        .groupBy("cdc_act")
        .agg(F.count(F.lit(1)).alias("nb_sej"))
    )


def approx_stays_per_facility(
    stays: DataFrame,
    deny_list: Sequence[str] = DEFAULT_DENY_LIST,
    lg_k: int = 15,
) -> DataFrame:
    """nb_sej_approx: distinct stays per facility by a HyperLogLog sketch of up to 2**lg_k registers.

    The sketch is partial-aggregated per task, so no stay key is shuffled. It keeps the hashes of small
    facilities as they are, which makes those counts as good as exact.
    """
    counted = F.hll_sketch_estimate(F.hll_sketch_agg("rsa_num", lg_k)).cast("bigint")
    return valid_stays(stays, deny_list).groupBy("eta_num").agg(F.coalesce(counted, F.lit(0)).alias("nb_sej_approx"))


def facility_activity_report(
    stays: DataFrame,
    procedures: DataFrame,
    acts: DataFrame,
    facilities: DataFrame,
    deny_list: Sequence[str] = DEFAULT_DENY_LIST,
) -> DataFrame:
    """One row per facility with nb_sej, nb_urg_hosp, nb_urg_ext, nb_act and register details.

    The four counts and the register are stacked in one long table and folded per facility with
    a single aggregation, instead of a chain of full outer joins (one shuffle rather than four).
    """
    stay_counts = stays_by_facility(stays, deny_list)
    visit_counts = emergency_visit_rows(acts, deny_list).groupBy("eta_num").agg(sum_or_zero("act_nbr").alias("nb_urg_ext"))
    act_counts = valid_procedures(procedures, stays, deny_list).groupBy("eta_num").agg(sum_or_zero("nbr_exe_act").alias("nb_act"))
    register = facilities.select("eta_num", "eta_name", "sector")
    stacked = (
        register.unionByName(stay_counts, allowMissingColumns=True)
        .unionByName(visit_counts, allowMissingColumns=True)
        .unionByName(act_counts, allowMissingColumns=True)
    )
    return stacked.groupBy("eta_num").agg(
        F.max("eta_name").alias("eta_name"),
        F.max("sector").alias("sector"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("nb_sej", "nb_urg_hosp", "nb_urg_ext", "nb_act")],
    )


def admission_dates(admissions: DataFrame) -> DataFrame:
    """Distinct admission rows with the packed ``dMMyyyy`` entry date decoded to date, month and day."""
    d = packed_date("ent_dat")
    return admissions.select("eta_num", "rsa_num", "ent_dat").distinct().select(
        "eta_num", "rsa_num", "ent_dat", d.alias("entry_date"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")
    )


def region_month_grid(labels: Sequence[str] = REGION_LABELS) -> F.Column:
    """Array of every (reg_name, month) pair, exploded into the full 10 x 12 grid without a join."""
    return F.explode(
        F.flatten(
            F.transform(
                F.array(*[F.lit(x) for x in labels]),
                lambda r: F.transform(F.sequence(F.lit(1), F.lit(12)), lambda m: F.struct(r.alias("reg_name"), m.alias("month"))),
            )
        )
    )


def procedure_sample_by_region_month(
    procedures: DataFrame,
    stays: DataFrame,
    admissions: DataFrame,
    k: int = 100,
    valid_only: bool = False,
    deny_list: Sequence[str] = DEFAULT_DENY_LIST,
) -> DataFrame:
    """Row-level sample: procedure rows of the ``k`` smallest codes of valid stays, with region and entry date.

    With ``valid_only`` the sample keeps only rows of valid stays; otherwise every row with one of
    the codes is kept, as the original study did. The k codes form a provably small table (k rows)
    and are broadcast.
    """
    valid = valid_procedures(procedures, stays, deny_list)
    codes = valid.select("cdc_act").distinct().orderBy("cdc_act").limit(k)
    base = valid if valid_only else procedures
    sample = base.join(F.broadcast(codes), "cdc_act", "left_semi")
    dates = admission_dates(admissions).select(*STAY_KEY, "entry_date")
    return (
        sample.join(dates, list(STAY_KEY), "inner")
        .withColumn("reg_name", region_of("eta_num"))
        .filter(F.col("reg_name").isNotNull() & F.col("entry_date").isNotNull())
        .select("cdc_act", *STAY_KEY, "nbr_exe_act", "reg_name", "entry_date", F.month("entry_date").alias("month"))
    )


def monthly_stays(stays: DataFrame, admissions: DataFrame, deny_list: Sequence[str] = DEFAULT_DENY_LIST) -> DataFrame:
    """nb_sej: distinct valid stays per facility and entry month (stays without a valid date left out)."""
    dates = admission_dates(admissions).filter(F.col("entry_date").isNotNull()).select(*STAY_KEY, "month")
    return (
        valid_stays(stays, deny_list)
        .select(*STAY_KEY)
        .distinct()
        .join(dates, list(STAY_KEY), "inner")
        .groupBy("eta_num", "month")
        .agg(F.count(F.lit(1)).alias("nb_sej"))
    )


def top_procedures(procedures: DataFrame, stays: DataFrame, k: int = 10, deny_list: Sequence[str] = DEFAULT_DENY_LIST) -> DataFrame:
    """The ``k`` most performed procedure codes of each facility during valid stays, with their
    share of the facility's procedures (ties: smaller code first).

    Codes are summed per (facility, code) first, so the ranking window holds at most one row per
    code of one facility, however many procedure rows a busy facility has.
    """
    per_code = (
        valid_procedures(procedures, stays, deny_list)
        .groupBy("eta_num", "cdc_act")
        .agg(sum_or_zero("nbr_exe_act").alias("nb_act"))
    )
    w = Window.partitionBy("eta_num").orderBy(F.col("nb_act").desc(), F.col("cdc_act"))
    total = F.sum("nb_act").over(Window.partitionBy("eta_num"))
    ranked = per_code.select("*", F.row_number().over(w).alias("rank"), total.alias("_total"))
    return ranked.filter(F.col("rank") <= k).select(
        "eta_num", F.col("rank").cast("int"), "cdc_act", "nb_act", F.try_divide(F.col("nb_act").cast("double"), F.col("_total").cast("double")).alias("share")
    )


def counts_by_region_month(sample: DataFrame, labels: Sequence[str] = REGION_LABELS) -> DataFrame:
    """n_acts per (reg_name, month) with all region-months present (0 when empty)."""
    counts = sample.groupBy("reg_name", "month").agg(F.count(F.lit(1)).alias("n_acts"))
    grid = sample.sparkSession.range(1).select(region_month_grid(labels).alias("g")).select("g.reg_name", "g.month")
    return grid.join(counts, ["reg_name", "month"], "left").select(
        "reg_name", F.col("month").cast("int").alias("month"), F.coalesce("n_acts", F.lit(0)).cast("bigint").alias("n_acts")
    )


# --------------------------------------------------------------------------------------------
# Table checks
# --------------------------------------------------------------------------------------------


def _row_text(df: DataFrame) -> F.Column:
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]))


def _repeat_failures(name: str, df: DataFrame) -> DataFrame:
    """Copies beyond the first of identical rows, as (table, check, row, n).

    Grouping on the whole row collapses copies in the map-side partial aggregation, so even one
    row repeated across a third of the table never gathers its copies in one task.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(F.lit(name).alias("table"), F.lit("repeat").alias("check"), _row_text(df).alias("row"), (F.col("copies") - 1).alias("n"))
    )


CLAIM_CHECKS = {
    "hospital_stays": ("repeat", "error_code", "missing_code", "unknown_facility"),
    "stay_procedures": ("repeat", "orphan", "missing_count"),
    "stay_admissions": ("repeat", "orphan", "missing_date", "bad_date"),
    "outpatient_acts": ("repeat", "missing_count", "negative_count", "unknown_facility"),
    "facilities": ("repeat",),
}


def claim_check_failures(
    stays: DataFrame, procedures: DataFrame, admissions: DataFrame, acts: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Quarantine rows (table, check, row as JSON, n identical failing rows) for every failed check.

    Membership checks (unknown facility, orphan stay) are left joins against the distinct keys of
    the other table with a marker column, so each table is read once for all of its flag checks.
    """
    fac_keys = facilities.select("eta_num").distinct().withColumn("_known_facility", F.lit(True))
    stay_keys = stays.select(*STAY_KEY).distinct().withColumn("_known_stay", F.lit(True))

    # The JSON row must show only the source columns, so flags are computed before dropping markers.
    def flagged(name, df, checks, joins=()):
        base = df
        for keys, marker in joins:
            base = base.join(keys, [c for c in keys.columns if c != marker], "left")
        failed = F.filter(F.array(*[F.when(c, F.lit(k)) for k, c in checks.items()]), lambda x: x.isNotNull())
        return (
            base.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"), failed.alias("failed"))
            .filter(F.size("failed") > 0)
            .select(F.lit(name).alias("table"), F.explode("failed").alias("check"), "row", F.lit(1).cast("bigint").alias("n"))
        )

    bad_packed = F.col("ent_dat").isNotNull() & packed_date("ent_dat").isNull()
    parts = [
        flagged(
            "hospital_stays",
            stays,
            {
                "error_code": F.coalesce(F.col("grg_ghm").startswith(ERROR_GROUP_PREFIX), F.lit(False)),
                "missing_code": F.col("grg_ghm").isNull(),
                "unknown_facility": F.col("_known_facility").isNull(),
            },
            [(fac_keys, "_known_facility")],
        ),
        flagged(
            "stay_procedures",
            procedures,
            {"orphan": F.col("_known_stay").isNull(), "missing_count": F.col("nbr_exe_act").isNull()},
            [(stay_keys, "_known_stay")],
        ),
        flagged(
            "stay_admissions",
            admissions,
            {"orphan": F.col("_known_stay").isNull(), "missing_date": F.col("ent_dat").isNull(), "bad_date": bad_packed},
            [(stay_keys, "_known_stay")],
        ),
        flagged(
            "outpatient_acts",
            acts,
            {
                "missing_count": F.col("act_nbr").isNull(),
                "negative_count": F.coalesce(F.col("act_nbr") < 0, F.lit(False)),
                "unknown_facility": F.col("_known_facility").isNull(),
            },
            [(fac_keys, "_known_facility")],
        ),
    ]
    tables = {
        "hospital_stays": stays,
        "stay_procedures": procedures,
        "stay_admissions": admissions,
        "outpatient_acts": acts,
        "facilities": facilities,
    }
    parts += [_repeat_failures(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_counts(failures: DataFrame) -> DataFrame:
    """rows failing each (table, check), with every known check present (0 when none failed)."""
    spark = failures.sparkSession
    known = spark.createDataFrame([(t, c) for t, cs in CLAIM_CHECKS.items() for c in cs], "table string, check string")
    counts = failures.groupBy("table", "check").agg(F.sum("n").alias("rows"))
    return known.join(counts, ["table", "check"], "left").select(
        "table", "check", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


# --------------------------------------------------------------------------------------------
# Jobs on table folders (spark, root)
# --------------------------------------------------------------------------------------------


def _stays(spark, root):
    return read_table(spark, root, "hospital_stays", ["eta_num", "rsa_num", "grg_ghm", "ent_mod", "ent_prv"])


def _procedures(spark, root):
    return read_table(spark, root, "stay_procedures", ["eta_num", "rsa_num", "cdc_act", "nbr_exe_act"])


def _admissions(spark, root):
    return read_table(spark, root, "stay_admissions", ["eta_num", "rsa_num", "ent_dat"])


def _acts(spark, root):
    return read_table(spark, root, "outpatient_acts", ["eta_num", "act_cod", "act_nbr", "sector"])


def run_stays_per_facility(spark: SparkSession, root: str) -> DataFrame:
    return stays_per_facility(_stays(spark, root))


def run_emergency_stays(spark: SparkSession, root: str) -> DataFrame:
    return emergency_stays(_stays(spark, root))


def run_emergency_visits(spark: SparkSession, root: str) -> DataFrame:
    return emergency_visits(_acts(spark, root), _stays(spark, root))


def run_procedure_volume(spark: SparkSession, root: str) -> DataFrame:
    return procedure_volume(_procedures(spark, root), _stays(spark, root))


def run_stays_per_procedure(spark: SparkSession, root: str) -> DataFrame:
    return stays_per_procedure(_procedures(spark, root), _stays(spark, root))


def run_approx_stays_per_facility(spark: SparkSession, root: str) -> DataFrame:
    return approx_stays_per_facility(_stays(spark, root))


def run_facility_activity_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compute the report and write it (overwriting) to ``out``; returns the written table."""
    out = out or work_path(spark, "facility_activity_report")
    report = facility_activity_report(
        _stays(spark, root), _procedures(spark, root), _acts(spark, root), read_table(spark, root, "facilities")
    )
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_parse_admission_dates(spark: SparkSession, root: str) -> DataFrame:
    return admission_dates(_admissions(spark, root))


def run_procedures_by_region_month(spark: SparkSession, root: str, out: str | None = None, valid_only: bool = False) -> DataFrame:
    """Write the row-level sample to ``out`` and return the 120 region-month counts read from it."""
    out = out or work_path(spark, "procedures_by_region_month")
    sample = procedure_sample_by_region_month(
        _procedures(spark, root), _stays(spark, root), _admissions(spark, root), valid_only=valid_only
    )
    sample.write.mode("overwrite").parquet(out)
    return counts_by_region_month(spark.read.parquet(out))


def run_procedures_by_region_month_valid(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return run_procedures_by_region_month(spark, root, out, valid_only=True)


def run_facility_monthly_stays(spark: SparkSession, root: str) -> DataFrame:
    return monthly_stays(_stays(spark, root), _admissions(spark, root))


def run_procedure_codes_by_facility_top(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return top_procedures(_procedures(spark, root), _stays(spark, root), k)


def run_validate_claims(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Write failing rows to ``quarantine`` (sources untouched) and return counts per check."""
    quarantine = quarantine or work_path(spark, "claims_quarantine")
    failures = claim_check_failures(
        read_table(spark, root, "hospital_stays"),
        read_table(spark, root, "stay_procedures"),
        read_table(spark, root, "stay_admissions"),
        read_table(spark, root, "outpatient_acts"),
        read_table(spark, root, "facilities"),
    )
    failures.write.mode("overwrite").parquet(quarantine)
    return check_counts(spark.read.parquet(quarantine))


# --------------------------------------------------------------------------------------------
# SQL statements of the same results
# --------------------------------------------------------------------------------------------

_DENY_SQL = "(" + ", ".join(f"'{x}'" for x in DEFAULT_DENY_LIST) + ")"
_VALID_SQL = f"(grg_ghm IS NULL OR NOT starts_with(grg_ghm, '90')) AND eta_num NOT IN {_DENY_SQL}"
_REGIONS_SQL = "[" + ", ".join(f"'{x}'" for x in REGION_LABELS) + "]"

STAYS_PER_FACILITY_SQL = f"""
SELECT eta_num, CAST(count(DISTINCT rsa_num) AS BIGINT) AS nb_sej
FROM hospital_stays WHERE {_VALID_SQL}
GROUP BY eta_num
"""

EMERGENCY_STAYS_SQL = f"""
SELECT eta_num, CAST(count(DISTINCT rsa_num) AS BIGINT) AS nb_urg_hosp
FROM hospital_stays WHERE {_VALID_SQL} AND ent_mod = 8 AND ent_prv = 5
GROUP BY eta_num
"""

EMERGENCY_VISITS_SQL = f"""
WITH v AS (
  SELECT eta_num, sum(act_nbr) AS s FROM outpatient_acts
  WHERE act_cod = 'ATU' AND NOT (sector <> 'private' AND eta_num IN {_DENY_SQL})
  GROUP BY eta_num),
h AS ({EMERGENCY_STAYS_SQL})
SELECT coalesce(v.eta_num, h.eta_num) AS eta_num,
       CAST(coalesce(v.s, 0) AS BIGINT) AS nb_urg_ext,
       CAST(coalesce(h.nb_urg_hosp, 0) AS BIGINT) AS nb_urg_hosp
FROM v FULL OUTER JOIN h ON v.eta_num = h.eta_num
"""

_VALID_PROCEDURES_SQL = f"""
SELECT p.* FROM stay_procedures p
WHERE p.eta_num NOT IN {_DENY_SQL}
  AND EXISTS (SELECT 1 FROM hospital_stays s WHERE s.eta_num = p.eta_num AND s.rsa_num = p.rsa_num AND {_VALID_SQL.replace('grg_ghm', 's.grg_ghm').replace('eta_num NOT', 's.eta_num NOT')})
"""

PROCEDURE_VOLUME_SQL = f"""
WITH code AS (
  SELECT cdc_act FROM stay_procedures GROUP BY cdc_act ORDER BY count(*) DESC, cdc_act LIMIT 1),
vp AS ({_VALID_PROCEDURES_SQL})
SELECT eta_num, CAST(coalesce(sum(nbr_exe_act), 0) AS BIGINT) AS nb_act
FROM vp WHERE cdc_act = (SELECT cdc_act FROM code)
GROUP BY eta_num
"""

STAYS_PER_PROCEDURE_SQL = f"""
WITH vp AS ({_VALID_PROCEDURES_SQL})
SELECT cdc_act, CAST(count(DISTINCT (eta_num, rsa_num)) AS BIGINT) AS nb_sej
FROM vp GROUP BY cdc_act
"""

FACILITY_ACTIVITY_REPORT_SQL = f"""
WITH st AS (
  SELECT eta_num, count(DISTINCT rsa_num) AS nb_sej,
         count(DISTINCT CASE WHEN ent_mod = 8 AND ent_prv = 5 THEN rsa_num END) AS nb_urg_hosp
  FROM hospital_stays WHERE {_VALID_SQL} GROUP BY eta_num),
v AS (
  SELECT eta_num, coalesce(sum(act_nbr), 0) AS nb_urg_ext FROM outpatient_acts
  WHERE act_cod = 'ATU' AND NOT (sector <> 'private' AND eta_num IN {_DENY_SQL}) GROUP BY eta_num),
a AS (
  SELECT eta_num, coalesce(sum(nbr_exe_act), 0) AS nb_act FROM ({_VALID_PROCEDURES_SQL}) GROUP BY eta_num),
k AS (
  SELECT eta_num FROM facilities UNION SELECT eta_num FROM st UNION SELECT eta_num FROM v UNION SELECT eta_num FROM a)
SELECT k.eta_num, f.eta_name, f.sector,
       CAST(coalesce(st.nb_sej, 0) AS BIGINT) AS nb_sej,
       CAST(coalesce(st.nb_urg_hosp, 0) AS BIGINT) AS nb_urg_hosp,
       CAST(coalesce(v.nb_urg_ext, 0) AS BIGINT) AS nb_urg_ext,
       CAST(coalesce(a.nb_act, 0) AS BIGINT) AS nb_act
FROM k LEFT JOIN facilities f USING (eta_num) LEFT JOIN st USING (eta_num)
LEFT JOIN v USING (eta_num) LEFT JOIN a USING (eta_num)
"""

PARSE_ADMISSION_DATES_SQL = """
WITH d AS (
  SELECT DISTINCT eta_num, rsa_num, ent_dat,
         CASE WHEN length(CAST(ent_dat AS VARCHAR)) <= 8
              THEN CAST(try_strptime(lpad(CAST(ent_dat AS VARCHAR), 8, '0'), '%d%m%Y') AS DATE) END AS entry_date
  FROM stay_admissions)
SELECT eta_num, rsa_num, ent_dat, entry_date,
       CAST(month(entry_date) AS INTEGER) AS month, CAST(day(entry_date) AS INTEGER) AS day
FROM d
"""


def _region_month_sql(valid_only: bool) -> str:
    sample_from = "vp" if valid_only else "stay_procedures"
    return f"""
WITH vp AS ({_VALID_PROCEDURES_SQL}),
codes AS (SELECT DISTINCT cdc_act FROM vp ORDER BY cdc_act LIMIT 100),
dates AS ({PARSE_ADMISSION_DATES_SQL}),
sample AS (
  SELECT {_REGIONS_SQL}[CAST((try_cast(s.eta_num AS BIGINT) % 10 + 10) % 10 AS INTEGER) + 1] AS reg_name,
         month(d.entry_date) AS month
  FROM {sample_from} s JOIN dates d ON s.eta_num = d.eta_num AND s.rsa_num = d.rsa_num
  WHERE s.cdc_act IN (SELECT cdc_act FROM codes) AND d.entry_date IS NOT NULL
    AND try_cast(s.eta_num AS BIGINT) IS NOT NULL),
grid AS (
  SELECT r.reg_name, m.month FROM (SELECT unnest({_REGIONS_SQL}) AS reg_name) r,
       (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS month) m)
SELECT g.reg_name, CAST(g.month AS INTEGER) AS month, CAST(count(s.reg_name) AS BIGINT) AS n_acts
FROM grid g LEFT JOIN sample s ON g.reg_name = s.reg_name AND g.month = s.month
GROUP BY g.reg_name, g.month
"""


PROCEDURES_BY_REGION_MONTH_SQL = _region_month_sql(valid_only=False)
PROCEDURES_BY_REGION_MONTH_VALID_SQL = _region_month_sql(valid_only=True)

VALIDATE_CLAIMS_SQL = """
WITH fac AS (SELECT DISTINCT eta_num FROM facilities),
stay AS (SELECT DISTINCT eta_num, rsa_num FROM hospital_stays),
checks AS (
  SELECT 'hospital_stays' AS "table", 'repeat' AS "check", (SELECT count(*) FROM hospital_stays) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hospital_stays)) AS rows
  UNION ALL SELECT 'hospital_stays', 'error_code', count(*) FILTER (WHERE starts_with(grg_ghm, '90')) FROM hospital_stays
  UNION ALL SELECT 'hospital_stays', 'missing_code', count(*) FILTER (WHERE grg_ghm IS NULL) FROM hospital_stays
  UNION ALL SELECT 'hospital_stays', 'unknown_facility', count(*) FILTER (WHERE eta_num NOT IN (SELECT eta_num FROM fac)) FROM hospital_stays
  UNION ALL SELECT 'stay_procedures', 'repeat', (SELECT count(*) FROM stay_procedures) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stay_procedures))
  UNION ALL SELECT 'stay_procedures', 'orphan', count(*) FROM stay_procedures p WHERE NOT EXISTS (SELECT 1 FROM stay s WHERE s.eta_num = p.eta_num AND s.rsa_num = p.rsa_num)
  UNION ALL SELECT 'stay_procedures', 'missing_count', count(*) FILTER (WHERE nbr_exe_act IS NULL) FROM stay_procedures
  UNION ALL SELECT 'stay_admissions', 'repeat', (SELECT count(*) FROM stay_admissions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stay_admissions))
  UNION ALL SELECT 'stay_admissions', 'orphan', count(*) FROM stay_admissions p WHERE NOT EXISTS (SELECT 1 FROM stay s WHERE s.eta_num = p.eta_num AND s.rsa_num = p.rsa_num)
  UNION ALL SELECT 'stay_admissions', 'missing_date', count(*) FILTER (WHERE ent_dat IS NULL) FROM stay_admissions
  UNION ALL SELECT 'stay_admissions', 'bad_date', count(*) FILTER (WHERE ent_dat IS NOT NULL AND (length(CAST(ent_dat AS VARCHAR)) > 8 OR try_strptime(lpad(CAST(ent_dat AS VARCHAR), 8, '0'), '%d%m%Y') IS NULL)) FROM stay_admissions
  UNION ALL SELECT 'outpatient_acts', 'repeat', (SELECT count(*) FROM outpatient_acts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM outpatient_acts))
  UNION ALL SELECT 'outpatient_acts', 'missing_count', count(*) FILTER (WHERE act_nbr IS NULL) FROM outpatient_acts
  UNION ALL SELECT 'outpatient_acts', 'negative_count', count(*) FILTER (WHERE act_nbr < 0) FROM outpatient_acts
  UNION ALL SELECT 'outpatient_acts', 'unknown_facility', count(*) FILTER (WHERE eta_num NOT IN (SELECT eta_num FROM fac)) FROM outpatient_acts
  UNION ALL SELECT 'facilities', 'repeat', (SELECT count(*) FROM facilities) - (SELECT count(*) FROM (SELECT DISTINCT * FROM facilities)))
SELECT "table", "check", CAST(rows AS BIGINT) AS rows FROM checks
"""

FACILITY_MONTHLY_STAYS_SQL = f"""
WITH v AS (SELECT DISTINCT eta_num, rsa_num FROM hospital_stays WHERE {_VALID_SQL}),
d AS ({PARSE_ADMISSION_DATES_SQL})
SELECT v.eta_num, d.month, count(*) AS nb_sej
FROM v JOIN d ON v.eta_num = d.eta_num AND v.rsa_num = d.rsa_num
WHERE d.entry_date IS NOT NULL
GROUP BY v.eta_num, d.month
"""

PROCEDURE_CODES_BY_FACILITY_TOP_SQL = f"""
WITH vp AS ({_VALID_PROCEDURES_SQL}),
c AS (SELECT eta_num, cdc_act, CAST(coalesce(sum(nbr_exe_act), 0) AS BIGINT) AS nb_act FROM vp GROUP BY eta_num, cdc_act),
r AS (SELECT *, row_number() OVER (PARTITION BY eta_num ORDER BY nb_act DESC, cdc_act) AS rank,
             sum(nb_act) OVER (PARTITION BY eta_num) AS total FROM c)
SELECT eta_num, CAST(rank AS INTEGER) AS rank, cdc_act, nb_act,
       CASE WHEN total = 0 THEN NULL ELSE CAST(nb_act AS DOUBLE) / total END AS share
FROM r WHERE rank <= 10
"""
