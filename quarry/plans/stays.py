"""One table of hospital stays with all that reports need, and procedures that occur in the same stay.

The stay table is bucketed and sorted by stay, so that later joins and groupings by stay move no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import packed_date
from quarry.plans.claims import (
    DEFAULT_DENY_LIST,
    REGION_LABELS,
    STAY_KEY,
    is_emergency_admission,
    region_of,
    valid_procedures,
    valid_stays,
)
from quarry.session import materialize, work_path
from quarry.sources import read_table

BLOCK = 64  # codes of a stay that are paired at a time


def stay_records(
    stays: DataFrame, procedures: DataFrame, admissions: DataFrame, facilities: DataFrame, deny_list: Sequence[str] = DEFAULT_DENY_LIST
) -> DataFrame:
    """One row per valid stay with its group code, kind of entry, region, facility, entry date and procedures.

    All sources are reduced to one row per stay by the same key before they meet. Stays without
    procedures have an empty list and 0 acts, and dates that don't exist are NULL.
    """
    emergency = F.max(is_emergency_admission()).alias("emergency")
    valid = valid_stays(stays, deny_list).groupBy(*STAY_KEY).agg(F.max("grg_ghm").alias("grg_ghm"), emergency)
    dated = admissions.groupBy(*STAY_KEY).agg(F.max(packed_date("ent_dat")).alias("entry_date"))
    done = procedures.groupBy(*STAY_KEY).agg(
        F.sort_array(F.collect_set("cdc_act")).alias("procedures"), F.sum("nbr_exe_act").cast("bigint").alias("nb_act")
    )
    rows = valid.join(dated, list(STAY_KEY), "left").join(done, list(STAY_KEY), "left")
    rows = rows.join(facilities.select("eta_num", "eta_name", "sector"), "eta_num", "left")
    return rows.select(
        *STAY_KEY,
        "grg_ghm",
        "emergency",
        F.when(F.col("eta_num").rlike(r"^[0-9]+\z"), region_of("eta_num")).alias("reg_name"),
        "eta_name",
        "sector",
        "entry_date",
        F.coalesce("procedures", F.array().cast("array<string>")).alias("procedures"),
        F.coalesce("nb_act", F.lit(0)).alias("nb_act"),
    )


def write_by_stay(rows: DataFrame, table: str, path: str, buckets: int = 16) -> DataFrame:
    """Write rows with a stay key as the catalog table ``table`` at ``path``, overwriting, and read it back.

    Tables with as many ``buckets`` join by stay without a shuffle. Take enough for buckets of some 100 MB.
    """
    writer = rows.repartition(buckets, *STAY_KEY).write.mode("overwrite").bucketBy(buckets, *STAY_KEY).sortBy(*STAY_KEY)
    writer.option("path", path).saveAsTable(table)
    return rows.sparkSession.table(table)


def procedures_done_together(procedures: DataFrame, stays: DataFrame, deny_list: Sequence[str] = DEFAULT_DENY_LIST) -> DataFrame:
    """Pairs of procedure codes that valid stays have both of, and their lift.

    ``lift`` is how many times more stays have both than if the codes were independent. The codes of a
    stay are paired in blocks that tasks share, so one stay with very many codes holds up none.
    """
    sets = valid_procedures(procedures, stays, deny_list).groupBy(*STAY_KEY).agg(F.sort_array(F.collect_set("cdc_act")).alias("codes"))
    sets = materialize(sets)
    total = sets.agg(F.count(F.lit(1)).alias("total"))
    counts = sets.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n"))

    last = F.floor((F.size("codes") - 1) / F.lit(BLOCK)).cast("int")
    firsts = sets.where(F.size("codes") > 1).select(*STAY_KEY, "codes", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("i"))
    blocks = firsts.select(*STAY_KEY, "codes", "i", F.explode(F.sequence("i", "last")).alias("j"))
    one, other = (F.slice("codes", F.col(k) * BLOCK + 1, F.lit(BLOCK)).alias(name) for k, name in (("i", "one"), ("j", "other")))
    blocks = blocks.select(*STAY_KEY, "i", "j", one, other).repartition(*STAY_KEY, "i", "j")
    pairs = blocks.select(F.explode("one").alias("code_a"), "other").select("code_a", F.explode("other").alias("code_b"))
    pairs = pairs.where("code_a < code_b").groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("stays"))

    for side in "ab":
        pairs = pairs.join(counts.select(F.col("code").alias(f"code_{side}"), F.col("n").alias(f"stays_{side}")), f"code_{side}")
    lift = F.col("stays") * F.col("total") / (F.col("stays_a").cast("double") * F.col("stays_b"))
    return pairs.join(F.broadcast(total)).select("code_a", "code_b", "stays", "stays_a", "stays_b", lift.alias("lift"))


def run_stay_records(spark: SparkSession, root: str, path: str | None = None, table: str = "stay_records") -> DataFrame:
    """The stay table of the claims below ``root``, written as the catalog table ``table``."""
    sources = [read_table(spark, root, name) for name in ("hospital_stays", "stay_procedures", "stay_admissions", "facilities")]
    return write_by_stay(stay_records(*sources), table, path or work_path(spark, table))


def run_procedures_done_together(spark: SparkSession, root: str) -> DataFrame:
    procedures = read_table(spark, root, "stay_procedures", [*STAY_KEY, "cdc_act"])
    return procedures_done_together(procedures, read_table(spark, root, "hospital_stays", [*STAY_KEY, "grg_ghm"]))


_DENIED = ", ".join(f"'{number}'" for number in DEFAULT_DENY_LIST)
_LABELS = ", ".join(f"'{label}'" for label in REGION_LABELS)
_VALID_STAYS_SQL = f"""
SELECT eta_num, rsa_num, max(grg_ghm) AS grg_ghm, bool_or(coalesce(ent_mod = 8 AND ent_prv = 5, false)) AS emergency
FROM hospital_stays WHERE eta_num NOT IN ({_DENIED}) AND (grg_ghm IS NULL OR NOT starts_with(grg_ghm, '90')) GROUP BY ALL
"""

STAY_RECORDS_SQL = f"""
WITH v AS ({_VALID_STAYS_SQL}),
d AS (SELECT eta_num, rsa_num, max(CASE WHEN length(CAST(ent_dat AS VARCHAR)) <= 8
                                   THEN CAST(try_strptime(lpad(CAST(ent_dat AS VARCHAR), 8, '0'), '%d%m%Y') AS DATE) END) AS entry_date
      FROM stay_admissions GROUP BY ALL),
p AS (SELECT eta_num, rsa_num, list_sort(list(DISTINCT cdc_act)) AS procedures, CAST(sum(nbr_exe_act) AS BIGINT) AS nb_act
      FROM stay_procedures GROUP BY ALL)
SELECT v.eta_num, v.rsa_num, grg_ghm, emergency,
       CASE WHEN regexp_full_match(v.eta_num, '[0-9]+') THEN [{_LABELS}][CAST(CAST(v.eta_num AS BIGINT) % 10 AS INTEGER) + 1] END AS reg_name,
       eta_name, sector, entry_date, coalesce(procedures, []) AS procedures, coalesce(nb_act, 0) AS nb_act
FROM v LEFT JOIN d USING (eta_num, rsa_num) LEFT JOIN p USING (eta_num, rsa_num) LEFT JOIN facilities f ON f.eta_num = v.eta_num
"""

PROCEDURES_DONE_TOGETHER_SQL = f"""
WITH s AS (SELECT DISTINCT eta_num, rsa_num, cdc_act FROM stay_procedures SEMI JOIN ({_VALID_STAYS_SQL}) USING (eta_num, rsa_num)),
n AS (SELECT count(DISTINCT (eta_num, rsa_num)) AS total FROM s),
c AS (SELECT cdc_act, count(*) AS k FROM s GROUP BY cdc_act),
p AS (SELECT a.cdc_act AS code_a, b.cdc_act AS code_b, count(*) AS stays
      FROM s a JOIN s b ON a.eta_num = b.eta_num AND a.rsa_num = b.rsa_num AND a.cdc_act < b.cdc_act GROUP BY ALL)
SELECT code_a, code_b, stays, x.k AS stays_a, y.k AS stays_b, stays * total / (CAST(x.k AS DOUBLE) * y.k) AS lift
FROM p JOIN c x ON x.cdc_act = code_a JOIN c y ON y.cdc_act = code_b, n
"""
