"""Ranking, targeting and evaluation jobs on a transparent stand-in risk score.

The stand-in score of a labelled member is 8 / (8 + c), c being its claims rows
(every row counts). It needs no trained model, so these jobs check the ranking,
metric and cost machinery on their own; the model jobs reuse the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.functions.columns import seeded_hash_hex, seeded_uniform
from attrition.operators import metrics, targeting
from attrition.operators.ranking import fraction_count, global_rank, rank_and_running_sums, top_fraction
from attrition.operators.split import sample_cut, side
from attrition.plans.activity import member_universe_of
from attrition.session import cut_lineage, work_dir
from attrition.sources.tables import MEMBER_TABLES, MemberTables, read_member_tables, read_named
from attrition.sources.writers import write_ranked_csv, write_table

OUTREACH_PERCENT = 29
SPLIT_PERCENT = 90
SEED = 42

STANDIN_SQL = """
SELECT l.member_id, l.churn, l.outreach, l.signup_date,
       CAST(8 AS DOUBLE) / (8 + COUNT(c.member_id)) AS score
FROM churn_labels l LEFT JOIN claims c ON l.member_id = c.member_id
GROUP BY l.member_id, l.churn, l.outreach, l.signup_date
"""

RANKED_SQL = f"""
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY score DESC, member_id) AS BIGINT) AS rank
FROM ({STANDIN_SQL})
"""


def standin_scores_of(labels: DataFrame, claims: DataFrame) -> DataFrame:
    per_member = claims.groupBy("member_id").agg(F.count(F.lit(1)).alias("_c"))
    return labels.join(per_member, "member_id", "left").select(
        "member_id", "churn", "outreach", "signup_date",
        (F.lit(8.0) / (F.lit(8) + F.coalesce(F.col("_c"), F.lit(0)))).alias("score"))


def ranked_of(scored: DataFrame, score: str = "score") -> DataFrame:
    """Unique rank by descending score, ties by ascending member id."""
    return global_rank(scored, [F.col(score).desc(), F.col("member_id").asc()], "rank")


def _scored(spark: SparkSession, base: str) -> DataFrame:
    return standin_scores_of(read_named(spark, base, "churn_labels"),
                             read_named(spark, base, "claims"))


def _ranked(spark: SparkSession, base: str) -> DataFrame:
    return ranked_of(_scored(spark, base))


def risk_rank(spark: SparkSession, base: str) -> DataFrame:
    """Labelled members ordered by the stand-in score with a unique rank 1..N."""
    return _ranked(spark, base).select("member_id", "score", "churn", "rank")


RISK_RANK_SQL = f"SELECT member_id, score, churn, rank FROM ({RANKED_SQL})"


def top_fraction_job(spark: SparkSession, base: str) -> DataFrame:
    """The highest-ranked 29 percent of labelled members."""
    return top_fraction(_ranked(spark, base), OUTREACH_PERCENT).select("member_id", "rank")


TOP_FRACTION_SQL = f"""
SELECT member_id, rank FROM ({RANKED_SQL})
WHERE rank <= (SELECT (COUNT(*) * {OUTREACH_PERCENT}) // 100 FROM churn_labels)
"""


def missed_positives(spark: SparkSession, base: str) -> DataFrame:
    """Per cut-off rank: churners already reached and churners still missed."""
    scored = _scored(spark, base)
    positives = scored.agg(F.count_if(F.col("churn") == 1)).scalar()
    ranked = rank_and_running_sums(
        scored, [F.col("score").desc(), F.col("member_id").asc()], "rank",
        running={"captured": (F.col("churn") == 1).cast("long")})
    return ranked.select("member_id", "rank", "churn", F.col("captured").cast("long"),
                         (positives - F.col("captured")).cast("long").alias("missed"))


MISSED_POSITIVES_SQL = f"""
WITH r AS ({RANKED_SQL})
SELECT member_id, rank, churn,
       CAST(SUM(CASE WHEN churn = 1 THEN 1 ELSE 0 END) OVER (ORDER BY rank) AS BIGINT) AS captured,
       CAST((SELECT COUNT(*) FROM churn_labels WHERE churn = 1)
            - SUM(CASE WHEN churn = 1 THEN 1 ELSE 0 END) OVER (ORDER BY rank) AS BIGINT) AS missed
FROM r
"""


def threshold_scores(spark: SparkSession, base: str) -> DataFrame:
    """Stand-in predictions: churn predicted when the score is strictly above 0.5."""
    return _scored(spark, base).select("member_id", "score", "churn",
                                       metrics.threshold("score", 0.5).alias("predicted"))


THRESHOLD_SCORES_SQL = f"""
SELECT member_id, score, churn, CAST(CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted
FROM ({STANDIN_SQL})
"""


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC AUC of the stand-in score against churn, ties counted half."""
    return metrics.roc_auc(_scored(spark, base))


def _auc_sql(name: str) -> str:
    return f"""
WITH s AS ({STANDIN_SQL}),
g AS (SELECT score, SUM(CASE WHEN churn = 1 THEN 1 ELSE 0 END) AS pos,
             SUM(CASE WHEN churn = 0 THEN 1 ELSE 0 END) AS neg FROM s GROUP BY score),
a AS (SELECT pos, neg, COALESCE(SUM(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING
                                               AND 1 PRECEDING), 0) AS below FROM g)
SELECT CAST((SELECT COUNT(*) FROM s) AS BIGINT) AS members,
       CAST(SUM(pos) AS BIGINT) AS positives, CAST(SUM(neg) AS BIGINT) AS negatives,
       CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
            THEN SUM(pos * (below + neg / 2.0)) / (SUM(pos) * 1.0 * SUM(neg)) END AS {name}
FROM a
"""


ROC_AUC_SQL = _auc_sql("auc")


def approx_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """ROC AUC of the stand-in score from binned scores (bounded work after binning)."""
    return metrics.binned_roc_auc(_scored(spark, base))


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class report of the stand-in predictions at threshold 0.5."""
    scored = _scored(spark, base).withColumn("predicted", metrics.threshold("score", 0.5))
    return metrics.classification_report(scored)


CLASSIFICATION_REPORT_SQL = f"""
WITH p AS (SELECT churn, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS pred FROM ({STANDIN_SQL})),
c AS (SELECT COUNT(*) FILTER (WHERE churn = 1 AND pred = 1) * 1.0 AS tp,
             COUNT(*) FILTER (WHERE churn = 0 AND pred = 1) * 1.0 AS fp,
             COUNT(*) FILTER (WHERE churn = 1 AND pred = 0) * 1.0 AS fn,
             COUNT(*) FILTER (WHERE churn = 0 AND pred = 0) * 1.0 AS tn FROM p),
m AS (SELECT *, tp + fp + fn + tn AS n,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
        CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
        CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0 FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
                CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0 FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(tn + fp AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(tp + fn AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN n > 0 THEN (p0 * (tn + fp) + p1 * (tp + fn)) / n ELSE 0 END,
  CASE WHEN n > 0 THEN (r0 * (tn + fp) + r1 * (tp + fn)) / n ELSE 0 END,
  CASE WHEN n > 0 THEN (f0 * (tn + fp) + f1 * (tp + fn)) / n ELSE 0 END, CAST(n AS BIGINT) FROM f
"""


def percent_grid(spark: SparkSession, base: str) -> DataFrame:
    """The 50 contact shares 1, 3, ..., 99 percent and the member count of each."""
    labels = read_named(spark, base, "churn_labels")
    return targeting.percent_grid(spark, labels.agg(F.count(F.lit(1))).scalar())


PERCENT_GRID_SQL = """
SELECT CAST(p.percent AS INTEGER) AS percent,
       CAST(((SELECT COUNT(*) FROM churn_labels) * p.percent) // 100 AS BIGINT) AS n
FROM range(1, 100, 2) p(percent)
"""


def cost_curve(spark: SparkSession, base: str) -> DataFrame:
    """Normalised contact cost of the stand-in ranking at 50 shares and five ratios."""
    return targeting.cost_curve(_ranked(spark, base))


_RATIOS_SQL = "(VALUES (0.1::DECIMAL(10,4)), (0.2), (0.25), (0.3), (0.4)) r(ratio)"

COST_CURVE_SQL = f"""
WITH r AS ({RANKED_SQL}),
t AS (SELECT COUNT(*) AS n_all, SUM(CASE WHEN churn = 1 THEN 1 ELSE 0 END) AS p_all FROM r),
g AS (SELECT p.percent, (t.n_all * p.percent) // 100 AS n, t.p_all FROM range(1, 100, 2) p(percent), t),
c AS (SELECT g.percent, g.n, g.p_all - COALESCE(SUM(CASE WHEN r.churn = 1 THEN 1 ELSE 0 END), 0) AS fn
      FROM g LEFT JOIN r ON r.rank <= g.n GROUP BY g.percent, g.n, g.p_all)
SELECT CAST(rt.ratio AS DOUBLE) AS ratio, CAST(c.percent AS INTEGER) AS percent,
       CAST(c.n AS BIGINT) AS n, CAST(c.fn AS BIGINT) AS fn,
       CAST(c.n * rt.ratio + c.fn AS DOUBLE) AS cost
FROM c, {_RATIOS_SQL.replace('r(ratio)', 'rt(ratio)')}
"""


def optimal_outreach(spark: SparkSession, base: str) -> DataFrame:
    """Per cost ratio, the cheapest contact share of the stand-in ranking."""
    return targeting.optimal_share(targeting.cost_curve(_ranked(spark, base)))


OPTIMAL_OUTREACH_SQL = f"""
SELECT ratio, CAST(arg_min(percent, (cost, percent)) AS INTEGER) AS percent,
       CAST(arg_min(n, (cost, percent)) AS BIGINT) AS n, MIN(cost) AS cost
FROM ({COST_CURVE_SQL}) GROUP BY ratio
"""


def perfect_ranking_cost(spark: SparkSession, base: str) -> DataFrame:
    """Lower bound on cost: the curve of a ranking that puts every churner first."""
    return targeting.mark_best(targeting.perfect_cost_curve(read_named(spark, base, "churn_labels")))


PERFECT_RANKING_COST_SQL = f"""
WITH t AS (SELECT COUNT(*) AS n_all, SUM(CASE WHEN churn = 1 THEN 1 ELSE 0 END) AS p_all FROM churn_labels),
g AS (SELECT p.percent, (t.n_all * p.percent) // 100 AS n, t.p_all FROM range(1, 100, 2) p(percent), t),
c AS (SELECT CAST(rt.ratio AS DOUBLE) AS ratio, CAST(percent AS INTEGER) AS percent, CAST(n AS BIGINT) AS n,
             CAST(greatest(p_all - n, 0) AS BIGINT) AS fn,
             CAST(n * rt.ratio + greatest(p_all - n, 0) AS DOUBLE) AS cost
      FROM g, {_RATIOS_SQL.replace('r(ratio)', 'rt(ratio)')})
SELECT *, ROW_NUMBER() OVER (PARTITION BY ratio ORDER BY cost, percent) = 1 AS best FROM c
"""


def precision_and_lift_at_k(spark: SparkSession, base: str) -> DataFrame:
    """Churn rate in the top 29 percent, the population base rate, and the lift."""
    return targeting.precision_and_lift(_ranked(spark, base), OUTREACH_PERCENT)


PRECISION_AND_LIFT_AT_K_SQL = f"""
WITH r AS ({RANKED_SQL}),
t AS (SELECT COUNT(*) AS n_all, SUM(CASE WHEN churn = 1 THEN 1 ELSE 0 END) AS p_all,
             (COUNT(*) * {OUTREACH_PERCENT}) // 100 AS k FROM r),
a AS (SELECT t.n_all, t.p_all, t.k,
             (SELECT COUNT(*) FROM r WHERE r.churn = 1 AND r.rank <= t.k) AS c FROM t)
SELECT CAST(n_all AS BIGINT) AS members, CAST(k AS BIGINT) AS k, CAST(c AS BIGINT) AS churners_at_k,
       CASE WHEN k > 0 THEN c * 1.0 / k END AS precision_at_k,
       CASE WHEN n_all > 0 THEN p_all * 1.0 / n_all END AS base_rate,
       CASE WHEN k > 0 AND p_all > 0 THEN (c * 1.0 / k) / (p_all * 1.0 / n_all) END AS lift
FROM a
"""


def random_baseline(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """AUC and per-class recall at 0.5 for a seeded uniform random score."""
    labels = read_named(spark, base, "churn_labels")
    scored = labels.select("member_id", "churn",
                           seeded_uniform(F.col("member_id"), seed).alias("score"))
    auc = metrics.roc_auc(scored).select(
        F.lit("auc").alias("label"), F.col("auc").alias("value"),
        F.col("members").alias("support"))
    rep = metrics.classification_report(scored.withColumn("predicted",
                                                          metrics.threshold("score", 0.5)))
    classes = rep.where(F.col("label").isin("0", "1")).select(
        "label", F.when(F.col("support") > 0, F.col("recall")).alias("value"), "support")
    both = auc.select("label", "value", "support").unionByName(classes)
    missing_class = (F.col("label") == "auc") & F.col("value").isNull()
    return both.select("label", F.when(~missing_class, F.col("value")).alias("value"),
                       F.col("support").cast("long"))


def publish_ranked_list_to(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    ranked = _ranked(spark, base)
    kept = top_fraction(ranked, OUTREACH_PERCENT).select(
        "member_id", F.col("score").alias("prioritization_score"), "churn", "outreach",
        "signup_date", "rank")
    write_ranked_csv(kept, out_dir)
    return kept


def publish_ranked_list(spark: SparkSession, base: str) -> DataFrame:
    """Write the top 29 percent of the stand-in ranking as one headed CSV."""
    return publish_ranked_list_to(spark, base, work_dir(spark, "publish_ranked_list"))


PUBLISH_RANKED_LIST_SQL = f"""
SELECT member_id, score AS prioritization_score, churn, outreach, signup_date, rank
FROM ({RANKED_SQL})
WHERE rank <= (SELECT (COUNT(*) * {OUTREACH_PERCENT}) // 100 FROM churn_labels)
"""


def shuffle_rows(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Labelled members in a seeded random order given by ``position``."""
    labels = read_named(spark, base, "churn_labels")
    keyed = labels.withColumn("_h", seeded_hash_hex("member_id", seed))
    return global_rank(keyed, [F.col("_h").asc(), F.col("member_id").asc()], "position").select(
        "member_id", "signup_date", "churn", "outreach", "position")


SHUFFLE_ROWS_SQL = f"""
SELECT member_id, signup_date, churn, outreach,
       CAST(ROW_NUMBER() OVER (ORDER BY md5('{SEED}:' || CAST(member_id AS VARCHAR)), member_id) AS BIGINT)
         AS position
FROM churn_labels
"""


def member_split_of(tables: MemberTables, percent: int = SPLIT_PERCENT,
                    seed: int = SEED) -> tuple[DataFrame, tuple]:
    """(member_id, split) for every member of the universe or the labels, and the cut."""
    universe = cut_lineage(member_universe_of(tables))
    cut = sample_cut(universe, percent, seed)
    ids = universe.withColumn("_u", F.lit(True)).join(
        tables.churn_labels.select("member_id").distinct(), "member_id", "full")
    flag = F.coalesce(F.col("_u"), F.lit(False))
    return ids.select("member_id", side(cut, seed, universe_flag=flag).alias("split")), cut


def split_tables_of(tables: MemberTables, cut, seed: int = SEED) -> dict[str, DataFrame]:
    """Each table with a ``split`` column; event rows by predicate, labels via the universe."""
    out = {}
    universe = member_universe_of(tables).withColumn("_u", F.lit(True))
    for name, df in tables.items():
        if name == "churn_labels":
            flagged = df.join(universe, "member_id", "left")
            out[name] = flagged.select(*df.columns, side(
                cut, seed, universe_flag=F.coalesce(F.col("_u"), F.lit(False))).alias("split"))
        else:
            out[name] = df.withColumn("split", side(cut, seed))
    return out


def write_split(parts: dict[str, DataFrame], out_dir: str) -> None:
    for name, df in parts.items():
        df.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/{name}")


def sample_members_to(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    tables = read_member_tables(spark, base)
    split, cut = member_split_of(tables)
    write_split(split_tables_of(tables, cut), out_dir)
    write_table(split, f"{out_dir}/members")
    return spark.read.parquet(f"{out_dir}/members")


def sample_members(spark: SparkSession, base: str) -> DataFrame:
    """Exactly 90 percent of the activity universe to training (seed 42), rest to validation."""
    return sample_members_to(spark, base, work_dir(spark, "sample_members"))


def split_member_tables_to(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    tables = read_member_tables(spark, base)
    _, cut = member_split_of(tables)
    write_split(split_tables_of(tables, cut), out_dir)
    parts = []
    for name in MEMBER_TABLES:
        written = spark.read.parquet(f"{out_dir}/{name}")
        parts.append(written.agg(*[
            F.count_if(F.col("split") == s).cast("long").alias(s) for s in ("train", "validation")])
            .select(F.lit(name).alias("table_name"), F.inline(F.array(
                F.struct(F.lit("train").alias("split"), F.col("train").alias("rows")),
                F.struct(F.lit("validation").alias("split"), F.col("validation").alias("rows"))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_member_tables(spark: SparkSession, base: str) -> DataFrame:
    """Rows of each training table on each side of the member split, written per side."""
    return split_member_tables_to(spark, base, work_dir(spark, "split_member_tables"))


__all__ = ["fraction_count"]
