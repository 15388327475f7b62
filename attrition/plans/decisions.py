"""Decisions taken on validation members and tried on test members.

A threshold or a contact share that is chosen and judged on the same members looks better than it is.
These jobs choose on the held-out side of the training members; the test tables only show the outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import metrics, targeting
from attrition.operators.model import RankerSettings, score, train_ranker
from attrition.operators.ranking import global_rank
from attrition.plans.churn import (FittedRanker, fit_larger_side, larger_side_features, outreach_shares,
                                   validation_fit)
from attrition.plans.features import as_vectors, fit_features, sparse_rows_of
from attrition.session import cut_lineage, work_dir
from attrition.sources.tables import MemberTables, read_member_tables, read_text_vectors
from attrition.sources.writers import write_text_lines


def choose_score_threshold_to(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    vectors = read_text_vectors(spark, base)
    fitted, scored = validation_fit(read_member_tables(spark, base), vectors)
    curve = cut_lineage(metrics.threshold_curve(scored.where("split = 'validation'")))
    chosen = curve.where("best").select("threshold").scalar()
    test = fitted.score(read_member_tables(spark, base, "test_"), vectors)
    report = metrics.classification_report(test.withColumn("predicted", (F.col("score") > chosen).cast("int")))
    write_text_lines(metrics.report_text(report), f"{out_dir}/classification_report_test")
    return curve


def choose_score_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall and F1 on validation members at every threshold, the best one marked.

    The model that gave these scores also scores the test members, and their per-class report at the
    best threshold is written to the job's output folder.
    """
    return choose_score_threshold_to(spark, base, work_dir(spark, "choose_score_threshold"))


def outreach_backtest(spark: SparkSession, base: str) -> DataFrame:
    """For each cost ratio: the share chosen on validation members, and what it reaches and costs on test members."""
    return outreach_backtest_of(read_member_tables(spark, base), read_member_tables(spark, base, "test_"),
                                read_text_vectors(spark, base))


def outreach_backtest_of(train: MemberTables, test: MemberTables, vectors: DataFrame,
                         settings: RankerSettings = RankerSettings()) -> DataFrame:
    """The shares come from a model of the larger side, the test scores from one of all training members.

    Both models need features of all training members, which are built together.
    """
    split, larger = larger_side_features(train, vectors)
    whole = fit_features(train, vectors)
    for_shares, for_test = sparse_rows_of([larger, whole], train, vectors)
    shares = cut_lineage(outreach_shares(fit_larger_side(larger, for_shares, split, settings)[1]).where("best"))
    model = train_ranker(as_vectors(for_test.where("churn IS NOT NULL")), None, "churn", settings)
    scored = cut_lineage(FittedRanker(whole, model).score(test, vectors))
    ranked = global_rank(scored, [F.col("score").desc(), F.col("member_id").asc()], "rank")
    return targeting.contact_outcome(ranked, shares)


def outreach_uplift_of(train: MemberTables, test: MemberTables, vectors: DataFrame,
                       settings: RankerSettings = RankerSettings()) -> DataFrame:
    features = fit_features(train, vectors)
    labelled = features.vectors(train, vectors).where("churn IS NOT NULL")
    rows = features.vectors(test, vectors).select("member_id", "features")
    for arm, name in ((1, "risk_contacted"), (0, "risk_uncontacted")):
        members = labelled.where(F.col("outreach") == arm)
        model = train_ranker(labelled if members.isEmpty() else members, None, "churn", settings, balanced=False)
        rows = score(model, rows, rows.columns).withColumnRenamed("score", name)
    risks = rows.drop("features").withColumn("uplift", F.col("risk_uncontacted") - F.col("risk_contacted"))
    return global_rank(risks, [F.col("uplift").desc(), F.col("member_id").asc()], "rank")


def outreach_uplift(spark: SparkSession, base: str) -> DataFrame:
    """Test members by how much outreach is expected to lower their churn risk.

    One model learns from contacted members and one from uncontacted ones, and each member gets both
    risks. Where one of the arms has no members, both risks come from all members.
    """
    return outreach_uplift_of(read_member_tables(spark, base), read_member_tables(spark, base, "test_"),
                              read_text_vectors(spark, base))
