"""Thresholds, contact shares, uplift and stored models, against plain recounts."""
import pytest
from attrition.operators.targeting import contact_outcome
from attrition.plans import features
from attrition.plans.churn import train_ranker_to
from attrition.plans.decisions import choose_score_threshold_to
from attrition.plans.engagement import content_exposure_report_of, url_section
from attrition.plans.new_members import score_records_to
from attrition.plans.standin import member_split_of
from attrition.sources.tables import MemberTables, read_member_tables, read_text_vectors


def _scored(spark, rows):
    return spark.createDataFrame(rows, "member_id long, churn int, score double")


def test_outcome_of_contacting(spark):
    churn = [1, None, 1, 0, 0, 1, 0, None, 0, 0]
    ranked = spark.createDataFrame([(n + 1, c) for n, c in enumerate(churn)], "rank long, churn int")
    shares = spark.createDataFrame([(0.1, 51), (0.25, 31), (0.4, 1)], "ratio double, percent int")
    got = {r.ratio: r for r in contact_outcome(ranked, shares).collect()}
    assert {k: (r.contacted, r.reached, r.missed, r.cost) for k, r in got.items()} == {
        0.1: (5, 2, 1, 1.5), 0.25: (3, 2, 1, 1.75), 0.4: (0, 0, 3, 3.0)}
    assert (got[0.1].precision_at_k, got[0.25].precision_at_k, got[0.4].precision_at_k) == (0.5, 1.0, None)
    assert got[0.1].base_rate == 3 / 8 and got[0.25].lift_at_k == pytest.approx(8 / 3) and got[0.4].lift_at_k is None


def test_sections_of_urls(spark):
    cases = {"https://a.example/diet/x": "diet", "HTTP://A.example/diet?x=/y": "diet", "https://a.example": "",
             "https://a.example/": "", "https://a.example?next=https://b/c": "", "https://a.example/Diet#/x": "Diet",
             "no scheme/diet": "", "https://a.example//x": "", "": "", None: ""}
    rows = spark.createDataFrame([(u,) for u in cases], "url string").select("url", url_section("url").alias("s")).collect()
    assert {r.url: r.s for r in rows} == cases


def test_repeated_visits_leave_readers_alone(spark):
    visits = [(1, "x://h/a"), (1, "x://h/a"), (1, "x://h/b"), (2, "x://h/a"), (9, "x://h/c")]
    tables = MemberTables(
        spark.createDataFrame([(3, None)], "member_id long, timestamp timestamp"),
        spark.createDataFrame(visits, "member_id long, url string"),
        spark.createDataFrame([(1, " i10"), (1, "E11.9"), (2, "I10"), (3, "I10")], "member_id long, icd_code string"),
        spark.createDataFrame([(1, 1, 0), (2, 0, 0), (3, 1, 1)], "member_id long, churn int, outreach int"))
    got = {(r.population, r.section): tuple(r)[2:] for r in content_exposure_report_of(tables).collect()}
    assert len(got) == 12
    assert got["I10", "a"] == (3, 2, 3, 0.75, 0.5, 1.0)
    assert got["E11.9", "b"] == (1, 1, 1, pytest.approx(1 / 3), 1.0, None)
    assert got["Z71.3", "a"] == (0, 0, 0, None, None, None)
    assert got["other", "c"] == (1, 1, 1, 1.0, None, None)


def test_threshold_job_reports_test_members(spark, sf_small, tmp_path):
    curve = choose_score_threshold_to(spark, sf_small, str(tmp_path)).collect()
    assert sum(r.best for r in curve) == 1 and max(curve, key=lambda r: r.threshold).predicted == 0
    report = [r.value for r in spark.read.text(f"{tmp_path}/classification_report_test").collect()]
    labelled = read_member_tables(spark, sf_small, "test_").churn_labels.count()
    assert any(line.split()[:1] == ["accuracy"] and int(line.split()[-1]) == labelled for line in report)


def test_stored_model_scores_members_alone_as_together(spark, sf_small, tmp_path):
    train_ranker_to(spark, sf_small, f"{tmp_path}/model")
    records, vectors = spark.read.parquet(f"{sf_small}/raw_exports.parquet"), read_text_vectors(spark, sf_small)
    rows = {r.member_id: r for r in score_records_to(records, f"{tmp_path}/model", vectors, f"{tmp_path}/all").collect()}
    kept = read_member_tables(spark, f"{tmp_path}/all")
    assert set(rows) == {r.member_id for t in (kept.app_usage, kept.web_visits, kept.claims, kept.churn_labels)
                         for r in t.select("member_id").collect()}
    one = next(iter(rows))
    alone = score_records_to(records.where(records.record.startswith(f"{one},")), f"{tmp_path}/model", vectors, f"{tmp_path}/one")
    assert {r.member_id: r.score for r in alone.collect()}[one] == rows[one].score
    assert spark.read.parquet(f"{tmp_path}/all/quarantine").count() > 0
