"""Model jobs: validation run, scoring the test set, the outreach list and its metrics.

Features and the ranker are fitted on training tables only and applied unchanged
to validation or test tables. The scored table is checkpointed once, since the
metrics, the ranking and the written list all read it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import embeddings as emb
from attrition.operators import metrics, targeting
from attrition.operators.model import RankerSettings, score, train_ranker
from attrition.operators.ranking import global_rank, top_fraction
from attrition.operators.split import in_sample
from attrition.plans import standin
from attrition.plans.activity import vocabularies_of
from attrition.plans.features import (DEFAULT_COMPONENTS, FeatureModel, as_vectors, basis_df, fit_basis,
                                      fit_features, projected_texts, text_vector_rows)
from attrition.session import cut_lineage, work_dir
from attrition.sources.tables import MemberTables, read_member_tables, read_text_vectors
from attrition.sources.writers import write_ranked_csv, write_text_lines

OUTREACH_PERCENT = 29


@dataclass
class FittedRanker:
    features: FeatureModel
    model: PipelineModel

    def save(self, spark: SparkSession, path: str) -> str:
        self.features.save(spark, f"{path}/features")
        self.model.write().overwrite().save(f"{path}/ranker")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedRanker":
        return cls(FeatureModel.load(spark, f"{path}/features"),
                   PipelineModel.load(f"{path}/ranker"))

    def score(self, tables: MemberTables, vectors: DataFrame) -> DataFrame:
        """(member_id, score, churn, outreach, signup_date) for every member of ``tables``."""
        feats = self.features.vectors(tables, vectors)
        return score(self.model, feats, ["member_id", "churn", "outreach", "signup_date"])


def fit_ranker(tables: MemberTables, vectors: DataFrame,
               settings: RankerSettings = RankerSettings(),
               n_components: int = DEFAULT_COMPONENTS) -> tuple[FittedRanker, DataFrame]:
    features = fit_features(tables, vectors, n_components)
    table = features.vectors(tables, vectors).where(F.col("churn").isNotNull())
    model = train_ranker(table, None, "churn", settings)
    return FittedRanker(features, model), table


def _sets(spark: SparkSession, base: str):
    return (read_member_tables(spark, base), read_member_tables(spark, base, "test_"),
            read_text_vectors(spark, base))


# -- feature jobs -------------------------------------------------------------------

def feature_vocabularies_to(spark: SparkSession, base: str, model_dir: str) -> DataFrame:
    tables = read_member_tables(spark, base)
    vocabularies_of(tables.claims, tables.web_visits).write.mode("overwrite").parquet(f"{model_dir}/vocabulary")
    return spark.read.parquet(f"{model_dir}/vocabulary")


def feature_vocabularies(spark: SparkSession, base: str) -> DataFrame:
    """Code and title vocabularies with safe, unique column names, saved for scoring."""
    return feature_vocabularies_to(spark, base, work_dir(spark, "feature_vocabularies"))


def fit_svd_to(spark: SparkSession, base: str, model_dir: str) -> DataFrame:
    tables = read_member_tables(spark, base)
    vectors = read_text_vectors(spark, base)
    basis, _ = fit_basis(tables.web_visits, vectors)
    basis_df(spark, basis).write.mode("overwrite").parquet(f"{model_dir}/basis")
    return spark.read.parquet(f"{model_dir}/basis")


def fit_svd(spark: SparkSession, base: str) -> DataFrame:
    """Truncated SVD basis of the distinct training visit-text vectors, saved for scoring."""
    return fit_svd_to(spark, base, work_dir(spark, "fit_svd"))


def _fitted_basis(spark: SparkSession, base: str):
    tables = read_member_tables(spark, base)
    vectors = read_text_vectors(spark, base)
    basis, width = fit_basis(tables.web_visits, vectors)
    return tables, vectors, basis, width


def project_svd(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct visit text's coordinates on the fitted components."""
    tables, vectors, basis, _ = _fitted_basis(spark, base)
    rows = text_vector_rows(tables.web_visits, vectors)
    proj = rows.select("text", emb.project("vector", basis).alias("v"))
    return proj.select("text", F.posexplode("v").alias("component", "value")).select(
        "text", F.col("component").cast("int"), "value")


def reduced_visit_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Per member and component: mean and sample deviation of the projected vectors."""
    tables, vectors, basis, _ = _fitted_basis(spark, base)
    proj = projected_texts(vectors, basis)
    per_visit = (emb.with_visit_text(tables.web_visits.select("member_id", "title", "description"))
                 .select("member_id", "text").join(proj, "text", "inner"))
    return emb.pooled_long(emb.pool_vectors(per_visit.select("member_id", "vector")),
                           index_col="component")


def member_features(spark: SparkSession, base: str) -> DataFrame:
    """The training feature table: one wide row per member, labels unfilled."""
    tables = read_member_tables(spark, base)
    vectors = read_text_vectors(spark, base)
    return fit_features(tables, vectors).transform(tables, vectors)


def member_features_test(spark: SparkSession, base: str) -> DataFrame:
    """Test feature rows built with the training-fitted vocabularies and basis."""
    train, test, vectors = _sets(spark, base)
    return fit_features(train, vectors).transform(test, vectors)


def visit_features(spark: SparkSession, base: str) -> DataFrame:
    """All visit features per member in one wide row."""
    tables = read_member_tables(spark, base)
    vectors = read_text_vectors(spark, base)
    return fit_features(tables, vectors).visit_features(tables.web_visits, vectors)


def embed_texts(spark: SparkSession, base: str, encoder=None) -> DataFrame:
    """Encode each distinct visit text once with an injectable encoder.

    The default encoder is the offline hashed-token encoder; pass
    :func:`attrition.operators.embeddings.batch_model_encoder` for a sentence model.
    """
    tables = read_member_tables(spark, base)
    return emb.embed_distinct_texts(tables.web_visits, encoder)


# -- model jobs ---------------------------------------------------------------------

def train_ranker_job(spark: SparkSession, base: str) -> DataFrame:
    """Fit the ranker on all labelled training members; returns their training scores."""
    return train_ranker_to(spark, base, work_dir(spark, "train_ranker"))


def train_ranker_to(spark: SparkSession, base: str, model_dir: str) -> DataFrame:
    tables = read_member_tables(spark, base)
    vectors = read_text_vectors(spark, base)
    fitted, table = fit_ranker(tables, vectors)
    fitted.save(spark, model_dir)
    return score(fitted.model, table, ["member_id", "churn"])


def validation_fit(tables: MemberTables, vectors: DataFrame,
                   settings: RankerSettings = RankerSettings()) -> tuple[FittedRanker, DataFrame]:
    """The ranker fitted on the larger side, and :func:`validation_scores`.

    All rows of a member are on its side, so the features of both sides are built in one go. Only what is
    fitted must come from the larger side alone.
    """
    split, features = larger_side_features(tables, vectors)
    return fit_larger_side(features, features.sparse_rows(tables, vectors), split, settings)


def larger_side_features(tables: MemberTables, vectors: DataFrame) -> tuple[DataFrame, FeatureModel]:
    """The side of each member, and the feature model fitted on the larger side."""
    split, cut = standin.member_split_of(tables)
    larger = MemberTables(*(rows.where(in_sample(cut)) for _, rows in tables.items()))
    return split, fit_features(larger, vectors)


def fit_larger_side(features: FeatureModel, sparse: DataFrame, split: DataFrame,
                    settings: RankerSettings = RankerSettings()) -> tuple[FittedRanker, DataFrame]:
    """:func:`validation_fit` on the ``sparse`` rows that ``features`` gives for both sides."""
    rows = sparse.where(F.col("churn").isNotNull()).join(split, "member_id", "left")
    members = as_vectors(rows.withColumn("split", F.coalesce("split", F.lit("validation"))))
    model = train_ranker(members.where("split = 'train'"), None, "churn", settings)
    scored = score(model, members, ["member_id", "split", "churn"])
    return FittedRanker(features, model), cut_lineage(scored.withColumn("churn", F.col("churn").cast("int")))


def validation_scores(tables: MemberTables, vectors: DataFrame,
                      settings: RankerSettings = RankerSettings()) -> DataFrame:
    """(member_id, split, churn, score) for labelled members of both sides."""
    return validation_fit(tables, vectors, settings)[1]


def side_metrics(scored: DataFrame) -> DataFrame:
    """The per-class report for each side of a validation run, with the side's AUC on all its rows."""
    reports = [metrics.classification_report(scored.where(F.col("split") == name).withColumn("predicted", metrics.threshold()))
               .withColumn("split", F.lit(name)) for name in ("train", "validation")]
    return reports[0].unionByName(reports[1]).join(metrics.roc_auc_by(scored, "split"), "split", "left").select(
        "split", "label", "precision", "recall", "f1", "support", "auc")


def validation_run_to(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    tables = read_member_tables(spark, base)
    scored = validation_scores(tables, read_text_vectors(spark, base))
    side_metrics(scored).coalesce(1).write.mode("overwrite").json(f"{out_dir}/metrics")
    return scored


def validation_run(spark: SparkSession, base: str) -> DataFrame:
    """Split 90/10 by member, fit on the larger side, score both sides; metrics saved."""
    return validation_run_to(spark, base, work_dir(spark, "validation_run"))


def validation_metrics(spark: SparkSession, base: str) -> DataFrame:
    """AUC and per-class metrics of a validation run, for the members it learnt from and the others."""
    return side_metrics(validation_scores(read_member_tables(spark, base), read_text_vectors(spark, base)))


def choose_outreach_share(spark: SparkSession, base: str) -> DataFrame:
    """Cost of contacting 50 shares of the validation ranking at five cost ratios."""
    return outreach_shares(validation_scores(read_member_tables(spark, base), read_text_vectors(spark, base)))


def outreach_shares(scored: DataFrame) -> DataFrame:
    """:func:`choose_outreach_share` from the scores of a validation run."""
    valid = scored.where(F.col("split") == "validation")
    ranked = global_rank(valid, [F.col("score").desc(), F.col("member_id").asc()], "rank")
    return targeting.mark_best(targeting.cost_curve(ranked))


def score_test(spark: SparkSession, base: str, settings: RankerSettings = RankerSettings()):
    train, test, vectors = _sets(spark, base)
    fitted, _ = fit_ranker(train, vectors, settings)
    scored = fitted.score(test, vectors)
    return fitted, cut_lineage(scored)


def score_test_members(spark: SparkSession, base: str) -> DataFrame:
    """Train on all labelled training members and score every test member."""
    _, scored = score_test(spark, base)
    return scored.select("member_id", "score")


def outreach_outputs(scored: DataFrame, out_dir: str, percent: int = OUTREACH_PERCENT) -> DataFrame:
    """Write AUC, report and the clipped ranked list; return the list rows."""
    labelled = scored.where(F.col("churn").isNotNull())
    auc = metrics.roc_auc(labelled)
    auc_line = auc.select(F.format_string("ROC-AUC_test=%.3f", F.coalesce(F.col("auc"), F.lit(float("nan"))))
                          .alias("value"))
    report = metrics.classification_report(labelled.withColumn("predicted", metrics.threshold()))
    write_text_lines(auc_line, f"{out_dir}/auc_test")
    write_text_lines(metrics.report_text(report), f"{out_dir}/classification_report_test")
    ranked = global_rank(scored, [F.col("score").desc(), F.col("member_id").asc()], "rank")
    kept = top_fraction(ranked, percent).select(
        "member_id", F.col("score").alias("prioritization_score"), F.col("churn").cast("int"),
        F.col("outreach").cast("int"), "signup_date", "rank")
    kept = cut_lineage(kept)
    write_ranked_csv(kept, f"{out_dir}/predictions")
    return kept


def outreach_list_to(spark: SparkSession, base: str, out_dir: str,
                     percent: int = OUTREACH_PERCENT) -> DataFrame:
    _, scored = score_test(spark, base)
    return outreach_outputs(scored, out_dir, percent)


def outreach_list(spark: SparkSession, base: str) -> DataFrame:
    """Score test members, save AUC and report, write the top 29 percent as the list."""
    return outreach_list_to(spark, base, work_dir(spark, "outreach_list"))


def write_metric_files_to(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    outreach_list_to(spark, base, out_dir)
    auc = spark.read.text(f"{out_dir}/auc_test").select(F.lit("auc_test").alias("file"), "value")
    rep = spark.read.text(f"{out_dir}/classification_report_test").select(
        F.lit("classification_report_test").alias("file"), "value")
    return auc.unionByName(rep)


def write_metric_files(spark: SparkSession, base: str) -> DataFrame:
    """Save the test AUC line and per-class report beside the outreach list."""
    return write_metric_files_to(spark, base, work_dir(spark, "write_metric_files"))
