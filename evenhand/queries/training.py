"""Train baseline and reweighted models and measure the effect of reweighting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, lit, substring_index, when

from evenhand.cluster import (
    run_concurrently,
    new_scratch_path,
    create_small_table,
    spread,
)
from evenhand.datasets import APPLICATIONS, CANDIDATES, DATASETS, Dataset
from evenhand.defaults import BASELINE_LOGIT, LOGIT_MODELS, MITIGATED_LOGIT, NUM_TREES
from evenhand.functions.encoding import encode_binary, predicted_class
from evenhand.functions.reshape import unpivot_entries
from evenhand.models.base import Model, score_models
from evenhand.models.grouped_logit import fit_logit_by_group
from evenhand.models.learners import (
    Boosting,
    Forest,
    Learner,
    Logit,
    TrainingSet,
    fit_models,
    build_model_suite,
)
from evenhand.models.recipe import learn_levels
from evenhand.models.store import load_model, save_models
from evenhand.operators.columns import filter_cohort, union_by_name, prepend_tag_columns
from evenhand.operators.fairness import (
    compute_auc_and_fairness,
    compute_quality_and_fairness,
)
from evenhand.operators.joins import join_group_summary
from evenhand.operators.prepare import is_complete
from evenhand.operators.reweight import compute_cell_counts, reweight, with_cell_weights
from evenhand.operators.sampling import stratified_split
from evenhand.plans.forest_release import release_forests, score_with_release
from evenhand.plans.preparation import TableSource
from evenhand.plans.study import Study
from evenhand.queries.inputs import (
    union_dataset_reports,
    stored,
    create_study_from_tables,
    create_study_from_uploads,
)
from evenhand.sources.tables import read_records

# Minimum records in each of a company's four (gender, outcome) cells to fit per-company models.
MIN_CELL_SIZE = 20


def train_model_suite(
    spark: SparkSession, data_dir: str, trees: int = NUM_TREES
) -> DataFrame:
    """Fit and save a baseline and three reweighted models per dataset, and return their metrics."""
    return create_study_from_tables(spark, data_dir, trees=trees).train().metrics()


def run_full_study(
    spark: SparkSession, data_dir: str, trees: int = NUM_TREES
) -> DataFrame:
    """Run every stage from ingestion to model publishing, and compare quality and fairness."""
    return create_study_from_uploads(spark, data_dir, trees).run()


def study_protected_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure bias toward a master's degree in applications and toward age under 40 in candidates.

    Return each complete record with its weight, both models' scores and dataset-level bias metrics.
    """
    datasets = [
        APPLICATIONS.protecting("education_level", "education_level = 'Masters'"),
        CANDIDATES.protecting("age", "age < 40"),
    ]
    source = TableSource(spark, data_dir, complete_only=True)
    root = new_scratch_path(spark, "study")
    study = Study(spark, source, root, datasets, build_model_suite(LOGIT_MODELS))
    study.prepare()
    audit, fairness = run_concurrently(
        spark, lambda stage: stage(), [study.audit, study.evaluate_fairness]
    )
    prefixes = {BASELINE_LOGIT: "baseline", MITIGATED_LOGIT: "mitigated"}
    score_cols = {name: f"{prefix}_probability" for name, prefix in prefixes.items()}

    def score_dataset(dataset: Dataset) -> DataFrame:
        train, test = (
            study.split_records(dataset, split) for split in ("train", "test")
        )
        records = union_by_name([reweight(train, group=dataset.group), test])
        records = records.withColumns(
            dict.fromkeys(score_cols.values(), lit(None).cast("double"))
        )
        for name, model in study.train().model_set(dataset).models.items():
            records = model.score(records, score_cols[name])
        return records.select(
            "dataset",
            "record_id",
            dataset.group,
            "outcome",
            "split",
            "weight",
            *score_cols.values(),
        )

    reports = [fairness.report(name) for name in ("metrics", "bias_reduction")]
    reports.append(audit.report("disparate_impact"))
    parity_aggs = [
        F.max(when(col("model") == name, col("demographic_parity"))).alias(
            f"{prefix}_parity"
        )
        for name, prefix in prefixes.items()
    ]
    dataset_metrics = (
        union_by_name(reports)
        .groupBy("dataset")
        .agg(
            F.max("disparate_impact").alias("label_impact"),
            *parity_aggs,
            F.max("bias_reduction_pct").alias("bias_reduction_pct"),
        )
    )
    records = union_by_name(run_concurrently(spark, score_dataset, datasets))
    return records.join(broadcast(dataset_metrics), "dataset", "left")


def _build_full_training_set(dataset: Dataset, records: DataFrame) -> TrainingSet:
    complete_df = records.filter(is_complete(dataset.predictors))
    levels = learn_levels(records, dataset.categories)
    return TrainingSet.build(complete_df, dataset.predictors, levels)


def _build_split_training_set(
    dataset: Dataset, records: DataFrame
) -> tuple[TrainingSet, DataFrame]:
    split_df = stored(
        stratified_split(records.filter(is_complete(dataset.predictors))), "split"
    )
    levels = learn_levels(records, dataset.categories)
    training_set = TrainingSet.build(
        filter_cohort(split_df, split="train"), dataset.predictors, levels
    )
    return training_set, spread(split_df)


def _fit_and_reload(
    training_set: TrainingSet, learners: Mapping[str, Learner]
) -> dict[str, Model]:
    spark = training_set.records.sparkSession
    model_dir = new_scratch_path(spark, "models")
    models = fit_models(training_set, learners)
    save_models(spark, models, model_dir)
    return {name: load_model(spark, f"{model_dir}/{name}") for name in models}


def _compute_odds_ratios(
    spark: SparkSession, data_dir: str, learner: Logit
) -> DataFrame:
    def build_report(dataset: Dataset, records: DataFrame) -> DataFrame:
        training_set = _build_full_training_set(dataset, records)
        rows = []
        if training_set.size:
            model = learner.fit(training_set)
            loss = training_set.log_loss(model, learner.weighted)
            rows = [
                (*term, training_set.size, loss)
                for term in model.named_coefficients.items()
            ]
        schema = "term string, coefficient double, n_records bigint, log_loss double"
        return prepend_tag_columns(
            create_small_table(spark, rows, schema), dataset=dataset.name
        ).select(
            "dataset",
            "term",
            exp("coefficient").alias("odds_ratio"),
            "n_records",
            "log_loss",
        )

    return union_dataset_reports(spark, data_dir, build_report)


def fit_baseline_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unweighted logistic model per dataset; return odds ratios per standard deviation."""
    return _compute_odds_ratios(spark, data_dir, Logit(weighted=False))


def fit_mitigated_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a reweighted logistic model per dataset; return odds ratios per standard deviation."""
    return _compute_odds_ratios(spark, data_dir, Logit(weighted=True))


def predict_held_out_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both logistic models on the training split, reload them and score every application."""
    records = read_records(spark, data_dir, APPLICATIONS)
    training_set, split_df = _build_split_training_set(APPLICATIONS, records)
    learners = {
        "baseline_probability": Logit(weighted=False),
        "mitigated_probability": Logit(weighted=True),
    }
    incomplete_df = prepend_tag_columns(
        records.filter(~is_complete(APPLICATIONS.predictors)), split="unused"
    )
    scored_df = union_by_name([split_df, incomplete_df]).withColumns(
        dict.fromkeys(learners, lit(None).cast("double"))
    )
    for output_col, model in _fit_and_reload(training_set, learners).items():
        scored_df = model.score(scored_df, output_col)
    is_scorable = training_set.recipe.accepts().eqNullSafe(True)
    return scored_df.select(
        "record_id", "outcome", is_scorable.alias("scored"), "split", *learners
    )


def _score_candidates(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    training_set, split_df = _build_split_training_set(
        CANDIDATES, read_records(spark, data_dir, CANDIDATES)
    )
    scored_df = score_models(
        split_df, _fit_and_reload(training_set, {"mitigated": learner})
    )
    prediction = predicted_class(col("probability")).alias("prediction")
    return scored_df.select("record_id", "outcome", "split", "probability", prediction)


def fit_mitigated_forest(
    spark: SparkSession, data_dir: str, trees: int = NUM_TREES
) -> DataFrame:
    """Fit a reweighted random forest on candidates and score both splits with the saved model."""
    return _score_candidates(spark, data_dir, Forest(weighted=True, trees=trees))


def fit_mitigated_boosting(
    spark: SparkSession, data_dir: str, trees: int = NUM_TREES
) -> DataFrame:
    """Fit reweighted boosted trees on candidates and score both splits with the saved model."""
    return _score_candidates(spark, data_dir, Boosting(weighted=True, trees=trees))


def release_deep_forest(
    spark: SparkSession, data_dir: str, trees: int = NUM_TREES
) -> DataFrame:
    """Release a full-depth forest per dataset and score both splits from its stored leaves."""

    def load_and_split(dataset: Dataset) -> tuple[TrainingSet, DataFrame]:
        return _build_split_training_set(
            dataset, read_records(spark, data_dir, dataset)
        )

    names = [dataset.name for dataset in DATASETS]
    training_sets, split_dfs = zip(*run_concurrently(spark, load_and_split, DATASETS))
    release_dir = new_scratch_path(spark, "release")
    release = release_forests(
        spark, dict(zip(names, training_sets)), release_dir, trees
    )
    columns = [
        "dataset",
        "record_id",
        "outcome",
        "split",
        "n_reached",
        "depth",
        "probability",
    ]
    scored_dfs = run_concurrently(
        spark, lambda args: score_with_release(release, *args), zip(names, split_dfs)
    )
    return union_by_name(records.select(*columns) for records in scored_dfs)


def forest_impurity_importance(
    spark: SparkSession, data_dir: str, trees: int = NUM_TREES
) -> DataFrame:
    """Rank each dataset's terms by impurity-based feature importance in the reweighted forest."""

    def build_report(dataset: Dataset, records: DataFrame) -> DataFrame:
        training_set, _ = _build_split_training_set(dataset, records)
        importances = Forest(weighted=True, trees=trees).impurity_importance(
            training_set
        )
        ranked = enumerate(sorted(importances, key=importances.get, reverse=True), 1)
        rows = [
            (dataset.name, t.name, t.feature, importances[t], rank)
            for rank, t in ranked
        ]
        schema = (
            "dataset string, term string, predictor string, importance double, rank int"
        )
        return create_small_table(spark, rows, schema)

    return union_dataset_reports(spark, data_dir, build_report)


def reweighting_effect_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic models' AUC and parity with and without weights and the gender feature."""
    learners = {
        "plain": Logit(weighted=False),
        "plain_blind": Logit(weighted=False, hidden=("gender",)),
        "weighted": Logit(weighted=True),
        "weighted_blind": Logit(weighted=True, hidden=("gender",)),
    }

    def fit_and_score(dataset: Dataset, records: DataFrame) -> DataFrame:
        models = fit_models(_build_full_training_set(dataset, records), learners)
        scored_df = score_models(
            records.filter(is_complete(dataset.predictors)), models
        )
        return scored_df.select("dataset", "model", "gender", "outcome", "probability")

    scored_df = union_dataset_reports(spark, data_dir, fit_and_score)
    return compute_auc_and_fairness(scored_df, ["dataset", "model"]).select(
        "dataset",
        col("model").startswith("weighted").alias("weighted"),
        (~col("model").endswith("blind")).alias("uses_gender"),
        col("n_scores").alias("n_records"),
        *("mean_probability_0", "mean_probability_1", "auc", "demographic_parity"),
    )


def reweighting_effect_trees(
    spark: SparkSession, data_dir: str, trees: int = NUM_TREES
) -> DataFrame:
    """Compare test AUC and demographic parity of forest and boosting, with and without weights."""
    learners = {
        "plain_forest": Forest(weighted=False, trees=trees),
        "plain_boosting": Boosting(weighted=False, trees=trees),
        "weighted_forest": Forest(weighted=True, trees=trees),
        "weighted_boosting": Boosting(weighted=True, trees=trees),
    }
    training_set, split_df = _build_split_training_set(
        APPLICATIONS, read_records(spark, data_dir, APPLICATIONS)
    )
    scored_df = score_models(
        filter_cohort(split_df, split="test"), fit_models(training_set, learners)
    )
    return compute_quality_and_fairness(scored_df, ["model"]).select(
        substring_index("model", "_", -1).alias("learner"),
        col("model").startswith("weighted").alias("weighted"),
        lit(training_set.size).cast("bigint").alias("n_train"),
        col("n_scores").alias("n_test"),
        *("auc", "rate_0", "rate_1", "demographic_parity"),
    )


def fit_logit_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both logit models per eligible company to estimate adjusted gender odds ratios."""
    predictors = APPLICATIONS.predictors
    records = read_records(spark, data_dir, APPLICATIONS, ["company"])
    records = records.filter(is_complete(predictors) & col("company").isNotNull())

    company_window = Window.partitionBy("company")
    is_eligible = (col("n_cells") == 4) & (
        F.min("n_records").over(company_window) >= MIN_CELL_SIZE
    )
    cell_weights = (
        with_cell_weights(compute_cell_counts(records, ["company"]), ["company"])
        .withColumns(
            {
                "size": F.sum("n_records").over(company_window),
                "is_sizeable": is_eligible,
            }
        )
        .filter("is_sizeable")
    )
    join_keys = ["company", "gender", "outcome"]
    weights = {
        BASELINE_LOGIT: {"used": lit(1.0)},
        MITIGATED_LOGIT: {"used": col("weight")},
    }
    train_df = join_group_summary(
        records, cell_weights, join_keys, "n_records", ["record_id"]
    ).select("*", unpivot_entries("model", weights))
    train_df = train_df.withColumn(
        "education_level", encode_binary(col("education_level"), "Masters")
    )
    fits = fit_logit_by_group(
        train_df, ["company", "model"], predictors, size="size", weight="used"
    )
    return fits.select(
        "company",
        "model",
        col("size").alias("n_records"),
        exp("coefficients.gender").alias("gender_odds_ratio"),
        exp("coefficients.interview_score").alias("interview_odds_ratio"),
        "log_loss",
    )
