"""Queries that cross-validate, tune and apply score models."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.functions.comments import is_labelled
from threadlens.ml import baselines, folds
from threadlens.ml.evaluation import summarize_errors
from threadlens.ml.presets import DEFAULT_MODELS
from threadlens.ml.validation import feature_group_errors
from threadlens.operators.cleaning import distinct_comments, split_by_label
from threadlens.plans import scoring
from threadlens.plans.modelling import FEATURE_GROUPS, ScoreModelling, store_predictions
from threadlens.queries import inputs
from threadlens.queries.features import (
    feature_options,
    features_without_topics,
    write_feature_table,
)
from threadlens.support.scratch import materialize, new_scratch_path


def contiguous_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the labelled comments to five contiguous, time-ordered folds."""
    labelled_df = _load_labelled_comments(spark, sf_dir, "created_utc")
    return folds.with_contiguous_folds(labelled_df).select("name", "fold")


def shuffled_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the labelled comments to five reproducible random folds."""
    return folds.with_random_folds(_load_labelled_comments(spark, sf_dir))


def baseline_fold_mae(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-fold MAE for the mean, median and author-mean baselines."""
    labelled_df = materialize(
        _load_labelled_comments(spark, sf_dir, "author", "created_utc", "ups"),
        "labelled",
    )
    return baselines.baseline_errors(folds.with_contiguous_folds(labelled_df))


def fold_score_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box-plot statistics of each baseline's per-fold MAE."""
    return summarize_errors(baseline_fold_mae(spark, sf_dir))


def average_fold_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average ten group-mean models for each unlabelled comment, and write the result as CSV."""
    columns = ("id", "link_id", "author", "created_utc", "ups")
    comments = materialize(
        distinct_comments(inputs.read_export(spark, sf_dir), *columns), "comments"
    )
    labelled_df, unlabelled_df = split_by_label(comments)
    predictions = baselines.group_mean_predictions(
        folds.with_contiguous_folds(labelled_df), unlabelled_df
    )
    return store_predictions(predictions, new_scratch_path(spark, "predictions"))


def fit_default_regressors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and reload both default models, then score every comment."""
    modelling = _build_score_modelling(spark, sf_dir)
    modelling.fit()
    return modelling.score_all()


def compare_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the per-fold errors of both default models with the mean baseline."""
    return _build_score_modelling(spark, sf_dir).compare()


def compare_feature_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare one model's per-fold errors using thread, text, network and all features."""
    features_df = features_without_topics(spark, sf_dir).drop("body")
    folds_df = folds.with_contiguous_folds(
        materialize(features_df.filter(is_labelled()), "features")
    )
    model_params = DEFAULT_MODELS["leaves31"]
    return feature_group_errors(
        folds_df, FEATURE_GROUPS, model_params, range(folds.N_FOLDS)
    )


def tune_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune eight tree hyperparameters in 20 cross-validated trials; refit and save the best."""
    return _build_score_modelling(spark, sf_dir).tune()


def early_stopping_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one model's validation loss after each tree, until training stops."""
    return _build_score_modelling(spark, sf_dir).learning_curve()


def out_of_fold_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each labelled comment with the models that were not trained on it."""
    return _build_score_modelling(spark, sf_dir).out_of_fold()


def thread_held_out_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each labelled comment with a model trained with its entire thread held out."""
    return _build_score_modelling(spark, sf_dir).validate_by_thread()


def predict_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average ten fold models' predictions per unlabelled comment, and write them as CSV."""
    return _build_score_modelling(spark, sf_dir).predict().drop("name")


def predict_scores_tuned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare models, tune hyperparameters and predict with the best configuration."""
    return _build_score_modelling(spark, sf_dir).predict_tuned().drop("name")


def predictor_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the predictors by permutation importance on held-out data."""
    return _build_score_modelling(spark, sf_dir).importance()


def csv_to_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the raw CSV files and write a prediction per unlabelled comment."""
    output = new_scratch_path(spark, "scoring")
    options = feature_options(spark, sf_dir)
    csv_dir = inputs.write_csv_folder(spark, sf_dir)
    encoder = inputs.load_word_encoder(spark, sf_dir)
    return scoring.csv_to_predictions(spark, csv_dir, encoder, output, options)


def rescore_after_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the export, merge the feed, and score every comment with the saved models."""
    output = new_scratch_path(spark, "scoring")
    options = feature_options(spark, sf_dir)
    job = scoring.RecurringScoring(spark, output, options)
    job.train(
        inputs.read_export(spark, sf_dir),
        inputs.table(spark, sf_dir, "comment_vectors"),
    )
    feed_df = inputs.table(spark, sf_dir, "comment_feed")
    return job.update(feed_df, inputs.load_word_encoder(spark, sf_dir))


def _load_labelled_comments(
    spark: SparkSession, sf_dir: str, *columns: str
) -> DataFrame:
    return distinct_comments(
        inputs.read_export(spark, sf_dir).filter(is_labelled()), *columns
    )


def _build_score_modelling(spark: SparkSession, sf_dir: str) -> ScoreModelling:
    output = new_scratch_path(spark, "modelling")
    write_feature_table(spark, sf_dir, output)
    return ScoreModelling.of_table(spark, f"{output}/features", output)
