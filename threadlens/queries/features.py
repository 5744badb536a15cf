"""Queries that build the feature table and prepare it for models."""

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from threadlens import schema
from threadlens.functions.clock import posting_time
from threadlens.functions.comments import is_labelled, is_root
from threadlens.ml import encoding
from threadlens.ml.predictors import Predictors, profile_predictors
from threadlens.ml.shift import distribution_shift
from threadlens.ml.stages import comment_featuriser
from threadlens.operators.cleaning import validate_comments, distinct_comments
from threadlens.operators.feed import latest_fetches
from threadlens.operators.network import NETWORK_FEATURES
from threadlens.operators.text import TEXT_FEATURES
from threadlens.operators.threads import with_parent
from threadlens.plans import features
from threadlens.queries import inputs
from threadlens.queries.topics import assign_nearest_centroid
from threadlens.support.scratch import materialize, new_scratch_path
from threadlens.support.sieve import deduplicate_rows
from threadlens.support.skew import HotKeys

_NUMBERS = ("created_utc", "hour", "parent_ups", "time_since_parent")
_CATEGORIES = ("is_root", "weekday", "clusters")


def build_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and save the 53-column feature table from the comments and their saved vectors."""
    return write_feature_table(spark, sf_dir, new_scratch_path(spark, "features"))


def csv_to_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and save the feature table from the raw CSV files, embedding the comment text."""
    output = new_scratch_path(spark, "features")
    options = feature_options(spark, sf_dir)
    csv_dir = inputs.write_csv_folder(spark, sf_dir)
    encoder = inputs.load_word_encoder(spark, sf_dir)
    return features.csv_to_feature_table(spark, csv_dir, encoder, output, options)


def featurise_unseen_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and reload the feature pipeline, then apply it to existing and new comments."""
    export_df = inputs.read_export(spark, sf_dir)
    folder = new_scratch_path(spark, "featuriser")
    stop_words = inputs.stop_words(spark, sf_dir)
    encoder = inputs.load_word_encoder(spark, sf_dir)
    comment_featuriser(stop_words, encoder).fit(export_df).save(folder)

    latest_df = latest_fetches(inputs.table(spark, sf_dir, "comment_feed")).select(
        *schema.COMMENTS
    )
    new_df = latest_df.join(export_df.select("name").distinct(), "name", "anti")
    comments = deduplicate_rows(export_df, "name").withColumn("is_new", lit(0))
    comments = comments.unionByName(new_df.withColumn("is_new", lit(1)))
    comments = materialize(
        comments.select("name", "author", "link_id", "body", "is_new"), "all"
    )
    features_df = PipelineModel.load(folder).transform(comments)
    return features_df.select(
        "name", "is_new", *TEXT_FEATURES, *NETWORK_FEATURES, "clusters"
    )


def feature_score_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each numeric predictor's range, mean and correlation with the score."""
    features_df = features_without_topics(spark, sf_dir)
    return profile_predictors(features_df, Predictors.of(features_df).numeric)


def predictor_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each predictor's distribution shift between labelled and unlabelled comments."""
    features_df = features_without_topics(spark, sf_dir)
    numeric, categorical = Predictors.of(features_df)
    return distribution_shift(features_df, [*numeric, *categorical])


def scale_numeric_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardise four numeric features using statistics from the labelled comments."""
    export_df = inputs.read_export(spark, sf_dir)
    comments = distinct_comments(export_df, "parent_id", "created_utc", "ups")
    raw_df = with_parent(
        comments, hot=HotKeys.find(export_df, "parent_id")
    ).withColumns(posting_time())
    return _encode(raw_df, encoding.Standardizer(_NUMBERS))


def ordinal_encode_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean-impute three categorical features and ordinal-encode them in sorted order."""
    return _encode(
        _load_categorical_features(spark, sf_dir), encoding.OrdinalEncoder(_CATEGORIES)
    )


def one_hot_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode three categorical features using the levels seen in labelled comments."""
    return _encode(
        _load_categorical_features(spark, sf_dir),
        encoding.OneHotArrayEncoder(_CATEGORIES),
    )


def dense_design_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each comment's 44 standardised or ordinal-encoded predictors, one per column."""
    predictors_df = _build_predictor_table(spark, sf_dir)
    predictors = Predictors.of(predictors_df)
    model = _fit_and_save(encoding.build_dense_pipeline(predictors), predictors_df)
    feature_names = [*predictors.numeric, *predictors.categorical]
    return (
        model.transform(predictors_df)
        .select("name", "ups", vector_to_array("features").alias("values"))
        .select(
            "name",
            "ups",
            *(col("values")[i].alias(name) for i, name in enumerate(feature_names))
        )
    )


def sparse_design_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the non-zero entries of each comment's unscaled numeric and one-hot features."""
    predictors_df = _build_predictor_table(spark, sf_dir)
    model = encoding.build_sparse_pipeline(Predictors.of(predictors_df)).fit(
        predictors_df.filter(is_labelled())
    )
    return encoding.nonzero_entries(model, predictors_df)


def write_feature_table(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Build the feature table from the tables in ``folder`` and write it to ``output/features``."""
    export_df = inputs.read_export(spark, folder)
    vectors_df = inputs.table(spark, folder, "comment_vectors")
    return features.build_feature_table(
        export_df, vectors_df, output, feature_options(spark, folder)
    )


def features_without_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the comments in ``folder`` with their thread, text and network features."""
    comments = validate_comments(inputs.read_export(spark, folder))
    return features.build_comment_features(comments, feature_options(spark, folder))


def feature_options(spark: SparkSession, folder: str) -> features.FeatureOptions:
    """Return the default feature options with stop words loaded from ``folder``."""
    return features.FeatureOptions(stop_words=inputs.stop_words(spark, folder))


def _with_supplied_clusters(df: DataFrame, sf_dir: str) -> DataFrame:
    assignments = assign_nearest_centroid(df.sparkSession, sf_dir)
    return df.join(
        assignments.select("name", col("cluster_id").alias("clusters")), "name", "left"
    )


def _load_categorical_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    columns = ("parent_id", "link_id", "created_utc", "ups")
    comments = distinct_comments(inputs.read_export(spark, sf_dir), *columns)
    features_df = comments.withColumns({"is_root": is_root(), **posting_time()})
    return _with_supplied_clusters(features_df, sf_dir)


def _build_predictor_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    features_df = _with_supplied_clusters(
        features_without_topics(spark, sf_dir), sf_dir
    )
    numeric, categorical = Predictors.of(features_df)
    return materialize(
        features_df.select("name", "ups", *numeric, *categorical), "predictors"
    )


def _fit_and_save(estimator: Estimator, df: DataFrame) -> Transformer:
    model = estimator.fit(df.filter(is_labelled()))
    model.save(new_scratch_path(df.sparkSession, "encoder"))
    return model


def _encode(df: DataFrame, encoder: Estimator) -> DataFrame:
    input_cols = encoder.getInputCols()
    df = materialize(df.select("name", "ups", *input_cols), "raw")
    return _fit_and_save(encoder, df).transform(df).drop("ups", *input_cols)
