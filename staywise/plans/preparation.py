"""Jobs that create the train/test split and encode features as model inputs."""

from pyspark.sql import DataFrame, SparkSession

from staywise.columns import (
    CATEGORICAL,
    FOLD_COL,
    KEY_COL,
    LABEL_COL,
    NUMERIC,
    SNAPSHOT_COL,
    SPLIT_COL,
    get_feature_names,
)
from staywise.operators import encoding, splitting
from staywise.operators.encoding import INPUT_VECTOR, Encoder
from staywise.plans import inputs, stages
from staywise.sources.storage import Store, checkpoint_table


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the valid customers 80/20 deterministically, with exact stratification by label."""
    return inputs.read_split(spark, data_dir, features=[])


def approx_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash-split the valid customers roughly 80/20, so assignments are stable as the table grows."""
    return splitting.stable_hash_split(
        inputs.read_valid_accounts(spark, data_dir).select(KEY_COL, LABEL_COL)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to five stratified cross-validation folds."""
    train_df = splitting.get_training_rows(stratified_split(spark, data_dir))
    return splitting.assign_stratified_folds(train_df).select(
        KEY_COL, LABEL_COL, FOLD_COL
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the training rows so that the retained and churned classes have equal total weight."""
    train_df = splitting.get_training_rows(stratified_split(spark, data_dir))
    return splitting.with_balanced_weights(train_df).drop(SPLIT_COL)


def target_encode_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the target encoding: each category's retention rate in the training set."""
    encodings_df = encoding.fit_target_encoding(
        inputs.read_training_rows(spark, data_dir, CATEGORICAL)
    )
    return Store.for_output(spark, out_dir).write(encoding.CODES_TABLE, encodings_df)


def fold_target_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an out-of-fold target encoding for each fold to prevent label leakage."""
    train_df = inputs.read_training_rows(spark, data_dir, CATEGORICAL)
    folds_df = checkpoint_table(splitting.assign_stratified_folds(train_df))
    return encoding.fit_out_of_fold_encoding(folds_df, splitting.N_FOLDS)


def standardize_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the mean and scale of every numeric feature on the training set."""
    train_df = inputs.read_training_rows(spark, data_dir, NUMERIC)
    output_store = Store.for_output(spark, out_dir)
    output_store.write_feature_list(
        "numeric_features", get_feature_names(train_df, NUMERIC)
    )
    return output_store.write("scaler", encoding.fit_scaler(train_df))


def prepare_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and split the customers, fit the encoder on the training set and encode both splits."""
    output_store = Store.for_output(spark, out_dir)
    stages.clean(output_store, Store(spark, data_dir).read("accounts"))
    return stages.encode(output_store)


def prepare_features_from_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the preparation pipeline from uploaded CSV files to encoded training and test tables."""
    output_store = Store.for_output(spark, out_dir)
    stages.load_exports(output_store, Store(spark, data_dir).read("account_exports"))
    stages.clean(output_store)
    return stages.encode(output_store)


def resume_from_saved_stages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run cleaning and encoding as separate steps that share only the saved cleaned table."""
    output_store = Store.for_output(spark, out_dir)
    stages.clean(output_store, Store(spark, data_dir).read("accounts"))
    return resume_preparation(spark, output_store.root)


def resume_preparation(spark: SparkSession, out_dir: str) -> DataFrame:
    """Resume preparation from the saved cleaned table and read back both encoded splits."""
    return stages.encode(Store(spark, out_dir))


def transform_later_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the encoder, then reload it and apply it to the feed snapshots."""
    encoder_store = Store.for_output(spark, out_dir).folder("transform")
    Encoder.fit(inputs.read_training_rows(spark, data_dir)).save(encoder_store)
    encoded_df = Encoder.load(encoder_store).with_inputs(
        inputs.read_snapshots(spark, data_dir)
    )
    return inputs.deduplicate_snapshots(
        encoded_df.select(SNAPSHOT_COL, KEY_COL, f"{INPUT_VECTOR}.*", "n_unseen")
    )
