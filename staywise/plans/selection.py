"""Feature selection jobs that rank features by random forest importance and drop the weakest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.columns import get_feature_names
from staywise.models import families
from staywise.models.release import load_feature_importance
from staywise.models.training import TrainingSet
from staywise.operators import importance
from staywise.operators.encoding import load_features
from staywise.operators.reshaping import stack
from staywise.operators.splitting import get_training_rows
from staywise.plans import inputs, stages
from staywise.settings import DEFAULT_SETTINGS, Settings
from staywise.sources.storage import Store, checkpoint_table


def saved_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved forest's features, flagging those past 99% cumulative importance as trivial."""
    return importance.rank_importance(load_feature_importance(Store(spark, data_dir)))


def prune_trivial_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_dir: str | None = None,
) -> DataFrame:
    """Write both splits without the saved forest's low-importance features; return them unpivoted."""
    release_store = Store(spark, release_dir or data_dir).current_version()
    dropped = importance.get_low_importance_features(
        saved_forest_importance(spark, release_store.root)
    )
    selected = [
        feature.name
        for feature in load_features(release_store)
        if feature.name not in dropped
    ]
    out = Store.for_output(spark, out_dir)
    pruned = stages.prune_features(out, inputs.read_encoded(spark, data_dir), selected)

    feature_structs = [
        F.struct(F.lit(position).alias("position"), F.col(name).alias("encoded")).alias(
            name
        )
        for position, name in enumerate(selected, start=1)
    ]
    unpivoted = stack(
        pruned, feature_structs, "feature", "value", keep=inputs.BASE_COLUMNS
    )
    return unpivoted.select(*inputs.BASE_COLUMNS, "feature", "value.*")


def select_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Screen the encoded features with a large random forest and drop the low-importance ones."""
    encoded = checkpoint_table(inputs.read_encoded(spark, data_dir))
    ranked = stages.select(Store.for_output(spark, out_dir), settings, encoded)
    return ranked.withColumnRenamed("trivial", "dropped")


def final_forest_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Identify churn drivers: fit and save a random forest, then rank the saved model's features."""
    encoded = inputs.read_encoded(spark, data_dir)
    training = TrainingSet.of(get_training_rows(encoded), get_feature_names(encoded))
    model_store = stages.get_model_store(
        Store.for_output(spark, out_dir), DEFAULT_SETTINGS, "RF"
    )
    families.save_model(model_store, "RF", families.fit_model(training, "RF", {}))

    importances = families.load_model(model_store, "RF").importance(spark)
    row_count = F.lit(training.size()).cast("bigint").alias("n")
    return importance.rank_importance(importances).select(
        "feature", "importance", "position", row_count
    )
