"""End-to-end pipeline from snapshots through lifetimes, features and training to predictions."""

from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from jamflow.ml.estimator import NetworkModel, fit_mlp_regressor, history_to_dataframe
from jamflow.ml.features import read_lifetimes_csv
from jamflow.ml.store import load_network, save_network
from jamflow.ml.training import TrainingConfig
from jamflow.operators.nesting import keep_nested_fields
from jamflow.operators.sampling import split_exact
from jamflow.plans.features.table import save_features
from jamflow.plans.lifetimes.blocks import snapshot_lifetimes, write_lifetimes_csv
from jamflow.plans.lifetimes.options import LifetimeOptions
from jamflow.plans.models.training import save_empty_predictions, save_predictions
from jamflow.schemas import ATTRIBUTES
from jamflow.scratch import new_scratch_path
from jamflow.sinks.folders import reserve_output_folder, is_write_complete, write_csv
from jamflow.sources.tables import load_table

# The training history is not reviewed before scoring, so keep the best epoch automatically.
PIPELINE_TRAINING_CONFIG = TrainingConfig(keep_best=True)


def run_pipeline(
    snapshots: DataFrame,
    output: str,
    config: TrainingConfig = PIPELINE_TRAINING_CONFIG,
    time_format: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the pipeline on parsed snapshots and return a prediction for every valid jam.

    The stages write ``lifetimes`` (CSV), ``features``, ``history`` with ``network``, and
    ``predictions`` with ``errors`` under ``output``, each reading the previous stage's files. A
    rerun resumes from the first incomplete stage. It is rejected unless the snapshot checksum and
    the settings match the original run.
    """
    spark = snapshots.sparkSession
    options = LifetimeOptions(time_format=time_format, strict=strict)
    reserve_output_folder(spark, output, _checksum(snapshots), config, options)
    stage_paths = [
        f"{output}/{name}" for name in ("lifetimes", "features", "network", "errors")
    ]
    lifetimes_path, features_path, network_path, _ = stage_paths
    pending_paths = list(
        dropwhile(lambda path: is_write_complete(spark, path), stage_paths)
    )
    if not pending_paths:
        return spark.read.parquet(f"{output}/predictions")
    if lifetimes_path in pending_paths:
        write_lifetimes_csv(
            snapshot_lifetimes(snapshots, options=options), lifetimes_path
        )
    if features_path in pending_paths:
        save_features(read_lifetimes_csv(spark, lifetimes_path), features_path)
    split = split_exact(spark.read.parquet(features_path), seed=config.seed)
    if split.is_empty():
        return save_empty_predictions(split, output)
    if network_path in pending_paths:
        model = fit_mlp_regressor(split, config)
        write_csv(history_to_dataframe(spark, model.history()), f"{output}/history")
        save_network(spark, model.network(), network_path)
    scored = NetworkModel.of(load_network(spark, network_path)).transform(split.rows)
    return save_predictions(scored, output)


def snapshots_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the feed snapshots."""
    return run_pipeline(
        load_table(spark, data_dir, "feed_snapshots"), new_scratch_path(spark, "chain")
    )


def _checksum(snapshots: DataFrame) -> int:
    """Checksum the fields the pipeline reads, independent of row order and storage layout."""
    pruned = keep_nested_fields(snapshots, ["uuid", *ATTRIBUTES, "line"])
    row_hash = xxhash64("snapshot_id", "tiempo", "jams").cast("decimal(28,0)")
    return int(pruned.agg(F.sum(row_hash)).first()[0] or 0)
