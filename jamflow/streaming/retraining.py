"""Incremental retraining on streamed lifetimes, publishing only networks that lower holdout MAE."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, pmod, xxhash64

from jamflow.ml.features import LABEL, MODEL_COLUMNS, build_duration_features
from jamflow.ml.network import Network
from jamflow.ml.scoring import prediction_expr
from jamflow.ml.store import NETWORK_SCHEMA, get_latest_network, to_record
from jamflow.ml.training import TrainingConfig, Trial, train
from jamflow.scratch import new_scratch_path
from jamflow.sources.tables import load_table, create_small_df, stream_table
from jamflow.streaming.job import StreamJob

BATCH_TRAINING_CONFIG = TrainingConfig(epochs=20)

_DECISION_SCHEMA = (
    "batch_id long, n_train long, n_holdout long, current_mae double, candidate_mae double,"
    f" published boolean, model_id long, network struct<{NETWORK_SCHEMA}>"
)


class RetrainingStream(StreamJob):
    """Retrains the current network on each batch of lifetimes, starting from the latest ``saved``.

    One in ``holdout_every`` jams is held out by hashing its id, so the split is stable when a jam
    reappears. The candidate is the current network fine-tuned on the batch's remaining jams. It is
    published under the next model id if it has a lower MAE on the cumulative holdout set.
    Each decision and its network share one row of ``decisions``, so they are committed atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        saved: DataFrame,
        config: TrainingConfig = BATCH_TRAINING_CONFIG,
        holdout_every: int = 5,
    ):
        super().__init__(spark, folder)
        self.saved = saved
        self.recipe = config
        self.holdout_every = holdout_every
        self.holdout = self._table("holdout", keys=["uuid"])
        self.decisions = self._table("decisions")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        is_holdout = pmod(xxhash64(lit("holdout"), "uuid"), self.holdout_every) == 0
        return build_duration_features(stream_df, is_holdout.alias("held_out"))

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.decisions.version() >= batch_id:
            return
        self.holdout.upsert(batch_df.filter("held_out").drop("held_out"), batch_id)
        model_id, current_network = get_latest_network(self.networks())
        train_df = batch_df.filter("NOT held_out")
        n_train = train_df.count()
        trial = Trial(self.recipe, current_network)
        if n_train:
            train(
                train_df,
                [*MODEL_COLUMNS, "held_out"],
                n_train,
                [trial],
                keep_history=False,
            )
        metrics = self._held_out_errors(current_network, trial.network)
        n_holdout, current_mae, candidate_mae = metrics
        published = n_holdout > 0 and candidate_mae < current_mae
        model_id += published
        network_record = (
            {"model_id": model_id, **to_record(trial.network)} if published else None
        )
        row = (batch_id, n_train, *metrics, published, model_id, network_record)
        self.decisions.append(
            create_small_df(self.spark, [row], _DECISION_SCHEMA), batch_id
        )

    def result(self) -> DataFrame:
        """Return one row per batch with both MAEs, the decision and the resulting ``model_id``."""
        return self.decisions.read().drop("network")

    def networks(self) -> DataFrame:
        """Return the saved networks plus all networks published by this job."""
        if not self.decisions.exists():
            return self.saved
        return self.saved.unionByName(
            self.decisions.read().filter("published").select("network.*")
        )

    def _held_out_errors(self, *networks: Network) -> tuple:
        # A diverged network predicts null, which must count as infinite error.
        predictions = [
            coalesce(prediction_expr(net), lit(math.inf)) for net in networks
        ]
        mae_exprs = [avg(F.abs(prediction - col(LABEL))) for prediction in predictions]
        return self.holdout.read().agg(count("*"), *mae_exprs).first()


def stream_retrain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the latest saved network on streamed lifetimes and return each batch's decision."""
    saved_networks = load_table(spark, data_dir, "saved_networks")
    job = RetrainingStream(spark, new_scratch_path(spark, "stream"), saved_networks)
    return job.catch_up(stream_table(spark, data_dir, "stored_lifetimes"))
