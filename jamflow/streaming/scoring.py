"""Streaming inference that predicts a jam's duration as soon as it is observed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jamflow.ml.features import FEATURES, feature_values, has_features
from jamflow.ml.network import Network
from jamflow.ml.scoring import PREDICTION_COLUMN, prediction_expr
from jamflow.ml.store import get_latest_network
from jamflow.operators.lifetimes import dedup_by_key
from jamflow.operators.nesting import line_endpoints
from jamflow.plans import sql
from jamflow.schemas import SIGHTING_ID
from jamflow.scratch import new_scratch_path
from jamflow.sources.tables import load_table, stream_table
from jamflow.streaming.job import StreamJob


class ScoringStream(StreamJob):
    """Scores each jam's earliest complete sighting and upserts it into the ``predictions`` table.

    Only that sighting is kept in state, so inference runs once per jam per batch, not once per row.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model_id: int, network: Network
    ):
        super().__init__(spark, folder)
        self.model_id, self.network = model_id, network
        self.predictions = self._table("predictions", keys=["uuid"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        order_cols = ("tiempo", *SIGHTING_ID)
        keyed_df = stream_df.filter(col("uuid").isNotNull())
        scorable_df = line_endpoints(keyed_df).filter(has_features("tiempo"))
        features_df = scorable_df.select("uuid", *order_cols, *feature_values("tiempo"))
        return dedup_by_key(features_df, ["uuid"], order_cols).select(
            "uuid",
            "tiempo",
            lit(self.model_id).cast("long").alias("model_id"),
            prediction_expr(self.network).alias(PREDICTION_COLUMN),
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.predictions.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.predictions.read()


def stream_score_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sightings and predict each jam's duration with the latest saved network."""
    model_id, network = get_latest_network(
        load_table(spark, data_dir, "saved_networks")
    )
    job = ScoringStream(spark, new_scratch_path(spark, "stream"), model_id, network)
    return job.catch_up(stream_table(spark, data_dir, "jam_sightings"))


_FIRST_SCORABLE_SQL = f"""(
    SELECT * FROM (SELECT * EXCLUDE (line), epoch_us(tiempo) / 1e6 AS tiempo_min, {sql.ENDPOINTS}
                   FROM jam_sightings)
    WHERE uuid IS NOT NULL AND {sql.expand_template("isfinite(@::DOUBLE)", FEATURES, " AND ")}
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY tiempo, snapshot_id, pos) = 1)"""

FIRST_SIGHTING_SCORES_SQL = f"""
SELECT uuid, tiempo, model_id, predicted_seconds
FROM ({sql.score_rows(_FIRST_SCORABLE_SQL, sql.LATEST_NETWORK)})
"""
