"""Spark ML stages for the duration network, for use in a ``Pipeline`` or ``CrossValidator``."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasSeed,
    HasStepSize,
    HasValidationIndicatorCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from jamflow.ml.features import FEATURES, LABEL
from jamflow.ml.network import Network
from jamflow.ml.scoring import PREDICTION_COLUMN, prediction_expr
from jamflow.ml.store import from_record, to_record
from jamflow.ml.training import (
    EpochMetrics,
    TrainingConfig,
    Scale,
    Trial,
    init_network,
    train,
)
from jamflow.operators.sampling import FIT, VALIDATION, Split
from jamflow.sources.tables import create_small_df


class NetworkModel(
    Model, HasInputCols, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds a trained network's prediction column, which is null for null or non-finite inputs."""

    record = Param(
        Params._dummy(), "record", "the network's moments and layers, as plain lists"
    )
    losses = Param(
        Params._dummy(), "losses", "each epoch's number, loss and validation loss"
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            inputCols=list(FEATURES), predictionCol=PREDICTION_COLUMN, losses=[]
        )
        self._set(**params)

    @classmethod
    def of(cls, network: Network, **params) -> "NetworkModel":
        """Create a model from an existing network, such as one loaded from storage."""
        return cls(record=to_record(network), **params)

    def network(self) -> Network:
        """Return the underlying network."""
        return from_record(self.getOrDefault(self.record))

    def history(self) -> list[EpochMetrics]:
        """Return the training and validation loss for each epoch."""
        return [EpochMetrics(*entry) for entry in self.getOrDefault(self.losses)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction = prediction_expr(self.network(), self.getInputCols())
        return dataset.withColumn(self.getPredictionCol(), prediction)


class NetworkRegressor(
    Estimator,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasValidationIndicatorCol,
    HasMaxIter,
    HasStepSize,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Trains a ReLU network with Adam to minimize absolute error. Inputs and labels must be finite.

    Inputs are standardized using the mean and variance of all rows. Rows flagged by
    ``validationIndicatorCol`` are excluded from training and evaluated after every epoch.
    ``maxIter`` is the number of epochs.
    """

    keyCol = Param(
        Params._dummy(), "keyCol", "tells the rows apart", TypeConverters.toString
    )
    hidden = Param(
        Params._dummy(), "hidden", "units of each ReLU layer", TypeConverters.toListInt
    )
    batchSize = Param(
        Params._dummy(), "batchSize", "rows for each update", TypeConverters.toInt
    )
    averageEvery = Param(
        Params._dummy(), "averageEvery", "in epochs", TypeConverters.toInt
    )
    quantile = Param(
        Params._dummy(), "quantile", "of the label to learn", TypeConverters.toFloat
    )
    keepBest = Param(
        Params._dummy(), "keepBest", "end on the best epoch", TypeConverters.toBoolean
    )

    def __init__(self, config: TrainingConfig = TrainingConfig(), **params):
        super().__init__()
        self._setDefault(
            inputCols=list(FEATURES),
            labelCol=LABEL,
            predictionCol=PREDICTION_COLUMN,
            keyCol="uuid",
            hidden=list(config.hidden),
            stepSize=config.learning_rate,
            maxIter=config.epochs,
            batchSize=config.batch_size,
            averageEvery=config.epochs_per_average,
            quantile=config.quantile,
            seed=config.seed,
            keepBest=config.keep_best,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        config = TrainingConfig(
            hidden=tuple(self.getOrDefault(self.hidden)),
            learning_rate=self.getStepSize(),
            epochs=self.getMaxIter(),
            batch_size=self.getOrDefault(self.batchSize),
            epochs_per_average=self.getOrDefault(self.averageEvery),
            quantile=self.getOrDefault(self.quantile),
            seed=self.getSeed(),
            keep_best=self.getOrDefault(self.keepBest),
        )
        feature_cols = self.getInputCols()
        label_col = self.getLabelCol()
        fold = lit(0)
        if self.isDefined(self.validationIndicatorCol):
            fold = col(self.getValidationIndicatorCol()).cast("int")
        scale = Scale.learn(dataset, feature_cols, when(fold == 0, col(label_col)))
        trial = Trial(config, init_network(scale, config))
        examples = dataset.withColumn("_fold", fold)
        key_col = self.getOrDefault(self.keyCol)
        train(
            examples,
            [*feature_cols, label_col, "_fold"],
            scale.moments.n,
            [trial],
            key_col,
        )
        return NetworkModel.of(
            trial.best_network if config.keep_best else trial.network,
            inputCols=feature_cols,
            predictionCol=self.getPredictionCol(),
            losses=[list(epoch) for epoch in trial.history],
        )


def fit_mlp_regressor(
    split: Split, config: TrainingConfig = TrainingConfig()
) -> NetworkModel:
    """Fit a network using the training and validation splits. The test split is never read."""
    train_val_df = split.only(FIT, VALIDATION).withColumn(
        "validates", col("split") == VALIDATION
    )
    return NetworkRegressor(config, validationIndicatorCol="validates").fit(
        train_val_df
    )


def history_to_dataframe(
    spark: SparkSession, history: Sequence[EpochMetrics]
) -> DataFrame:
    """Convert a training history to a DataFrame with one row per epoch."""
    return create_small_df(spark, history, "epoch long, loss double, val_loss double")
