"""The effort model: a small neural network that estimates a task's days of work.

Spark has no neural regressor, so training is data-parallel with weight averaging (McMahan et al.,
2017). In each pass, every shard runs mini-batch Adam on its own rows from the same starting
weights, and an aggregation averages the results. A pass is an ordinary deterministic job, so Spark
can retry individual tasks.

Each assignee has an embedding (the weights of its one-hot flag), so the model grows with the data.
As in a broadcast join, the weights are broadcast when small enough, which avoids shuffling the
training rows. Otherwise they are stored in a table, and each task receives the layer weights and
the embeddings of its own assignees. Both strategies produce the same model. Each pass cleans up its
shuffle files and the previous pass's weights, so disk usage does not grow with the pass count.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardcast.errors import InsufficientDataError
from boardcast.functions.numbers import zero_if_null
from boardcast.models.crews import (
    EXAMPLES_SCHEMA,
    AVERAGED_WEIGHTS_SCHEMA,
    WEIGHT_UPDATES_SCHEMA,
    WEIGHTS_SCHEMA,
    WorkerGroups,
)
from boardcast.models.network import Network, to_matrix
from boardcast.operators.extended_features import FEATURE_NAMES, model_input_columns
from boardcast.operators.joins import MOST_HASHED_BYTES, lookup_join
from boardcast.operators.partitioning import TRAINING_TASKS
from boardcast.operators.sampling import SEED
from boardcast.sources import files
from boardcast.sources.scratch import checkpoint_rows, materialize_to_parquet
from boardcast.sources.steps import MaterializedStep, shuffle_cleanup_enabled

log = logging.getLogger(__name__)

FLAG_WEIGHTS_SCHEMA = "user_index int, flag_weights array<float>"
WEIGHT_PARTS_SCHEMA = "part int, weights array<float>"
# Assignee embeddings dominate a worker group's memory. The higher limit is safe when there are
# fewer assignees than rows in a group at the lower limit, as it cannot raise that worst case.
MAX_SHARDS_PER_GROUP = 40
MAX_SHARDS_WITH_FEW_ASSIGNEES = 160
# Packed floats do not benefit from dictionary encoding or compression.
UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}

ArrowTransform = Callable[[pa.Table], pa.Table]


@dataclass(frozen=True)
class NetworkSettings:
    """Training settings for the effort network.

    Training stops early once ``patience`` consecutive passes fail to reduce the training loss by
    ``tolerance`` times the target variance. Rows are hash-partitioned by ID into shards of about
    ``shard_rows`` rows, so the model is reproducible on any cluster.
    """

    hidden_layers: tuple[int, ...] = (64, 32)
    most_passes: int = 2000
    learning_rate: float = 0.004
    rate_decay: float = 0.85
    batch_size: int = 64
    shard_rows: int = 4096
    tolerance: float = 1e-4
    patience: int = 10
    seed: int = SEED

    def rate(self, pass_number: int) -> float:
        """Return the learning rate for a zero-based pass. It decays so the weights converge."""
        return self.learning_rate * self.rate_decay**pass_number


def _signed_log(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))


@dataclass(frozen=True)
class Scaling:
    """The (mean, standard deviation) of each input and of the target over the training set.

    Inputs are log-transformed first to limit the effect of very long texts and very busy assignees.
    """

    row_count: int
    inputs: list[tuple[float, float]]
    target: tuple[float, float]

    @classmethod
    def fit(cls, rows: DataFrame) -> "Scaling":
        """Compute scaling statistics from the training rows."""
        columns = [*map(_signed_log, model_input_columns(rows)), F.col("actual_days")]
        moments = F.array(
            *(F.array(F.avg(column), F.stddev_pop(column)) for column in columns)
        )
        row_count, stats = rows.agg(F.count("*"), moments).first()
        if row_count == 0:
            raise InsufficientDataError(
                "the effort network has no train rows to learn from"
            )
        *inputs, target = [
            (mean, stddev if stddev > 1e-9 else 1.0) for mean, stddev in stats
        ]
        return cls(row_count, inputs, target)

    def scaled_inputs(self, rows: DataFrame) -> Column:
        """Return the log-transformed, standardized inputs as an array column."""
        column_stats = zip(model_input_columns(rows), self.inputs, strict=True)
        return F.array(
            *(
                (_signed_log(column) - mean) / stddev
                for column, (mean, stddev) in column_stats
            )
        )


def _choose_group_count(
    cores: int, flag_count: int, shard_count: int, shard_rows: int
) -> int:
    """Choose the fewest groups that keep the cores busy, as each exchanges all its embeddings."""
    group_count = math.ceil(shard_count / MAX_SHARDS_PER_GROUP)
    if (
        group_count > max(cores, TRAINING_TASKS)
        and flag_count <= MAX_SHARDS_PER_GROUP * shard_rows
    ):
        task_waves = math.ceil(shard_count / MAX_SHARDS_WITH_FEW_ASSIGNEES / cores)
        group_count = min(group_count, task_waves * cores)
    return min(max(group_count, TRAINING_TASKS), shard_count)


def _apply_per_partition(
    rows: DataFrame, transform: ArrowTransform, schema: str
) -> DataFrame:
    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield from transform(pa.Table.from_batches(batches)).to_batches()

    return rows.mapInArrow(transform_partition, schema)


def _apply_per_key(
    groups: WorkerGroups,
    key: str,
    rows: DataFrame,
    transform: ArrowTransform,
    schema: str,
) -> DataFrame:
    """Repartition by ``key`` and transform each worker group or bucket in a separate task."""
    return _apply_per_partition(
        rows.repartitionById(groups.count, key), transform, schema
    )


class _ShuffledWeights:
    """Weights of any size, co-partitioned with each worker group's examples by a shuffle."""

    def __init__(self, groups: WorkerGroups, packed_df: DataFrame):
        self._crews = groups
        self._examples = MaterializedStep(packed_df, UNCOMPRESSED_PARQUET_OPTIONS)
        self._weights = None

    def update(self, train: ArrowTransform) -> float:
        """Train every group, average the resulting weights, and return the total squared error."""
        groups = self._crews
        input_df = self._examples.rows
        previous_weights = self._weights
        if previous_weights:
            input_df = input_df.unionByName(
                previous_weights.rows, allowMissingColumns=True
            )
        updates_df = _apply_per_key(
            groups, "crew", input_df, train, WEIGHT_UPDATES_SCHEMA
        )
        averaged_df = _apply_per_key(
            groups, "bucket", updates_df, groups.average, WEIGHTS_SCHEMA
        )
        self._weights = MaterializedStep(
            averaged_df, UNCOMPRESSED_PARQUET_OPTIONS, error=F.sum("error")
        )
        if previous_weights:
            previous_weights.drop()
        return self._weights.totals["error"]

    def finish(self) -> DataFrame:
        """Return the final weights, one row per part, and drop the intermediate data."""
        groups = self._crews
        weights_df = materialize_to_parquet(
            _apply_per_key(
                groups, "bucket", self._weights.rows, groups.unpack, WEIGHT_PARTS_SCHEMA
            )
        )
        self._examples.drop()
        self._weights.drop()
        return weights_df


class _BroadcastWeights:
    """Weights small enough to broadcast, which avoids shuffling the examples."""

    def __init__(self, groups: WorkerGroups, packed_df: DataFrame):
        # Unlike a table, a checkpoint keeps each worker group in its own partition.
        self._crews = groups
        self._examples = checkpoint_rows(packed_df)
        self._weights = pa.table({})

    def update(self, train: ArrowTransform) -> float:
        """Train every group, average the resulting weights, and return the total squared error."""
        groups = self._crews
        spark = self._examples.sparkSession
        broadcast_weights = spark.sparkContext.broadcast(self._weights)

        def train_partition(examples: pa.Table) -> pa.Table:
            return train(
                pa.concat_tables(
                    [examples, broadcast_weights.value], promote_options="default"
                )
            )

        with shuffle_cleanup_enabled(spark):
            updates_df = _apply_per_partition(
                self._examples, train_partition, WEIGHT_UPDATES_SCHEMA
            )
            averaged_df = _apply_per_key(
                groups,
                "bucket",
                updates_df,
                groups.average_for_all,
                AVERAGED_WEIGHTS_SCHEMA,
            )
            self._weights = averaged_df.toArrow()
        broadcast_weights.destroy()
        return math.fsum(self._weights["error"].to_pylist())

    def finish(self) -> DataFrame:
        """Return the final weights, one row per part."""
        weights = self._crews.unpack(self._weights)
        return materialize_to_parquet(
            self._examples.sparkSession.createDataFrame(weights, WEIGHT_PARTS_SCHEMA)
        )


class _Trainer:
    """Runs passes over the scaled training rows, packed once by :class:`WorkerGroups`."""

    def __init__(self, rows: DataFrame, scaling: Scaling, settings: NetworkSettings):
        self._row_count = scaling.row_count
        self._settings = settings
        self.network = Network((len(FEATURE_NAMES), *settings.hidden_layers, 1))
        shard_count = math.ceil(scaling.row_count / settings.shard_rows)
        [assignee_count] = rows.agg(zero_if_null(F.max("user_index") + 1)).first()
        cores = rows.sparkSession.sparkContext.defaultParallelism
        group_count = _choose_group_count(
            cores, assignee_count, shard_count, settings.shard_rows
        )
        self._crews = WorkerGroups(
            group_count, self.network, settings.batch_size, settings.seed
        )
        shard = F.pmod(F.xxhash64("task_id"), F.lit(shard_count)).cast("int")
        mean, stddev = scaling.target
        examples_df = rows.select(
            (shard % self._crews.count).alias("crew"),
            shard.alias("shard"),
            "task_id",
            "user_index",
            scaling.scaled_inputs(rows).cast("array<float>").alias("inputs"),
            ((F.col("actual_days") - mean) / stddev).cast("float").alias("target"),
        )
        packed_df = _apply_per_key(
            self._crews, "crew", examples_df, self._crews.pack, EXAMPLES_SCHEMA
        )
        layers = self._crews.first_layers
        weight_bytes = (
            layers.nbytes + assignee_count * self.network.widths[1] * layers.itemsize
        )
        weights_cls = (
            _BroadcastWeights if weight_bytes <= MOST_HASHED_BYTES else _ShuffledWeights
        )
        self._weights = weights_cls(self._crews, packed_df)

    def run_pass(self, pass_number: int) -> float:
        """Run one training pass over all rows and return its mean squared error."""
        groups = self._crews
        rate = self._settings.rate(pass_number)
        error = self._weights.update(
            lambda group: groups.train(group, pass_number, rate)
        )
        return error / self._row_count

    def result(self) -> tuple[np.ndarray, DataFrame]:
        """Return the layer weights and the embeddings of all assignees in the training set."""
        groups = self._crews
        weights_df = self._weights.finish()
        layers = (
            weights_df.filter(F.col("part") < 0).toArrow().sort_by("part")["weights"]
        )
        embeddings_df = weights_df.filter(F.col("part") >= 0).toDF(
            "user_index", "flag_weights"
        )
        return (
            layers.combine_chunks().flatten().to_numpy()[: len(groups.first_layers)],
            embeddings_df,
        )


@dataclass(frozen=True)
class EffortModel:
    """A trained network: layer weights, assignee embeddings (``flags``), scaling and losses."""

    PIECES = ("network.json", "flags")

    network: Network
    layers: np.ndarray
    flags: DataFrame
    scaling: Scaling
    losses: list[float]

    @classmethod
    def fit(
        cls, rows: DataFrame, settings: NetworkSettings = NetworkSettings()
    ) -> "EffortModel":
        """Fit ``actual_days`` on encoded training rows by minimizing squared error."""
        scaling = Scaling.fit(rows)
        trainer = _Trainer(rows, scaling, settings)
        losses, stalled_passes = [], 0
        while len(losses) < settings.most_passes and stalled_passes < settings.patience:
            loss = trainer.run_pass(len(losses))
            improved = loss < min(losses, default=math.inf) - settings.tolerance
            stalled_passes = 0 if improved else stalled_passes + 1
            losses.append(loss)
            log.debug("effort network pass %d: loss %.5f", len(losses), loss)
        log.info("effort network trained in %d passes", len(losses))
        return cls(trainer.network, *trainer.result(), scaling, losses)

    @property
    def passes(self) -> int:
        """The number of completed training passes."""
        return len(self.losses)

    def score(self, encoded_df: DataFrame, name: str = "effort_days") -> DataFrame:
        """Add each encoded row's estimated effort in days, without rounding or clamping."""
        network, layers = self.network, self.layers

        @F.arrow_udf("double")
        def forward(inputs: pa.Array, embeddings: pa.Array) -> pa.Array:
            matrices = map(to_matrix, (inputs, embeddings), network.widths)
            return pa.array(network.predict(layers, *matrices))

        zero_embedding = F.array_repeat(F.lit(0).cast("float"), network.widths[1])
        output = forward(
            self.scaling.scaled_inputs(encoded_df),
            F.coalesce("flag_weights", zero_embedding),
        )
        mean, stddev = self.scaling.target
        joined_df = lookup_join(encoded_df, self.flags, "user_index")
        return joined_df.select(
            *encoded_df.columns, (output * stddev + mean).alias(name)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``, which must not already contain one."""
        state = {
            "widths": self.network.widths,
            "layers": self.layers.tolist(),
            "scaling": asdict(self.scaling),
            "losses": self.losses,
        }
        files.write_json(spark, f"{folder}/network.json", state)
        self.flags.write.parquet(f"{folder}/flags")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "EffortModel":
        """Load the model from ``folder``."""
        state = files.read_json(spark, f"{folder}/network.json")
        return cls(
            Network(tuple(state["widths"])),
            np.array(state["layers"], np.float32),
            spark.read.schema(FLAG_WEIGHTS_SCHEMA).parquet(f"{folder}/flags"),
            Scaling(**state["scaling"]),
            state["losses"],
        )
