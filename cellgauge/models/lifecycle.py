"""Retrain, version and promote the counter anomaly model, and use it to score the live topics."""

import json
import logging
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellgauge.catalog import job
from cellgauge.feeds import COUNTER_FEEDS, HARDWARE
from cellgauge.functions.ldn import node_of
from cellgauge.functions.times import in_range, to_utc, timestamp_literal
from cellgauge.models import TRAIN_UNTIL
from cellgauge.models.counter_baselines import (
    BASELINE_SCHEMA,
    SERIES_KEYS,
    get_counter_samples,
    fit_baselines,
    null_if_zero,
    score_samples,
    negative_log_likelihood,
)
from cellgauge.sinks.batches import BatchLog, store
from cellgauge.sinks.folders import Location
from cellgauge.sources.counters import read_all_counters, filter_valid_records
from cellgauge.sources.messages import decode_counter_fields, is_feed_topic
from cellgauge.sources.tables import stream_table
from cellgauge.streaming.live import LiveView
from cellgauge.streaming.queries import Batch, start_foreach_batch
from cellgauge.workspace import truncate_lineage, new_workspace

logger = logging.getLogger(__name__)

# Loss assigned to samples a model cannot score, equivalent to a prediction with a very wide spread.
_UNSCORED_LOSS = 3.0


@dataclass(frozen=True)
class ModelVersion:
    """Metadata for a trained model, including its holdout loss and that of the champion at training time."""

    number: int
    slot_hours: int
    trained_until: str
    loss: float | None
    champion_loss: float | None
    promoted: bool


class ModelRegistry:
    """File-based registry of immutable, numbered model versions. The latest promoted version is the champion."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)

    def versions(self) -> list[ModelVersion]:
        """Return all versions, oldest first."""
        json_texts = (
            (self.root / f"{name}/version.json").read_text()
            for name in self.root.names()
        )
        return [ModelVersion(**json.loads(text)) for text in json_texts]

    def champion(self) -> ModelVersion | None:
        """Return the version used to score live messages, if any."""
        return next(
            (version for version in reversed(self.versions()) if version.promoted), None
        )

    def score(
        self, samples: DataFrame, version: ModelVersion, use_trial_model: bool = False
    ) -> DataFrame:
        """Score samples with a saved version. `use_trial_model` selects the baselines fitted without its holdout."""
        model_path = f"{self.root.path}/{version.number:06d}/{'trial' if use_trial_model else 'baselines'}"
        baselines = self.spark.read.schema(BASELINE_SCHEMA).parquet(model_path)
        return score_samples(samples, baselines, version.slot_hours)

    def retrain(
        self,
        samples: DataFrame,
        as_of: datetime,
        slot_hours: int,
        holdout: timedelta = timedelta(days=1),
    ) -> ModelVersion:
        """Train and save a new version, promoting it if it beats the champion on the `holdout` period before `as_of`.

        For evaluation, it is fitted only on samples before the holdout. If promoted, it is refitted on all
        samples before `as_of`.
        """
        holdout_start = to_utc(as_of) - holdout
        holdout_samples = samples.where(in_range("begin_at", holdout_start, as_of))
        baselines = truncate_lineage(
            fit_baselines(
                samples.where(F.col("begin_at") < timestamp_literal(holdout_start)),
                slot_hours,
            )
        )
        champion = self.champion()
        loss = _mean_loss(score_samples(holdout_samples, baselines, slot_hours))
        has_seen_holdout = (
            champion is not None
            and datetime.fromisoformat(champion.trained_until) > holdout_start
        )
        champion_loss = (
            _mean_loss(self.score(holdout_samples, champion, has_seen_holdout))
            if champion
            else None
        )
        promoted = champion is None or (loss is not None and loss < champion_loss)

        trained_until = (to_utc(as_of) if promoted else holdout_start).isoformat()
        final_baselines = (
            fit_baselines(
                samples.where(F.col("begin_at") < timestamp_literal(as_of)), slot_hours
            )
            if promoted
            else baselines
        )
        version = ModelVersion(
            len(self.versions()) + 1,
            slot_hours,
            trained_until,
            loss,
            champion_loss,
            promoted,
        )
        with self.root.publishing(f"{version.number:06d}") as staging_dir:
            baselines.write.parquet(f"{staging_dir.path}/trial")
            final_baselines.write.parquet(f"{staging_dir.path}/baselines")
            (staging_dir / "version.json").write_text(json.dumps(asdict(version)))
        logger.info("Trained %s", version)
        return version


def _mean_loss(scored_samples: DataFrame) -> float | None:
    return scored_samples.agg(
        F.avg(F.coalesce(negative_log_likelihood(), F.lit(_UNSCORED_LOSS)))
    ).first()[0]


class StreamingScorer(LiveView):
    """Scores each counter message that has a timestamp and a value. Promotions take effect in the next micro-batch."""

    SCHEMA = (
        "topic string, msg_partition bigint, msg_offset bigint, sender string, meas_obj_ldn string, kpi_name string, "
        "begin_at timestamp, value double, model_version int, expected_value double, score double, is_anomaly boolean, "
        "in_training boolean"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        registry: ModelRegistry,
        limit: float = 5.0,
    ):
        super().__init__(spark, path)
        self.registry, self.limit = registry, limit
        self.scores = BatchLog(spark, f"{path}/scores", self.SCHEMA)

    def start(
        self, stream_df: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        if self.registry.champion() is None:
            raise ValueError(f"No model has been trained in {self.registry.root.path}.")
        messages = stream_df.where(is_feed_topic(*COUNTER_FEEDS))
        records = decode_counter_fields(
            messages, "local_dn", "meas_obj_ldn", "kpi_name", "begin_time", "kpi_value"
        )
        # Some radio topics omit the node name, so extract it from the LDN, which always includes it.
        sender = F.when(F.col("topic") == HARDWARE.topic, F.col("local_dn")).otherwise(
            node_of(F.col("meas_obj_ldn"))
        )
        samples = filter_valid_records(
            records.withColumn("sender", sender), null_if_zero(F.col("kpi_value"))
        )
        sample_cols = [
            "topic",
            "msg_partition",
            "msg_offset",
            *SERIES_KEYS,
            "begin_at",
            "value",
        ]
        return start_foreach_batch(
            samples.select(*sample_cols), self._score, checkpoint_dir, interval
        )

    def read(self) -> DataFrame:
        return self.scores.read()

    def _score(self, batch: Batch) -> None:
        champion = self.registry.champion()
        result_cols = {
            "model_version": F.lit(champion.number),
            "is_anomaly": F.abs("score") > self.limit,
            "in_training": F.col("begin_at")
            < timestamp_literal(datetime.fromisoformat(champion.trained_until)),
        }
        self.scores.append(
            self.registry.score(batch.rows, champion).withColumns(result_cols),
            batch.label,
        )


@job
def anomaly_model_lifecycle(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    as_of: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Retrain the counter anomaly model, promote it if it is better, and score the live topics with it.

    Each run adds two versions, with 24-hour and 3-hour slots, and evaluates each against the champion
    on the day before `as_of`. Returns one row per scored message; `in_training` flags messages that
    fall within the model's training period.
    """
    state_dir = state_dir or new_workspace(spark, "anomaly-models")
    registry = ModelRegistry(spark, f"{state_dir}/registry")
    samples = get_counter_samples(read_all_counters(spark, data_dir), as_of)
    history = store(samples, new_workspace(spark, "counter-history"))
    for slot_hours in (24, 3):
        registry.retrain(history, as_of, slot_hours)
    scores = StreamingScorer(spark, f"{state_dir}/live", registry).catch_up(
        stream_table(spark, data_dir, "topic_messages")
    )
    return scores.drop("msg_partition")
