"""The models: accuracy on held-out hours, no knowledge of the future, and sense on odd or absent history."""

import json
import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from cellgauge.feeds import RECORD_FIELDS
from cellgauge.functions.times import timestamp_literal
from cellgauge.models.congestion import congestion_prediction
from cellgauge.models.joint_anomalies import (
    ANOMALY_THRESHOLD,
    FEATURES,
    multivariate_anomaly_model,
)
from cellgauge.models.lifecycle import (
    StreamingScorer,
    ModelRegistry,
    anomaly_model_lifecycle,
)
from cellgauge.models.profiles import (
    SHARE_START_HOURS,
    assign_peer_groups,
    cell_profile_clusters,
    fit_peer_groups,
)
from cellgauge.models.throughput import DEFAULT_KBPS, FEATURE_RANGES, throughput_model
from cellgauge.models.traffic import cell_traffic_forecast
from cellgauge.sources.tables import stream_table
from tests.support import plain
from tests.support.rows import (
    append_part_file,
    assert_same_rows,
    collect_sorted_column,
    collect_rows,
    read_table_rows,
)

SPLIT = datetime(2025, 3, 11)
DISTANT_PAST = datetime(1990, 1, 1)
KEY_COLUMNS = ["cell_name", "hour_start"]


def table(result) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(result))


def readings(data_dir: str) -> pd.DataFrame:
    """The last row of each cell and hour, with NaN for missing measures."""
    cells = pd.DataFrame(read_table_rows(data_dir, "cell_kpis")).sort_values(
        ["arrived_at", "row_id"]
    )
    times = [
        plain.report_time(text if isinstance(text, str) else None)
        for text in cells["report_time"]
    ]
    cells["hour_start"] = pd.to_datetime(times).floor("h")
    measures = cells.select_dtypes("float")
    cells[measures.columns] = measures.where(np.isfinite(measures))
    return cells.dropna(subset=KEY_COLUMNS).drop_duplicates(KEY_COLUMNS, keep="last")


def assert_same_table(
    actual: pd.DataFrame, expected: pd.DataFrame, *columns: str
) -> None:
    actual, expected = (
        t.sort_values(KEY_COLUMNS)[[*KEY_COLUMNS, *columns]].reset_index(drop=True)
        for t in (actual, expected)
    )
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False, rtol=1e-7)


def write_modified_cell_table(data_dir: str, folder, change) -> str:
    """A copy of the cell table in which each row has the changes that `change` gives for it and its time."""
    rows = read_table_rows(data_dir, "cell_kpis")
    changed = [
        row | change(row, plain.report_time(row["report_time"]) or DISTANT_PAST)
        for row in rows
    ]
    append_part_file(folder, "cell_kpis", changed)
    return str(folder)


def test_forecast_beats_the_mean(spark, sample_dir):
    known = table(cell_traffic_forecast(spark, sample_dir)).dropna()
    assert len(known) >= 200
    errors = (
        known[["forecast_gb", "history_mean"]]
        .sub(known["actual_gb"], axis=0)
        .abs()
        .mean()
    )
    assert errors["forecast_gb"] <= 0.6 * errors["history_mean"]


def test_forecast_covers_every_hour_and_ignores_the_future(spark, odd_dir, tmp_path):
    usable = readings(odd_dir).query("total_gb >= 0")
    history = (
        usable[usable["hour_start"] < SPLIT]
        .groupby("cell_name")["total_gb"]
        .agg(history_mean="mean", n="size")
    )
    hours = pd.DataFrame({"hour_start": pd.date_range(SPLIT, periods=24, freq="h")})
    expected = (
        history.query("n >= 24")
        .reset_index()
        .merge(hours, "cross")
        .merge(usable, "left", KEY_COLUMNS)
    )
    forecast = table(cell_traffic_forecast(spark, odd_dir))
    assert_same_table(
        forecast,
        expected.assign(actual_gb=expected["total_gb"]),
        "history_mean",
        "actual_gb",
    )
    assert forecast["forecast_gb"].between(0, 10).all()

    changed = write_modified_cell_table(
        odd_dir, tmp_path, lambda _, time: {"total_gb": 500.0} if time >= SPLIT else {}
    )
    assert_same_table(
        table(cell_traffic_forecast(spark, changed)), forecast, "forecast_gb"
    )


def test_congestion_is_predicted_well(spark, sample_dir):
    known = table(congestion_prediction(spark, sample_dir)).dropna()
    outcome = known["next_congested"].to_numpy(bool)
    probability = known["probability"].to_numpy()
    assert 50 <= outcome.sum() <= len(outcome) - 50
    assert (probability[outcome][:, None] > probability[~outcome]).mean() >= 0.9
    assert np.mean((probability - outcome) ** 2) <= 0.65 * outcome.var()


def test_congestion_covers_every_reading_and_ignores_later_hours(
    spark, odd_dir, tmp_path
):
    rates = readings(odd_dir).set_index(KEY_COLUMNS)["congested_rate"]
    outcomes = {
        (cell, hour - timedelta(hours=1)): rate >= 20
        for (cell, hour), rate in rates.dropna().items()
    }
    expected = [
        {
            "cell_name": cell,
            "hour_start": hour.to_pydatetime(),
            "next_congested": outcomes.get((cell, hour)),
        }
        for cell, hour in rates.index
        if hour >= SPLIT
    ]
    predicted = congestion_prediction(spark, odd_dir)
    assert_same_rows(predicted.drop("probability"), expected)
    assert table(predicted)["probability"].between(0, 1).all()

    noon = SPLIT + timedelta(hours=12)
    jammed = {"congested_rate": 99.0, "prb_load_dl": 99.0}
    changed = write_modified_cell_table(
        odd_dir, tmp_path, lambda _, time: jammed if time >= noon else {}
    )
    morning = F.col("hour_start") < timestamp_literal(noon)
    again = congestion_prediction(spark, changed)
    assert_same_table(
        table(again.where(morning)), table(predicted.where(morning)), "probability"
    )


def test_a_network_that_was_never_congested_is_not_expected_to_be(
    spark, odd_dir, tmp_path
):
    calm = write_modified_cell_table(
        odd_dir, tmp_path, lambda *_: {"congested_rate": 0.0}
    )
    assert set(
        collect_sorted_column(congestion_prediction(spark, calm), "probability")
    ) == {0.0}


def test_without_history_the_models_fall_back(spark, odd_dir):
    assert np.allclose(
        collect_sorted_column(
            congestion_prediction(spark, odd_dir, train_until=DISTANT_PAST),
            "probability",
        ),
        0.5,
    )
    assert np.allclose(
        collect_sorted_column(
            throughput_model(spark, odd_dir, train_until=DISTANT_PAST), "expected_kbps"
        ),
        DEFAULT_KBPS,
    )
    assert (
        table(multivariate_anomaly_model(spark, odd_dir, train_until=DISTANT_PAST))[
            "score"
        ]
        .isna()
        .all()
    )


def test_speed_is_explained_well(spark, sample_dir):
    speeds = table(throughput_model(spark, sample_dir))
    assert len(speeds) >= 200
    assert (
        (speeds["expected_kbps"] - speeds["actual_kbps"]) ** 2
    ).mean() <= 0.25 * speeds["actual_kbps"].var(ddof=0)


def test_speed_is_expected_of_every_complete_reading(spark, odd_dir):
    complete = (
        readings(odd_dir)
        .dropna(subset=list(FEATURE_RANGES))
        .query("dl_user_kbps > 0 and hour_start >= @SPLIT")
    )
    speeds = table(throughput_model(spark, odd_dir))
    assert_same_table(
        speeds, complete.assign(actual_kbps=complete["dl_user_kbps"]), "actual_kbps"
    )
    assert speeds["expected_kbps"].between(0, math.inf, inclusive="neither").all()
    assert speeds["underperforms"].equals(
        speeds["actual_kbps"] < 0.7 * speeds["expected_kbps"]
    )


def test_joint_scores_are_mahalanobis_distances_in_any_unit(spark, data_dir, tmp_path):
    complete = readings(data_dir).dropna(subset=list(FEATURES))
    history = complete[complete["hour_start"] < SPLIT][list(FEATURES)]
    later = complete[complete["hour_start"] >= SPLIT]
    offsets = ((later[list(FEATURES)] - history.mean()) / history.std()).to_numpy()
    scores = (offsets @ np.linalg.inv(history.corr()) * offsets).sum(axis=1)

    rescaled = write_modified_cell_table(
        data_dir,
        tmp_path,
        lambda row, _: {"avg_cqi": row["avg_cqi"] and row["avg_cqi"] * 1e-15},
    )
    expected = later.assign(score=scores, is_anomaly=scores > ANOMALY_THRESHOLD)
    assert_same_table(
        table(multivariate_anomaly_model(spark, rescaled)),
        expected,
        "score",
        "is_anomaly",
    )


@pytest.mark.parametrize(
    "quality",
    [lambda _: 0.1, lambda row: row["prb_load_dl"]],
    ids=["constant", "a copy"],
)
def test_joint_scores_are_null_without_an_inverse(spark, odd_dir, tmp_path, quality):
    singular = write_modified_cell_table(
        odd_dir, tmp_path, lambda row, _: {"avg_cqi": quality(row)}
    )
    scored = collect_rows(multivariate_anomaly_model(spark, singular))
    assert {(row["score"], row["is_anomaly"]) for row in scored} == {(None, None)}


def test_peer_groups_are_tight(spark, sample_dir):
    cells = table(cell_profile_clusters(spark, sample_dir))
    shares = cells[list(SHARE_START_HOURS)].to_numpy()
    centres = cells.groupby("cluster_no")[list(SHARE_START_HOURS)].mean()
    assert list(centres.index) == [0, 1, 2, 3] and len(cells) >= 30
    distances = ((shares[:, None] - centres.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == cells["cluster_no"]).all()
    assert distances.min(axis=1).mean() <= 0.25 * shares.var(axis=0).sum()


def test_four_kinds_of_cell_are_told_apart_despite_outliers(spark, tmp_path):
    rng = np.random.default_rng(1)
    kinds = [0] * 40 + [1] * 20 + [2] * 8 + [3] * 7
    shapes = np.vstack(
        [
            0.2 * np.eye(6)[kinds] + rng.normal(0.13, 0.01, (75, 6)),
            0.13 + 0.3 * np.eye(6)[4:],
        ]
    )
    cells = spark.createDataFrame(
        [(no, Vectors.dense(shape)) for no, shape in enumerate(shapes)],
        ["no", "features"],
    )
    fit_peer_groups(cells, f"{tmp_path}/model")
    found = [
        row["cluster_no"]
        for row in collect_rows(
            assign_peer_groups(cells, f"{tmp_path}/model").orderBy("no")
        )
    ]
    assert len(set(zip(kinds, found))) == len(set(found[:75])) == 4


def test_daily_shapes(spark, odd_dir):
    usable = readings(odd_dir).query("total_gb >= 0")
    means = usable.pivot_table(
        "total_gb", "cell_name", usable["hour_start"].dt.hour // 4
    ).dropna()
    shares = means.div(means.sum(axis=1), axis=0).set_axis(
        list(SHARE_START_HOURS), axis=1
    )
    assert_same_rows(
        cell_profile_clusters(spark, odd_dir).drop("cluster_no"),
        shares.reset_index().to_dict("records"),
    )


def test_only_a_better_model_is_promoted_and_scores_from_the_next_batch_on(
    spark, tmp_path
):
    def score(offset: int, board: str) -> dict:
        """Send a CPU load of 80 at night, and return its score."""
        fields = f'"localDn":"ME=1","measObjLdn":"{board}","kpiName":"Cpu","beginTime":"2025-03-11T02:00:00Z"'
        message = {
            "topic": "xmlhard",
            "msg_offset": offset,
            "msg_value": f'{{{fields},"kpiValue":80}}',
        }
        append_part_file(
            tmp_path,
            "topic_messages",
            [message, {"topic": "xmlhard", "msg_value": "{}"}],
        )
        scores = collect_rows(
            live.catch_up(stream_table(spark, str(tmp_path), "topic_messages")).orderBy(
                "msg_offset"
            )
        )
        assert len(scores) == offset
        return scores[-1]

    # A week of quarter hours, with a load of about 80 in the afternoon and about 20 at night.
    samples = spark.range(1, 7 * 96).selectExpr(
        "'ME=1' AS sender",
        "'Slot=1' AS meas_obj_ldn",
        "'Cpu' AS kpi_name",
        "timestamp_seconds(unix_seconds(TIMESTAMP '2025-03-11T00:00:00Z') - 900 * id) AS begin_at",
        "double(IF((id - 1) % 96 < 48, 80, 20) + id % 3) AS value",
    )
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    live = StreamingScorer(spark, f"{tmp_path}/live", registry)

    registry.retrain(samples, SPLIT, slot_hours=24)
    by_all_day_model = score(1, "Slot=1")
    assert (by_all_day_model["model_version"], by_all_day_model["is_anomaly"]) == (
        1,
        False,
    )

    registry.retrain(samples, SPLIT, slot_hours=3)
    registry.retrain(samples, SPLIT, slot_hours=8)
    assert [version.promoted for version in registry.versions()] == [True, True, False]
    for scored in (score(2, "Slot=1"), score(3, "a board without history")):
        assert (
            scored["model_version"],
            scored["is_anomaly"],
            round(scored["expected_value"]),
        ) == (2, True, 21)


def test_live_scores_flag_few_messages_and_beat_a_single_level(spark, sample_dir):
    scores = table(anomaly_model_lifecycle(spark, sample_dir))
    held_out = scores[scores["begin_at"] >= SPLIT]
    scored = held_out.dropna(subset="score")
    assert len(scored) >= 0.95 * len(held_out) > 0
    assert scored["is_anomaly"].mean() <= 0.1
    single_level = scored.groupby("kpi_name")["value"].transform("median")
    value = np.arcsinh(scored["value"])
    assert (value - np.arcsinh(scored["expected_value"])).abs().mean() < (
        value - np.arcsinh(single_level)
    ).abs().mean()


def test_planted_incidents_are_found_and_a_missing_value_is_none(spark, tmp_path):
    rng = np.random.default_rng(0)
    history = []
    messages = []
    planted, missing = {10, 40, 41, 150}, {5, 70, 120}
    for quarter in range(-6 * 96, 2 * 96):
        begin = SPLIT + timedelta(minutes=15 * quarter)
        load = round(
            (50 if begin.hour >= 12 else 20)
            * rng.lognormal(0, 0.05)
            * (2 if quarter in planted else 1),
            2,
        )
        record = {
            "local_dn": "ME=1",
            "meas_obj_ldn": "S=1",
            "kpi_name": "Cpu",
            "begin_time": f"{begin.isoformat()}Z",
        }
        is_missing = abs(quarter) in missing
        history.append(
            record
            | {"record_id": quarter, "kpi_value": "NIL" if is_missing else str(load)}
        )
        fields = {RECORD_FIELDS[name]: value for name, value in record.items()}
        fields["kpiValue"] = 0 if is_missing else load
        messages.append(
            {"topic": "xmlhard", "msg_offset": quarter, "msg_value": json.dumps(fields)}
        )
    for name, rows in {
        "hardware_counters": history,
        "radio_counters": [],
        "topic_messages": messages,
    }.items():
        append_part_file(tmp_path, name, rows)

    scores = collect_rows(anomaly_model_lifecycle(spark, str(tmp_path)))
    flagged = {row["msg_offset"] for row in scores if row["is_anomaly"]}
    assert planted <= flagged and len(flagged - planted) <= 0.005 * len(scores)
    assert len(scores) == len(messages) - 2 * len(missing)
    assert all(row["in_training"] == (row["begin_at"] < SPLIT) for row in scores)
