"""End-to-end CLI tests that use local files as a mock exchange."""

import json
import shlex

import pytest

from tests.builders import at, make_flat_candles, read_json_lines, rows
from tickloom.cli import main
from tickloom.jobs.backfill import candle_history
from tickloom.jobs.features import features_table
from tickloom.jobs.signals import served_signals_table
from tickloom.schemas import (
    API_REQUESTS,
    ARCHIVED_LINES,
    BACKFILL_RUNS,
    FEED_DELIVERIES,
)
from tickloom.sources.tables import create_local_df


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command with `~` expanded to `tmp_path`; return its exit code and JSON report."""

    def run_command(command):
        code = main([arg.replace("~", str(tmp_path)) for arg in shlex.split(command)])
        return code, json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_command


def test_tick_pipeline_from_polling_to_compaction(run, tmp_path):
    (tmp_path / "AAA.json").write_text('{"price": "12.5"}')
    poll_cmd = "poll --url file://~/{symbol}.json --pause 0 --retry-pause 0 --symbols"
    code, report = run(f"{poll_cmd} AAA UNKNOWN --landing ~/landed")
    assert (code, report["polls"], report["answered"]) == (0, 2, 1)

    for _ in range(2):
        code, report = run(
            "ingest-ticks --responses ~/landed --history ~/h --lost ~/l --tag one"
        )
        assert (code, report["accepted"], report["lost"]) == (0, 1, {"fetch_failed": 1})
    assert [line["price"] for line in read_json_lines(tmp_path / "h")] == [12.5]
    assert run("stream ticks --landing ~/landed --output ~/live")[0] == 0
    assert read_json_lines(tmp_path / "live/ticks") == read_json_lines(tmp_path / "h")
    assert (
        run("stream-ticks --horizon '1 day' --landing ~/landed --output ~/bounded")[0]
        == 0
    )
    assert read_json_lines(tmp_path / "bounded/ticks") == read_json_lines(
        tmp_path / "h"
    )
    assert run("compact-ticks --history ~/h --output ~/compact")[0] == 0
    assert (
        run("load-ticks --files ~/h --output ~/loaded --quarantine ~/bad")[1]["good"]
        == 1
    )

    assert run(f"{poll_cmd} UNKNOWN --landing ~/none")[0] == 1
    assert run("ingest-ticks --responses ~/none --history ~/h --lost ~/l")[0] == 1


def test_track_appends_one_line_per_run_or_fails(run, tmp_path):
    track_cmd = "track --symbols AAA --url file://~/{symbol}.json --pause 0 --history ~/h --lost ~/l"
    for price, expected_code in (("12.5", 0), ("0", 1), ("13", 0)):
        (tmp_path / "AAA.json").write_text(
            json.dumps({"price": price, "data": {"amount": price}})
        )
        assert run(f"{track_cmd} --landing ~/landed")[0] == expected_code
    assert sorted(line["price"] for line in read_json_lines(tmp_path / "h")) == [
        12.5,
        13,
    ]
    assert (
        run("ingest-spot --responses ~/landed --history ~/spot --lost ~/l")[1][
            "accepted"
        ]
        == 2
    )


def test_candle_pipeline_from_backfill_to_trained_model(run, spark, tmp_path):
    page = [[at(hour).timestamp(), 1, 2, 1, 1 + hour % 2, 5] for hour in range(60)]
    (tmp_path / "AAA.json").write_text(json.dumps(page))
    assert run("start-runs --symbols AAA --days-back 20 --runs ~/runs")[0] == 0
    fetch_cmd = "fetch --runs ~/runs --url file://~/{symbol}.json# --pause 0"
    assert run(f"{fetch_cmd} --landing ~/pages")[1]["fetched"] == 2
    assert run(f"{fetch_cmd} --resume-from ~/pages --landing ~/more")[1]["pages"] == 0

    backfill_cmd = fetch_cmd.replace("fetch", "run-backfills")
    assert run(f"{backfill_cmd} --read-timeout 1 --output ~/whole")[1]["candles"] == 60

    input_args = "--runs ~/runs --responses ~/pages --resumed ~/more"
    assert run(f"backfill {input_args} --output ~/out")[1]["candles"] == 60
    assert run(f"upsert-history {input_args} --history ~/history")[0] == 0
    _, export = run("export --candles ~/history --format history --output ~/export")
    code, report = run(
        f"train --candles {export['folder']} --format json --output ~/study"
    )
    assert (code, report["examples"], report["scored"]) == (0, 59, 12)
    assert report["brier"] < 0.25

    load_cmd = (
        f"load-candles --files {export['folder']} --output ~/loaded --quarantine ~/bad"
    )
    for _ in range(2):
        assert run(f"{load_cmd} --tag export")[1]["good"] == 60
    assert (
        run(f"refresh-signals {input_args} --history ~/history --output ~/signals")[0]
        == 0
    )
    assert (
        run(
            "stream-scores --models ~/signals/models --landing ~/loaded --output ~/live"
        )[0]
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "live/scores")).count() == 60


def test_gap_repair_propagates_to_features(run, spark, tmp_path):
    stored_df = make_flat_candles(spark, {"AAA": {0: 1.0, 1: 1.0, 3: 1.0}})
    stored_df.write.parquet(str(tmp_path / "stored"))
    (tmp_path / "AAA.json").write_text(
        json.dumps([[at(2).timestamp(), 2, 2, 2, 2, 5], None])
    )
    history_args = "--candles ~/history --format history"
    assert run("store-history --candles ~/stored --history ~/history")[0] == 0
    assert run(f"build-features {history_args} --output ~/features")[0] == 0

    assert run(f"start-repair {history_args} --runs ~/runs")[1]["runs"] == 1
    assert (
        run(
            "fetch --runs ~/runs --url file://~/{symbol}.json# --pause 0 --landing ~/p"
        )[0]
        == 0
    )
    input_args = "--runs ~/runs --responses ~/p"
    assert run(f"quarantine {input_args} --quarantine ~/bad")[0] == 0
    assert [line["reason"] for line in read_json_lines(tmp_path / "bad")] == [
        "bad_shape"
    ]
    assert run(f"upsert-history {input_args} --history ~/history")[0] == 0
    assert run(f"start-repair {history_args} --runs ~/again")[1]["runs"] == 0

    assert run(f"update-features {history_args} --output ~/features")[0] == 0
    features_df = features_table(spark, str(tmp_path / "features")).read()
    assert [label for _, label in rows(features_df, "time", "target_up")] == [
        0,
        1,
        0,
        None,
    ]
    assert (
        run(f"rewrite-history {input_args} --history ~/history --output ~/report")[1][
            "runs"
        ]
        == 1
    )
    assert rows(candle_history(spark, str(tmp_path / "history")).read(), "time") == [
        (at(2),)
    ]


def test_serve_signals_requires_promoted_model(run, spark, tmp_path):
    zigzag_df = make_flat_candles(
        spark, {"AAA": {hour: 100.0 + 10 * (hour % 2) for hour in range(101)}}
    )
    zigzag_df.write.parquet(str(tmp_path / "candles"))
    serve_cmd = (
        "serve-signals --candles ~/candles --models ~/registry --output ~/signals"
    )
    assert run(serve_cmd)[0] == 1
    assert run("retrain --candles ~/candles --models ~/registry")[1]["promoted"]
    assert run(serve_cmd)[1]["model_version"] == 1
    signals_df = served_signals_table(spark, str(tmp_path / "signals")).read()
    ((time, prob_up),) = rows(signals_df, "time", "prob_up")
    assert time == at(100) and prob_up > 0.5
    _, best_trial = run("tune --candles ~/candles --output ~/tuning")
    assert best_trial["brier"] < best_trial["baseline_brier"]


def test_stream_signals_scores_closed_feed_candles(run, spark, tmp_path):
    zigzag_df = make_flat_candles(
        spark, {"AAA": {hour: 100.0 + 10 * (hour % 2) for hour in range(100)}}
    )
    zigzag_df.write.parquet(str(tmp_path / "past"))
    trades = [("AAA", hour, at(hour), 100.0, 1.0, at(hour)) for hour in (100, 102)]
    create_local_df(spark, trades, FEED_DELIVERIES).write.parquet(
        str(tmp_path / "feed")
    )
    assert run("train-feed-model --candles ~/past --models ~/m")[0] == 0
    assert (
        run(
            "stream-signals --candles ~/past --models ~/m --landing ~/feed --output ~/o"
        )[0]
        == 0
    )
    ((time, prob_up),) = rows(
        spark.read.parquet(str(tmp_path / "o/signals")), "time", "prob_up"
    )
    assert time == at(100) and prob_up > 0.5


def test_published_prices_are_readable_as_plain_parquet(run, spark, sample_dir):
    code, report = run(f"publish-prices --data {sample_dir} --output ~/published")
    assert (
        code == 0 and spark.read.parquet(report["folder"]).count() == report["readings"]
    )


def test_query_saves_all_result_rows(run, spark, sample_dir, tmp_path):
    assert run(f"query rate_limit --data {sample_dir} --save ~/result")[0] == 0
    requests_df = spark.read.parquet(f"{sample_dir}/api_requests.parquet")
    assert spark.read.parquet(str(tmp_path / "result")).count() == requests_df.count()


def test_check_drift_detects_drift_in_published_candles(run, spark, tmp_path):
    closes = {hour: 100.0 + hour % 2 * (1 if hour < 216 else 30) for hour in range(239)}
    tables = {
        "candle_history": make_flat_candles(spark, {"AAA": closes}),
        "backfill_runs": create_local_df(
            spark, [(1, "AAA", at(240), 1)], BACKFILL_RUNS
        ),
        "candle_lines": create_local_df(spark, [], ARCHIVED_LINES),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    (tmp_path / "AAA.json").write_text(
        json.dumps([[at(239).timestamp(), 130, 130, 130, 130, 1]])
    )
    code, report = run(
        "publish-candles --data ~ --url file://~/{symbol}.json# --output ~/out"
    )
    assert (code, report["candles"]) == (0, 240)
    code, drift = run(
        "check-drift --candles ~/out/candles --trained-until 2024-01-09 --output ~/d"
    )
    assert (
        code == 1
        and "volatility_24" in drift["drifted"]
        and "volume" not in drift["drifted"]
    )


def test_stream_admissions_applies_configured_rate_limit(run, spark, tmp_path):
    requests = [(1, "u", 0), (2, "u", 59), (3, "u", 60), (4, "u", 30)]
    create_local_df(spark, requests, API_REQUESTS).write.parquet(f"{tmp_path}/landed")
    command = (
        "stream-admissions --max-requests 1 --window-seconds 60 --landing ~/landed"
    )
    for expected in ([2, 1, 1], [0, 0, 0]):
        code, report = run(f"{command} --output ~/out")
        assert (code, [report[name] for name in ("allowed", "rejected", "late")]) == (
            0,
            expected,
        )
