"""Request-body parsing against Python's JSON reader, on the logged requests and made-up bodies."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from conftest import data_dir
from helpers import model_arrays, threshold_of

from prwatch.functions.requests import FLOAT32_OVERFLOW, parse_requests
from prwatch.operators.model import ModelTooLarge, load_version
from prwatch.plans import requests
from prwatch.sources.tables import Tables
from prwatch.streaming import requests as request_stream


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def python_parse(payload: str):
    """(parse_status, status, features) by the service's rules, in its order of checks."""
    try:
        doc = json.loads(payload, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "malformed JSON", 400, None
    if not isinstance(doc, dict):
        return "request must be an object", 500, None
    if "features" not in doc:
        return "invalid feature vector", 500, None
    items = doc["features"]
    if not isinstance(items, list):
        return "features must be a list", 400, None
    values = []
    for item in items:
        if isinstance(item, bool):
            values.append(1.0 if item else 0.0)
            continue
        if not isinstance(item, (int, float)):
            return "invalid feature vector", 500, None
        try:
            value = float(item)
        except OverflowError:
            return "invalid feature vector", 500, None
        if not math.isfinite(value) or abs(value) >= FLOAT32_OVERFLOW:
            return "invalid feature vector", 500, None
        values.append(value)
    return "ok", None, values


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_parse_matches_python_reader(spark, tables):
    tables_dir = data_dir(tables)
    log = pd.read_parquet(os.path.join(tables_dir, "score_requests.parquet"))
    first = log.sort_values("received_at").drop_duplicates("request_id")
    want = {r.request_id: python_parse(r.payload) for r in first.itertuples(index=False)}
    got = {r["request_id"]: (r["parse_status"], r["status"], None if r["features"] is None else list(r["features"]))
           for r in requests.request_parse(spark, tables_dir).collect()}
    assert got == want


# Made-up bodies covering each branch, spacing and number formats.
BODIES = [
    '{"features": [1, 2.5, -3e2, 1e-7, true, false]}',
    ' \t\r\n{"features":[0]}\n ',
    '{"x": 1, "features": [1], "features": [2, 3]}',
    '{"Features": [1]}',
    '{"features": null}',
    '{"features": "[1, 2]"}',
    '{"features": {"a": 1}}',
    '{"features": [1, "2"]}',
    '{"features": [1, null]}',
    '{"features": [[1]]}',
    '{"features": [1e999]}',
    '{"features": [3.5e38]}',
    '{"features": [3.4e38]}',
    '{"features": []}',
    '[1, 2, 3]',
    '"features"',
    '{"features": [1, 2,]}',
    'not json',
    '',
]


def test_each_branch_on_made_up_bodies(spark):
    df = spark.createDataFrame(list(enumerate(BODIES)), "request_id bigint, payload string")
    got = {r["request_id"]: (r["parse_status"], r["status"], None if r["features"] is None else list(r["features"]))
           for r in parse_requests(df).collect()}
    assert got == {i: python_parse(b) for i, b in enumerate(BODIES)}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_answers_match_numpy_scores(spark, tables):
    tables_dir = data_dir(tables)
    _, idf, params = model_arrays(tables_dir)
    width = 5 + len(idf)
    log = pd.read_parquet(os.path.join(tables_dir, "score_requests.parquet"))
    first = log.sort_values("received_at").drop_duplicates("request_id")
    want = {}
    for r in first.itertuples(index=False):
        message, status, values = python_parse(r.payload)
        if values is not None and len(values) != width:
            message, status, values = "invalid feature vector", 500, None
        if values is None:
            want[r.request_id] = (status, None, message)
            continue
        x = np.asarray(values, dtype=np.float32).astype(np.float64)
        h = x
        for i, (w, b) in enumerate(params):
            h = w @ h + b
            if i < 3:
                h = np.maximum(h, 0.0)
        want[r.request_id] = (200, float(np.mean((h - x) ** 2)), None)
    got = {r["request_id"]: (r["status"], r["reconstruction_error"], r["error"])
           for r in requests.score_requests_batch(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for key, (status, error, message) in want.items():
        assert got[key][0] == status and got[key][2] == message, key
        if error is not None:
            assert got[key][1] == pytest.approx(error, rel=1e-9)


def python_statuses(tables_dir: str) -> pd.DataFrame:
    """Earliest copy of each request with the status the service gives it."""
    _, idf, _ = model_arrays(tables_dir)
    width = 5 + len(idf)
    log = pd.read_parquet(os.path.join(tables_dir, "score_requests.parquet"))
    first = log.sort_values("received_at").drop_duplicates("request_id").copy()

    def status(payload):
        _, code, values = python_parse(payload)
        if values is None:
            return code
        return 200 if len(values) == width else 500

    first["status"] = first["payload"].map(status)
    first["received_at"] = pd.to_datetime(first["received_at"], utc=True).dt.tz_localize(None)
    return first


def test_per_minute_stream_counts_match_the_log(spark):
    tables_dir = data_dir("sf0.001")
    first = python_statuses(tables_dir)
    want = Counter()
    for r in first.itertuples(index=False):
        want[(r.received_at.floor("min").to_pydatetime(), int(r.status))] += 1
    got = {(r["window_start"], r["status"]): r["requests"]
           for r in request_stream.request_status_per_minute_stream(spark, tables_dir).collect()}
    assert got == dict(want)


def test_daily_status_counts_match_the_log(spark):
    tables_dir = data_dir("sf0.001")
    first = python_statuses(tables_dir)
    want = Counter((r.received_at.date(), int(r.status)) for r in first.itertuples(index=False))
    got = {(r["day"], r["status"]): r["requests"] for r in requests.request_status_counts(spark, tables_dir).collect()}
    assert got == dict(want)


def python_errors(tables_dir: str, stage: str) -> pd.Series:
    """Error of each request that is answered with 200, by request id."""
    first = python_statuses(tables_dir)
    served = first[first["status"] == 200]
    h = x = np.array([python_parse(p)[2] for p in served["payload"]], dtype=np.float32).astype(np.float64)
    for i, (w, b) in enumerate(model_arrays(tables_dir, stage)[2]):
        h = h @ w.T + b
        h = np.maximum(h, 0.0) if i < 3 else h
    return pd.Series(((h - x) ** 2).mean(axis=1), index=served["request_id"])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_both_models_score_every_valid_request(spark, tables):
    tables_dir = data_dir(tables)
    rows = {r["request_id"]: r for r in requests.model_version_compare(spark, tables_dir).collect()}
    for stage in ("production", "staging"):
        want = python_errors(tables_dir, stage)
        assert {k: r[f"error_{stage}"] for k, r in rows.items()} == pytest.approx(want.to_dict())
        assert {k: r[f"flag_{stage}"] for k, r in rows.items()} == (want > threshold_of(tables_dir, stage)).astype(int).to_dict()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_hourly_flag_rates_match_the_log(spark, tables):
    tables_dir = data_dir(tables)
    hours = python_statuses(tables_dir).set_index("request_id")["received_at"].dt.floor("h")
    flagged = python_errors(tables_dir, "production") > threshold_of(tables_dir)
    want = {hour.to_pydatetime(): (len(g), g.sum(), g.mean()) for hour, g in flagged.groupby(hours.loc[flagged.index])}
    got = {r["hour_start"]: (r["scored"], r["flagged"], r["rate"])
           for r in request_stream.flag_rate_hourly_stream(spark, tables_dir).collect()}
    assert got == want


def test_text_after_the_json_value_is_malformed(spark):
    good = '{"features": [1, true]}'
    bodies = [good, f" {good}\n", f"{good} x", f"{good}{good}", f"{good}]", f"{good}, 5", "null}", "null", "", "[1], [2", "{"]
    rows = spark.createDataFrame(list(enumerate(bodies)), "request_id long, payload string")
    got = {r["request_id"]: (r["status"], r["parse_status"]) for r in parse_requests(rows).collect()}
    assert got == {i: (None, "ok") for i in (0, 1)} | {i: (400, "malformed JSON") for i in (2, 3, 4, 5, 6, 8, 9, 10)} | {
        7: (500, "request must be an object")}


def test_answers_from_a_model_uri(spark):
    tables = data_dir("sf0.001")
    rows = requests.serve_from_model_uri(spark, tables).collect()
    batch = {tuple(r) for r in requests.score_requests_batch(spark, tables).collect()}
    assert {tuple(r)[1:] for r in rows if r["source"] == "saved"} == batch
    assert {tuple(r)[1:] for r in rows if r["source"] == "missing"} == {(b[0], 500, None, "No model loaded") for b in batch}


def test_missing_model_tables_answer_no_model(spark, tmp_path):
    spark.read.parquet(f"{data_dir('sf0.001')}/score_requests.parquet").write.parquet(str(tmp_path / "score_requests.parquet"))
    assert {r["error"] for r in requests.score_requests_batch(spark, str(tmp_path)).collect()} == {"No model loaded"}


def test_a_model_that_is_too_large_ends_the_job(spark):
    t = Tables(spark, data_dir("sf0.001"))
    with pytest.raises(ModelTooLarge):
        load_version(t.model_versions(), t.model_terms(), t.model_layers(), max_bytes=1000)


def test_a_late_earlier_copy_moves_its_request(spark, tmp_path):
    """Copies that arrive in any order count once, at their earliest time. The bodies are made up for the test."""
    minute = lambda m: dt.datetime(2024, 1, 1, 0, m)
    arrivals = [[(1, minute(5)), (2, minute(1)), (2, minute(1))], [(1, minute(2)), (3, minute(1))], [(1, minute(4)), (3, minute(9))],
                [(2, minute(0)), (1, minute(2))]]
    landing = tmp_path / "tables" / "score_requests.parquet"
    for number, rows in enumerate(arrivals):
        part = spark.createDataFrame([(i, at, "{}") for i, at in rows], "request_id long, received_at timestamp, payload string")
        part.coalesce(1).write.mode("append").parquet(str(landing))
        newest = max(landing.glob("*.parquet"), key=lambda f: f.stat().st_mtime_ns)
        os.utime(newest, (1_700_000_000 + number, 1_700_000_000 + number))
        stream = lambda: request_stream.request_status_per_minute_stream(spark, str(tmp_path / "tables"), str(tmp_path / "out"), 1)
        if number == 1:
            assert {r["window_start"]: r["requests"] for r in stream().collect()} == {minute(1): 2, minute(2): 1}
    assert {r["window_start"]: r["requests"] for r in stream().collect()} == {minute(0): 1, minute(1): 1, minute(2): 1}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_requests_get_the_model_of_their_time(spark, tmp_path, tables):
    tables_dir = data_dir(tables)
    first = python_statuses(tables_dir).set_index("request_id")
    times = sorted(first["received_at"])
    registered = {"production": times[len(times) // 3], "staging": times[2 * len(times) // 3]}
    for name in ("score_requests", "model_terms", "model_layers"):
        os.symlink(os.path.join(tables_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    versions = pd.read_parquet(os.path.join(tables_dir, "model_versions.parquet"))
    versions["registered_at"] = versions["stage"].map(registered).dt.tz_localize("UTC").astype("datetime64[us, UTC]")
    versions.to_parquet(tmp_path / "model_versions.parquet")
    names = versions.set_index("stage")["model_version"]
    errors = {stage: python_errors(tables_dir, stage) for stage in registered}
    rows = requests.score_requests_as_of(spark, str(tmp_path)).collect()
    assert sorted(r["request_id"] for r in rows) == sorted(first.index)
    for r in rows:
        at = first["received_at"][r["request_id"]]
        stage = "staging" if at >= registered["staging"] else "production" if at >= registered["production"] else None
        assert r["model_version"] == (stage and names[stage])
        if stage is None:
            assert (r["status"], r["error"], r["prediction"]) == (500, "No model loaded", None)
            continue
        assert r["status"] == first["status"][r["request_id"]]
        if r["status"] == 200:
            error = errors[stage][r["request_id"]]
            assert r["reconstruction_error"] == pytest.approx(error)
            assert r["prediction"] == int(error > threshold_of(tables_dir, stage)) and r["error"] is None
        else:
            assert r["prediction"] is None and r["error"]
