"""Late-read audit: arrival order is (file name, row in file); checked by brute force."""

from __future__ import annotations

import datetime as dt
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sitescore.plans import arrivals
from sitescore.schema import RAW_FEATURES
from sitescore.sources.models import SavedModel, save_models


def _brute_force(files: list[list[tuple]]) -> dict:
    """Walk the rows in stored order, keeping each sample's latest read time so far."""
    latest: dict = {}
    stats: dict = {}
    for rows in files:
        for sample, when in rows:
            s = stats.setdefault(sample, [0, []])
            s[0] += 1
            before = latest.get(sample)
            if when is not None and before is not None and before > when:
                s[1].append((before - when).total_seconds())
            if when is not None and (before is None or when > before):
                latest[sample] = when
    out = {}
    for sample, (n, lags) in stats.items():
        out[sample] = (n, len(lags), len(lags) / n,
                       sum(lags) / len(lags) / 3600.0 if lags else None,
                       max(lags) / 3600.0 if lags else None)
    return out


def _write(base: str, files: list[list[tuple]]) -> None:
    folder = os.path.join(base, "sample_reads.parquet")
    os.makedirs(folder)
    schema = pa.schema([("sample_id", pa.int64()), ("read_time", pa.timestamp("us"))])
    for i, rows in enumerate(files):
        table = pa.table({"sample_id": [r[0] for r in rows],
                          "read_time": [r[1] for r in rows]}, schema=schema)
        # Small row groups so one file spans several groups and may be split.
        pq.write_table(table, os.path.join(folder, f"part-{i:05d}.parquet"),
                       row_group_size=2)


def _collect(df) -> dict:
    return {r["sample_id"]: (r["n_reads"], r["n_late"], r["late_fraction"],
                             r["mean_lag_hours"], r["max_lag_hours"])
            for r in df.collect()}


def _close(a: dict, b: dict) -> None:
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            assert (x is None and y is None) or x == pytest.approx(y, rel=1e-9), (k, a[k], b[k])


def test_audit_matches_brute_force_over_several_files(spark, tmp_out):
    t = dt.datetime(2024, 1, 1)
    h = dt.timedelta(hours=1)
    files = [
        # Sample 1 is in order, then a read two hours behind, then a tie (not late).
        [(1, t), (1, t + 3 * h), (2, t + 5 * h), (1, t + h), (1, t + 3 * h), (2, t)],
        # Later file: sample 1 falls behind reads of the first file; a null time and a
        # null sample are kept and counted, never late.
        [(1, t + 2 * h), (None, t), (2, None), (None, t - h), (3, t), (1, t + 4 * h)],
        # A file that holds only one late read of sample 3 and a repeated row.
        [(3, t - 30 * dt.timedelta(minutes=1)), (3, t - 30 * dt.timedelta(minutes=1))],
    ]
    _write(tmp_out, files)
    got = _collect(arrivals.late_read_audit(spark, tmp_out))
    _close(got, _brute_force(files))
    assert got[1][1] == 2 and got[3][1] == 2


def test_audit_matches_brute_force_on_sample_reads(spark, medium):
    path = os.path.join(medium, "sample_reads.parquet")
    table = pq.read_table(path, columns=["sample_id", "read_time"])
    rows = list(zip(table.column("sample_id").to_pylist(),
                    table.column("read_time").to_pylist()))
    got = _collect(arrivals.late_read_audit(spark, medium))
    _close(got, _brute_force([rows]))


def test_audit_matches_brute_force_on_odd_tables(spark, data_root):
    # The odd tables carry null ids and times, repeated rows and repeated keys.
    base = os.path.join(data_root, "odd")
    path = os.path.join(base, "sample_reads.parquet")
    names = ([os.path.join(path, n) for n in sorted(os.listdir(path)) if n.endswith(".parquet")]
             if os.path.isdir(path) else [path])
    files = []
    for name in names:
        table = pq.read_table(name, columns=["sample_id", "read_time"])
        files.append(list(zip(table.column("sample_id").to_pylist(),
                              table.column("read_time").to_pylist())))
    got = _collect(arrivals.late_read_audit(spark, base))
    _close(got, _brute_force(files))


def test_resumed_scoring_takes_many_files_to_a_job(spark, tmp_path, monkeypatch):
    # Made-up lines, one to a file, and a made-up model.
    lines = [(i, f"{i}.json.gz", 1, json.dumps({"T": {str(i): {"GGACT": [[float(i)] * 9]}}})) for i in range(6)]
    spark.createDataFrame(lines, "line_id long, source_file string, line_no long, line string") \
        .write.parquet(f"{tmp_path}/signal_lines.parquet")
    model = SavedModel(model_id=1, model_name="made_up", kind="rbf_svm", features=list(RAW_FEATURES), intercept=0.1,
                       threshold=0.5, gamma=0.1, platt_a=-1.0, platt_b=0.0, dual_coef=np.ones(1),
                       vectors=np.zeros((1, 9)), deployed=True)
    save_models(spark, [model], str(tmp_path))
    jobs, classify = [], arrivals.classify_lines
    monkeypatch.setattr(arrivals, "classify_lines", lambda rows: jobs.append(1) or classify(rows))
    scores = arrivals.resume_signal_scoring(spark, str(tmp_path)).collect()
    assert sorted(r["line_id"] for r in scores) == list(range(6))
    assert len(jobs) == 2  # the first file, and all others
