"""Signal ingest and the queries built on it, checked against a plain-Python parser.

The parser below reads every line of the stored signal table with Python's own JSON
reader, applies the same validity rules one by one, and takes the means in a loop. Its
rows are then joined with the label and read tables in DuckDB to give the expected
output of the labelling, stage-count and cross-check queries.
"""

from __future__ import annotations

import json
import math
import os
import re

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from sitescore.plans import signals

N_VALUES = 9
# JSON white space plus the other ASCII blanks; a line of only these is skipped.
_NOT_BLANK = re.compile(r"[^ \t\n\x0b\f\r]")
_INTEGER = re.compile(r"-?[0-9]+")


class _Invalid(Exception):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Invalid("duplicate_key")
    return dict(pairs)


def _nan_only(token):
    if token == "NaN":
        return float("nan")
    raise _Invalid("not_json")


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _parse(line: str) -> list[tuple]:
    """Site records of one non-blank line, or ``_Invalid`` when any rule fails."""
    try:
        doc = json.loads(line, object_pairs_hook=_no_repeats, parse_constant=_nan_only)
    except ValueError as e:
        raise _Invalid("not_json") from e
    if not isinstance(doc, dict) or not doc:
        raise _Invalid("bad_shape")
    out = []
    for tid, positions in doc.items():
        if not isinstance(positions, dict) or not positions:
            raise _Invalid("bad_shape")
        for pos, kmers in positions.items():
            if not _INTEGER.fullmatch(pos) or not -2**63 <= int(pos) < 2**63:
                raise _Invalid("bad_position")
            if not isinstance(kmers, dict) or not kmers:
                raise _Invalid("bad_shape")
            for kmer, reads in kmers.items():
                if not isinstance(reads, list) or not reads:
                    raise _Invalid("no_reads")
                sums = [0.0] * N_VALUES
                for r in reads:
                    if (not isinstance(r, list) or len(r) != N_VALUES
                            or not all(_is_number(v) for v in r)):
                        raise _Invalid("bad_width")
                    sums = [a + float(b) for a, b in zip(sums, r)]
                out.append((tid, int(pos), kmer, len(reads), *[s / len(reads) for s in sums]))
    return out


def _brute_force(folder: str):
    lines = pd.read_parquet(os.path.join(folder, "signal_lines.parquet"))
    rows, rejected, blank = [], set(), set()
    for line_id, text in zip(lines["line_id"], lines["line"]):
        if text is None or not _NOT_BLANK.search(text):
            blank.add(int(line_id))
            continue
        try:
            recs = _parse(text)
        except (_Invalid, RecursionError):
            rejected.add(int(line_id))
            continue
        rows.extend((int(line_id), *r) for r in recs)
    cols = ["line_id", "transcript_id", "transcript_position", "sequence", "n_reads"] + [
        f"feature_{i}" for i in range(1, 10)]
    return pd.DataFrame(rows, columns=cols), rejected, blank, len(lines)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def expected(folder):
    return _brute_force(folder)


@pytest.fixture(scope="module")
def duck(folder, expected):
    con = duckdb.connect()
    # Built from Python lists, Arrow keeps NaN as a value; from pandas it would turn null.
    rows = expected[0]
    con.register("site_rows", pa.table({c: rows[c].tolist() for c in rows.columns}))
    for t in ("site_labels", "labelled_reads"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def _same_rows(got, want):
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=repr)
    w = sorted((tuple(_norm(x) for x in r) for r in want), key=repr)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-6, abs=1e-6), (a, b)
            else:
                assert x == y, (a, b)


def test_rejected_lines_match(spark, folder, expected):
    got = {r.line_id for r in signals.signal_line_rejects(spark, folder).collect()}
    assert got == expected[1]


def test_site_rows_match(spark, folder, expected):
    got = signals.parsed_signal_sites(spark, folder).collect()
    want = expected[0].itertuples(index=False, name=None)
    _same_rows([tuple(r) for r in got], list(want))


LABEL_JOIN = """
SELECT s.*, l.gene_id, l.label
FROM site_rows s LEFT JOIN site_labels l
  ON s.transcript_id = l.transcript_id AND s.transcript_position = l.transcript_position
"""


def test_labelled_sites_match(spark, folder, duck):
    got = signals.label_signal_sites(spark, folder)
    cur = duck.execute(LABEL_JOIN)
    assert got.columns == [d[0] for d in cur.description]
    _same_rows([tuple(r) for r in got.collect()], cur.fetchall())


@pytest.mark.parametrize("label", [0, 1])
def test_sites_of_class_match(spark, folder, duck, label):
    got = signals.sites_of_class(spark, folder, label=label).collect()
    want = duck.execute(f"SELECT * FROM ({LABEL_JOIN}) WHERE label = {label}").fetchall()
    _same_rows([tuple(r) for r in got], want)


def test_stage_counts_match(spark, folder, expected, duck):
    rows, rejected, blank, n_lines = expected
    valid = len(set(rows["line_id"]))
    labelled = duck.execute(f"SELECT count(*), count(*) FILTER (WHERE label IS NULL) "
                            f"FROM ({LABEL_JOIN})").fetchone()
    want = {
        "lines": n_lines, "blank_lines": len(blank), "rejected_lines": len(rejected),
        "valid_lines": valid, "site_rows": len(rows),
        "distinct_sites": len(rows[["transcript_id", "transcript_position"]].drop_duplicates()),
        "label_rows": duck.execute("SELECT count(*) FROM site_labels").fetchone()[0],
        "labelled_rows": labelled[0], "unlabelled_rows": labelled[1],
    }
    got = {r.stage: r.n_rows for r in signals.stage_counts(spark, folder).collect()}
    assert got == want


CROSS_CHECK = """
WITH sig AS (
  SELECT transcript_id, transcript_position, sum(n_reads) AS signal_reads,
         sum(feature_6 * n_reads) / sum(n_reads) AS f6
  FROM site_rows GROUP BY 1, 2),
tab AS (
  SELECT transcript_id, transcript_position, count(*) AS table_reads,
         avg(CASE WHEN isnan(feature_6) THEN NULL ELSE feature_6 END) AS f6
  FROM labelled_reads GROUP BY 1, 2)
SELECT coalesce(sig.transcript_id, tab.transcript_id) AS transcript_id,
       coalesce(sig.transcript_position, tab.transcript_position) AS transcript_position,
       CAST(sig.signal_reads AS BIGINT) AS signal_reads, tab.table_reads,
       CASE WHEN sig.f6 IS NULL OR tab.f6 IS NULL OR isnan(sig.f6) OR isnan(tab.f6) THEN NULL
            ELSE sig.f6 - tab.f6 END AS diff_feature_6
FROM sig FULL OUTER JOIN tab
  ON sig.transcript_id = tab.transcript_id AND sig.transcript_position = tab.transcript_position
"""


def test_signal_vs_label_reads_match(spark, folder, duck):
    got = signals.signal_vs_label_reads(spark, folder)
    cur = duck.execute(CROSS_CHECK)
    assert got.columns == [d[0] for d in cur.description]
    _same_rows([tuple(r) for r in got.collect()], cur.fetchall())
