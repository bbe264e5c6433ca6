"""Signal-line validation and per-record means on hand-written lines."""

from __future__ import annotations

import pytest

from sitescore.plans import signals
from sitescore.sources.signals import classify_lines, rejected_lines, site_rows

GOOD = '{"T1":{"10":{"AAGACCA":[[1,2,3,4,5,6,7,8,9],[3,4,5,6,7,8,9,10,11]]}}}'
# Deliberately broken lines, made up for the test.
CASES = [
    ('{"T1":{"10":{"AAG":[[1,2,3,4,5,6,7,8,9]', "not_json"),
    (GOOD + " more", "not_json"),
    (GOOD + GOOD, "not_json"),
    (GOOD + "}", "not_json"),
    (GOOD.replace('"', "'"), "not_json"),
    (GOOD.replace("[[1,", "[[Infinity,"), "not_json"),
    (GOOD.replace("[[1,", "[[+INF,"), "not_json"),
    ('{"T1":{"10":{"AAG":[["1",2,3,4,5,6,7,8,9]]}}}', "bad_shape"),
    ('{"T1":{"10":{"AAG":[["NaN",2,3,4,5,6,7,8,9]]}}}', "bad_shape"),
    ('{"T1":{"10":{"AAG":[[null,2,3,4,5,6,7,8,9]]}}}', "bad_shape"),
    ('[1,2,3]', "bad_shape"),
    ('{"T1":{"x":{"AAG":[[1,2,3,4,5,6,7,8,9]]}}}', "bad_position"),
    ('{"T1":{"10":{"AAG":[[1,2,3,4,5,6,7,8,9]]},"10":{"AAG":[[1,2,3,4,5,6,7,8,9]]}}}',
     "duplicate_key"),
    ('{"T1":{"10":{"AAG":[]}}}', "no_reads"),
    ('{"T1":{"10":{"AAG":[[1,2,3,4,5,6,7,8]]}}}', "bad_width"),
]


def _lines(spark, texts):
    rows = [(i, "f.json.gz", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, source_file string, line_no long, line string")


def test_good_line_gives_column_means_and_blank_lines_are_skipped(spark):
    c = classify_lines(_lines(spark, [GOOD, "", "\t ", GOOD]))
    rows = site_rows(c).orderBy("line_id").collect()
    assert len(rows) == 2  # a repeated line gives its own row
    r = rows[0]
    assert (r.transcript_id, r.transcript_position, r.sequence, r.n_reads) == ("T1", 10, "AAGACCA", 2)
    assert [r[f"feature_{i}"] for i in range(1, 10)] == [float(v) for v in range(2, 11)]
    assert rejected_lines(c).count() == 0


@pytest.mark.parametrize("text,reason", CASES)
def test_first_failing_rule_is_reported(spark, text, reason):
    c = classify_lines(_lines(spark, [text]))
    got = rejected_lines(c).collect()
    assert [r.reason for r in got] == [reason]
    assert site_rows(c).count() == 0


def test_nan_propagates_and_two_positions_give_two_rows(spark):
    text = ('{"T2":{"5":{"CCC":[[NaN,1,1,1,1,1,1,1,1],[1,1,1,1,1,1,1,1,1]]},'
            '"7":{"GGG":[[2,2,2,2,2,2,2,2,2]]}}}')
    rows = {r.transcript_position: r for r in site_rows(classify_lines(_lines(spark, [text])))
            .collect()}
    assert set(rows) == {5, 7}
    assert rows[5].feature_1 != rows[5].feature_1  # NaN
    assert rows[5].feature_2 == 1.0 and rows[7].feature_9 == 2.0


def test_every_nonblank_line_lands_exactly_once(spark, medium):
    from sitescore.plans.signals import signal_lines
    lines = signal_lines(spark, medium)
    c = classify_lines(lines)
    valid_ids = {r[0] for r in site_rows(c).select("line_id").distinct().collect()}
    rejected = {r[0] for r in rejected_lines(c).select("line_id").collect()}
    blank = {r[0] for r in c.where("blank").select("line_id").collect()}
    all_ids = {r[0] for r in lines.select("line_id").collect()}
    assert not valid_ids & rejected
    assert valid_ids | rejected | blank == all_ids


def test_stage_counts_obey_their_laws(spark, medium):
    got = {r["stage"]: r["n_rows"] for r in signals.stage_counts(spark, medium).collect()}
    assert list(got) == ["lines", "blank_lines", "rejected_lines", "valid_lines", "site_rows",
                         "distinct_sites", "label_rows", "labelled_rows", "unlabelled_rows"]
    assert got["lines"] == got["blank_lines"] + got["rejected_lines"] + got["valid_lines"]
    assert got["labelled_rows"] >= got["site_rows"]
    assert got["rejected_lines"] == signals.signal_line_rejects(spark, medium).count()
    assert got["site_rows"] == signals.ingest_signal_lines(spark, medium).count()


def test_a_line_of_the_right_shape_is_parsed_once(spark):
    good = '{"T":{"1":{"ACGTA":[[1,2,3,4,5,6,7,8,9]]}}}'
    # Made up for this test: damaged lines, some with a whole record at the start.
    lines = [good, good + " x", good + good, good + ",", '{"T":{"1":4}}', '{"T":{"1":4}} y', "{}],[{}", "[]"]
    frame = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    classified = classify_lines(frame)
    assert [row.reason for row in classified.orderBy("line_id").collect()] == [
        None, "not_json", "not_json", "not_json", "bad_shape", "not_json", "not_json", "bad_shape"]
    generated = [line for line in classified._jdf.queryExecution().optimizedPlan().toString().split("\n")
                 if "Generate" in line or "inline" in line]
    assert generated and all(line.count("from_json") <= 1 for line in generated)
