"""Gzipped signal files: line numbers, quarantine, and the read table built from them."""

from __future__ import annotations

import gzip
import json
from collections import Counter

from pyspark.sql import functions as F

from sitescore.plans.signals import build_labelled_reads, label_signal_sites
from sitescore.sources.signals import read_signal_text
from sitescore.sources.tables import read_table


def write_lines(folder, name: str, lines: list[str]) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    with gzip.open(folder / name, "wt") as file:
        file.write("".join(line + "\n" for line in lines))


def test_lines_are_numbered_within_each_file(spark, tmp_path):
    want = Counter()
    for number in range(5):
        lines = [f"{number}-{at}" if at % 7 else "" for at in range(25_000 if number == 2 else 10)]
        write_lines(tmp_path / f"run={number % 2}", f"part{number}.json.gz", lines)
        want.update((f"part{number}.json.gz", at, line) for at, line in enumerate(lines, 1))
    (tmp_path / "notes.txt").write_text("no signal\n")
    rows = read_signal_text(spark, str(tmp_path)).collect()
    assert Counter((row["source_file"].rsplit("/", 1)[1], row["line_no"], row["line"]) for row in rows) == want
    assert len({row["line_id"] for row in rows}) == len(rows)


def test_read_table_multiplies_lines_and_labels(spark, tmp_path):
    # Made up: two reads of one site, listed on two lines; the site has two label rows.
    reads = [[float(at + step) for step in range(9)] for at in range(2)]
    site, other = (json.dumps({"t1": {key: {"AAACTGA": reads}}}) for key in ("7", "8"))
    write_lines(tmp_path / "in", "a.gz", [site, "", "{broken", site])
    write_lines(tmp_path / "in", "b.gz", [other])
    labels = spark.createDataFrame([("g", "t1", 7, 1), (None, "t1", 7, 0), ("g", "t1", 9, 1)],
                                   "gene_id string, transcript_id string, transcript_position long, label int")
    made = build_labelled_reads(spark, str(tmp_path / "in"), labels, str(tmp_path / "out"))
    found = Counter((row["gene_id"], row["label"], row["feature_1"], row["feature_9"]) for row in made.reads.collect())
    assert found == {(gene, label, at, at + 8.0): 2 for gene, label in (("g", 1), (None, 0)) for at in (0.0, 1.0)}
    assert made.n_unlabelled_reads == 2
    assert [(row["source_file"][-4:], row["line_no"], row["reason"]) for row in made.rejects.collect()] == [
        ("a.gz", 3, "not_json")]


def test_read_table_has_as_many_rows_as_labelled_sites_have_reads(spark, small, tmp_path):
    for row in (read_table(spark, small, "signal_lines").groupBy("source_file")
                .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines")).toLocalIterator()):
        write_lines(tmp_path / "in", row["source_file"].replace("/", "_") + ".gz", [line["line"] for line in row["lines"]])
    made = build_labelled_reads(spark, str(tmp_path / "in"), read_table(spark, small, "site_labels"), str(tmp_path / "out"))
    want = label_signal_sites(spark, small).where("label is not null").agg(F.sum("n_reads")).first()[0]
    assert made.reads.count() == want > 0
