"""Balanced shards, and the manifest's hash tree, against plain versions."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from sitescore.llm import manifest, sharding


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_shards_are_ranges_of_nearly_equal_size(odd_documents, odd_rows):
    sized = sharding.text_sizes(odd_documents).withColumns({"part": F.lit("x"), "slot": F.lit("y")})
    rows = sharding.balance(sized, "doc_id", "size", "text_crc32", shards=4).collect()
    want = Counter((name, len((text or "").encode()) + 16, zlib.crc32((text or "").encode()))
                   for name, text in odd_rows)
    assert Counter((row["doc_id"], row["size"], row["text_crc32"]) for row in rows) == want
    assert {row["part"] for row in rows} == {"x"}
    rows.sort(key=lambda row: (row["shard"], row["slot"]))
    keys = [(row["doc_id"] is not None, row["doc_id"], row["size"], row["text_crc32"]) for row in rows]
    assert keys == sorted(keys)
    held = defaultdict(list)
    for row in rows:
        held[row["shard"]].append(row)
    assert all([row["slot"] for row in shard] == list(range(len(shard))) for shard in held.values())


def test_shards_differ_by_at_most_a_row(spark):
    # A third of the rows are equal, ids and sizes included.
    sized = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("doc_id"),
                                     F.when(F.col("id") % 3 == 0, 50).otherwise(F.col("id") % 90 + 1).alias("size"))
    rows = sharding.balance(sized, "doc_id", shards=40).groupBy("shard").agg(F.sum("size").alias("size")).collect()
    assert len(rows) == 40
    sizes = [row["size"] for row in rows]
    assert max(sizes) - min(sizes) <= 2 * 90


def test_no_rows_give_no_shards(no_documents):
    assert sharding.balance(sharding.text_sizes(no_documents), "doc_id").count() == 0


def test_shards_are_written_as_folders(spark, odd_documents, tmp_path):
    dealt = sharding.balance(odd_documents.withColumn("size", F.lit(1)), "doc_id", shards=3)
    sharding.write_shards(dealt, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards" / "shard=1")).drop("slot").columns == [
        "doc_id", "text", "kind", "length", "shingles", "size"]


def plain_tree(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf the other digests of its run on every level."""
    siblings, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for leaf, place in enumerate(places):
            start = place - place % 8
            siblings[leaf] += digests[start:place] + digests[place + 1:start + 8]
            places[leaf] = place // 8
        digests = [digest("".join(digests[at:at + 8])) for at in range(0, len(digests), 8)]
    return digests[0], siblings


def check_manifest(spark, rows: list[tuple], height: int = manifest.HEIGHT) -> None:
    """``rows`` has id, language and digest; every third row is changed afterwards."""
    rows = [(*row, digest("changed") if at % 3 == 0 else row[2]) for at, row in enumerate(rows)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, claimed string")
    found = Counter((row["doc_id"], row["leaf"], row["subroot"], row["root"], row["proof_sha256"],
                     row["folded_root"] == row["root"]) for row in manifest.prove(frame, height).collect())
    by_language = defaultdict(list)
    for row in rows:
        by_language[row[1]].append(row)
    trees = []
    for _, own in sorted(by_language.items(), key=lambda item: (item[0] is not None, (item[0] or "").encode())):
        own.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[2]))
        trees.append((own, *plain_tree([row[2] for row in own])))
    root, above = plain_tree([subroot for _, subroot, _ in trees])
    want = Counter()
    for (own, subroot, proofs), outer in zip(trees, above):
        for row, proof in zip(own, proofs):
            want[row[0], row[2], subroot, root, digest("".join(proof + outer)), row[2] == row[3]] += 1
    assert found == want


def test_manifest_of_small_languages(spark):
    sizes = {None: 9, "": 1, "de": 8, "z": 64, "é": 65, "日本": 2}
    check_manifest(spark, [(number, name, digest(f"{name}{number}")) for name, size in sizes.items()
                           for number in range(size)])
    check_manifest(spark, [(5, "en", digest("alone"))])


def test_manifest_with_repeated_and_missing_ids(spark):
    check_manifest(spark, [(None, "en", digest(str(at))) for at in range(5)]
                   + [(7, "en", digest(str(at % 2))) for at in range(0, 24, 3)])


def test_manifest_over_several_layers_of_blocks(spark):
    # Small blocks make this small table as deep as a large dataset.
    sizes = {"a": 700, "b": 3, "c": 65}
    check_manifest(spark, [(number, name, digest(f"{name}{number}")) for name, size in sizes.items()
                           for number in range(size)], height=1)


def test_manifest_without_rows(spark):
    assert manifest.prove(spark.createDataFrame([], "doc_id long, lang string, leaf string, claimed string")
                          ).count() == 0


def test_row_digest_tells_nulls_from_texts(spark):
    [row] = spark.sql("select 5 a, cast(null as string) b, '-' c, 'é' d").select(
        manifest.row_digest(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("found")).collect()
    assert row["found"] == digest("1:5-1:-2:é")
