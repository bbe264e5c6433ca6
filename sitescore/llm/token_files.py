"""Token ids as flat binary files with 64-bit document offsets, read through memory maps.

A folder holds one shard per task, in ascending document order:

* ``kind=ids/part-N``: the ids of the shard's documents, unsigned little-endian integers of
  16 bits if every id of the vocabulary fits in them, else of 32;
* ``kind=index/part-N``: little-endian signed 64-bit integers: the document ids, then where
  each document begins in the shard, then the shard's length (both counted in ids).

Where a shard begins in the whole corpus is the prefix sum of the lengths before it.

Spark's text writer makes the files, so they can lie in any store that Spark writes to, and
a task that is run again leaves no partial file. It ends each row with a separator: here one
zero byte, which is the last byte of each document's end id 0 and of the shard's length.
"""

from __future__ import annotations

import zlib
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitescore.llm.segments import library_memory
from sitescore.llm.text import chunks, map_arrow

#: Stands for a null document id in the index.
NO_ID = -1 << 63


def id_width(path: str) -> str:
    """The narrowest unsigned integer that holds every id of a tokenizer file."""
    return "<u2" if Tokenizer.from_file(path).get_vocab_size() <= 1 << 16 else "<u4"


def _encode_shard(batches, path: str, width: str):
    memory = library_memory(path, width)
    size = np.dtype(width).itemsize
    names, lengths = [], []
    for rows, texts in chunks(batches):
        ids = memory(texts.to_pylist())
        seen = sum(map(len, names))
        names.append(rows.column("doc_id").cast(pa.int64()).fill_null(NO_ID)
                     .to_numpy(zero_copy_only=False))
        lengths += [len(x) // size + 1 for x in ids]
        # The end id 0 is ``size`` zero bytes, the last of which is the row's separator.
        yield _rows("ids", seen, [x + bytes(size - 1) for x in ids])
    if names:
        starts = np.concatenate([[0], np.cumsum(lengths)]).astype("<i8")
        index = np.concatenate([*names, starts]).astype("<i8").tobytes()
        yield _rows("index", 0, [index[:-1]])


def _rows(kind: str, first: int, values: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([kind] * len(values)), pa.array(range(first, first + len(values)), pa.int64()),
         pa.array(values, pa.binary())], ["kind", "place", "value"])


def write_token_files(documents: DataFrame, tokenizer: str, folder: str) -> None:
    """Encode every whole text, append id 0, and write the shards to a new ``folder``.

    ``tokenizer`` is a tokenizer file that every worker can open. Rows are ordered by
    ``doc_id``, nulls first; rows that share an id by a hash of their text. A null text is
    empty and leaves only the end id. Other columns are left out.
    """
    order = ["doc_id", F.xxhash64("text")]
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (documents.select("doc_id", "text")
            .repartitionByRange(parts, *order).sortWithinPartitions(*order))
    shards = map_arrow(rows, _encode_shard, "kind string, place long, value binary",
                       path=tokenizer, width=id_width(tokenizer))
    (shards.sortWithinPartitions("kind", "place")
     .select("kind", F.col("value").cast("string"))
     .write.partitionBy("kind").option("lineSep", "\0").option("compression", "none").text(folder))


def _map_file(path: str) -> str | None:
    """The local name of a file on a mounted file system; None for other stores."""
    url = urlparse(path)
    return unquote(url.path) if url.scheme in ("", "file") else None


def _shard_lengths(batches):
    for batch in batches:
        lengths = [int(np.frombuffer(x[-8:], "<i8")[0]) for x in batch.column("index").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("shard"), pa.array(lengths, pa.int64())], ["shard", "length"])


def _read_shards(batches, width: str):
    for batch in batches:
        for shard in batch.to_pylist():
            index = np.frombuffer(shard["index"], "<i8")
            names, starts = index[:len(index) // 2], index[len(index) // 2:]
            ids = (np.frombuffer(shard["content"], width) if shard["content"] is not None
                   else np.memmap(_map_file(shard["path"]), width, mode="r"))
            for first in range(0, len(names), 1000):
                cuts = starts[first:first + 1001]
                own = [ids[a:b].astype("<u4").tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[first:first + 1000], mask=names[first:first + 1000] == NO_ID),
                     pa.array(cuts[:-1] + shard["base"]), pa.array(np.diff(cuts)),
                     pa.array([zlib.crc32(x) for x in own], pa.int64()), pa.array(own, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])


def read_token_files(spark: SparkSession, folder: str, width: str) -> DataFrame:
    """Read the shards of ``folder`` back, one row per document.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with the end
    id), ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and ``ids`` (those
    bytes). Shards on a mounted file system are memory-mapped by the task that reads them;
    from another store Spark fetches them. A folder without documents gives no rows.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .withColumn("shard", F.regexp_extract("path", r"part-(\d+)", 1).cast("int")))
    index = (files.where(F.col("path").contains("/kind=index/"))
             .select("shard", F.col("content").alias("index")))
    sizes = map_arrow(index, _shard_lengths, "shard int, length long")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("shard", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("base"))
    mapped = _map_file(folder) is not None
    ids = files.where(F.col("path").contains("/kind=ids/")).select(
        "shard", "path", (F.lit(None).cast("binary") if mapped else F.col("content")).alias("content"))
    return map_arrow(ids.join(index, "shard").join(bases, "shard"), _read_shards,
                     "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary", width=width)
