"""Concatenate-and-cut packing of documents into training sequences.

All documents, each followed by an end token, form one stream of tokens that
is cut every ``sequence_tokens`` tokens; only the very last sequence is short.

1. Each partition encodes its documents, numbers their tokens from its own
   start and writes them to a scratch table.
2. The partition totals (one small row per partition) become offsets.
3. Each document then knows its place in the stream, and is cut wherever a
   sequence ends.  A piece records the document, its first token there, the
   sequence and the place in it.

No row moves between partitions, so a hot source or key has no effect, and
the written table fixes the order of documents for both passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.encoding import load_encoder
from starforge.session import scratch_folder

#: Characters of text encoded in one call.
CALL_CHARS = 1 << 20


def _calls(texts: list[str]) -> Iterator[slice]:
    start, held = 0, 0
    for i, t in enumerate(texts):
        held += len(t)
        if held >= CALL_CHARS:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def encode_partitions(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write every document's ids, with the end token, and return the stored table.

    Columns: ``doc_id``, ``part`` (the partition that encoded it), ``start``
    (tokens before it in that partition), ``n_tokens`` and ``ids`` (unsigned
    32-bit, little-endian).
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key_type = rows.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "part", "start", "n_tokens", "ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = load_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for call in _calls(texts):
                ids = [x.tobytes() + end for x in encoder.ids(texts[call])]
                sizes = [len(x) // 4 for x in ids]
                starts = list(accumulate(sizes, initial=at))[:-1]
                at += sum(sizes)
                keys = batch.column("doc_id").slice(call.start, len(ids))
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())], names=names)

    folder = scratch_folder(docs.sparkSession, "packing")
    (rows.mapInArrow(encode, f"doc_id {key_type}, part int, start long, n_tokens long, ids binary")
     .write.option("compression", "zstd").parquet(folder))
    return docs.sparkSession.read.parquet(folder)


def pack(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of ``sequence_tokens``.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before the piece), ``length``, ``ids`` (unsigned 32-bit, little-endian),
    ``doc_tokens`` (with the end token), ``sequence_id`` and ``offset`` (the
    piece's place in its sequence).  Every token lies in exactly one piece.

    A null text is an empty one and still has its end token.  Null and
    repeated keys are kept as they came, each row packed on its own; other
    columns are ignored.  An empty table gives no pieces.
    """
    stored = encode_partitions(docs, tokenizer_path, end_id)
    # One row per partition: bounded by the partitioning, not by the documents.
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    before = accumulate((r["n"] for r in totals), initial=0)
    bases = docs.sparkSession.createDataFrame(
        [(r["part"], b) for r, b in zip(totals, before)], "part int, base long")
    width = F.lit(sequence_tokens).cast("long")
    placed = (stored.join(F.broadcast(bases), "part")
              .withColumn("first", F.col("base") + F.col("start"))
              .withColumn("last", F.col("first") + F.col("n_tokens") - 1))
    pieces = placed.withColumn("sequence_id", F.explode(F.sequence(
        F.floor(F.col("first") / width), F.floor(F.col("last") / width))))
    from_token = F.greatest("first", F.col("sequence_id") * width)
    to_token = F.least(F.col("last") + 1, (F.col("sequence_id") + 1) * width)
    return pieces.select(
        "doc_id",
        (from_token - F.col("first")).alias("start"),
        (to_token - from_token).alias("length"),
        F.substring("ids", ((from_token - F.col("first")) * 4 + 1).cast("int"),
                    ((to_token - from_token) * 4).cast("int")).alias("ids"),
        F.col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        (from_token - F.col("sequence_id") * width).alias("offset"))


def sequences(pieces: DataFrame) -> DataFrame:
    """Join the pieces of each sequence: ``sequence_id``, ``n_tokens``, ``ids``.

    A sequence has at most as many pieces as tokens, so each group is small.
    """
    joined = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    empty = F.lit(b"")
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(joined, empty, lambda acc, x: F.concat(acc, x["ids"])).alias("ids"))
