"""Token files: documents as compressed token ids, in key order.

``write_token_files`` sorts documents by key, encodes them and writes shards
of about ``shard_tokens`` tokens, each with its own Re-Pair grammar.  A shard
is one row of a Parquet table (so Spark's committer and file systems apply)
with these columns:

==============  =============================================================
part, shard     the partition and the shard's number in it; their order is the
                order of documents
start           tokens of that partition before the shard
n_tokens        tokens of the shard
doc_ids         its documents' keys
doc_tokens      and their numbers of tokens
first_rule      symbols below this are token ids
rules           pairs of symbols, one per rule, unsigned 16-bit
lengths         tokens that each rule expands to, unsigned 32-bit
symbols         the shard's text in symbols, unsigned 16-bit
==============  =============================================================

All numbers are little-endian.  ``read_documents`` gives whole documents,
``read_range`` any range of one shard's tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.encoding import load_encoder
from starforge.llm.repair import Decoder, Grammar, compress

#: Tokens of one shard (about); a longer document is a shard of its own.
SHARD_TOKENS = 1 << 20

#: Texts encoded in one call.
_CALL = 128


def _shard(part: int, number: int, start: int, keys: list, ids: list[np.ndarray], first_rule: int,
           key_type: pa.DataType) -> pa.RecordBatch:
    g = compress(np.concatenate(ids), first_rule)
    one = lambda x, kind: pa.array([x], kind)
    return pa.RecordBatch.from_arrays(
        [one(part, pa.int32()), one(number, pa.int32()), one(start, pa.int64()),
         one(sum(map(len, ids)), pa.int64()), one(keys, pa.list_(key_type)),
         one([len(x) for x in ids], pa.list_(pa.int64())), one(first_rule, pa.int32()),
         one(g.rules.astype("<u2").tobytes(), pa.binary()), one(g.lengths.astype("<u4").tobytes(), pa.binary()),
         one(g.symbols.astype("<u2").tobytes(), pa.binary())],
        names=["part", "shard", "start", "n_tokens", "doc_ids", "doc_tokens", "first_rule", "rules", "lengths",
               "symbols"])


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Write ``docs`` (``doc_id``, ``text``) to a new ``folder`` in ascending key order.

    ``end_id`` follows each document; the vocabulary must be below 65,536 ids.
    A null text is an empty one.  Null keys come first and repeated keys stay
    separate documents, in the order of their texts.  Other columns are
    ignored, and an empty table gives an empty file.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key_type = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = load_encoder(tokenizer_path), TaskContext.get().partitionId()
        first_rule = max(encoder.library.get_vocab_size(with_added_tokens=True), end_id + 1)
        keys: list = []
        ids: list[np.ndarray] = []
        held = number = start = 0
        kind = None
        for batch in batches:
            kind = batch.column("doc_id").type
            for at in range(0, batch.num_rows, _CALL):
                some = batch.slice(at, _CALL)
                for key, found in zip(some.column("doc_id").to_pylist(),
                                      encoder.ids(some.column("text").to_pylist())):
                    if held and held + len(found) >= shard_tokens:
                        yield _shard(part, number, start, keys, ids, first_rule, kind)
                        keys, ids, number, start, held = [], [], number + 1, start + held, 0
                    keys.append(key)
                    ids.append(np.append(found, end_id).astype(np.uint16))
                    held += len(found) + 1
        if keys:
            yield _shard(part, number, start, keys, ids, first_rule, kind)

    (rows.repartitionByRange(F.col("doc_id").asc_nulls_first())
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
     .mapInArrow(encode, "part int, shard int, start long, n_tokens long, "
                         f"doc_ids array<{key_type}>, doc_tokens array<long>, first_rule int, "
                         "rules binary, lengths binary, symbols binary")
     .write.option("compression", "zstd").parquet(folder))


def open_shard(row: dict) -> Decoder:
    """The decoder of one shard's row."""
    return Decoder(Grammar(row["first_rule"], np.frombuffer(row["rules"], "<u2").reshape(-1, 2),
                           np.frombuffer(row["lengths"], "<u4").astype(np.int64),
                           np.frombuffer(row["symbols"], "<u2")))


def read_range(row: dict, start: int, stop: int) -> np.ndarray:
    """Tokens ``start`` to ``stop`` of a shard's row, without decoding the rest."""
    return open_shard(row).read(start, stop)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a folder: ``doc_id``, ``start`` (tokens of all documents before
    it), ``n_tokens`` and ``ids`` (unsigned 32-bit, little-endian)."""
    stored = spark.read.parquet(folder)
    key_type = stored.schema["doc_ids"].dataType.elementType.simpleString()
    # One row per partition: bounded by the partitioning, not by the documents.
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    bases = dict(zip((r["part"] for r in totals), accumulate((r["n"] for r in totals), initial=0)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = batch.column("doc_ids").type.value_type
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                decoder, at = open_shard(row), 0
                for first in range(0, len(row["doc_ids"]), _CALL):
                    keys, sizes = (row[k][first:first + _CALL] for k in ("doc_ids", "doc_tokens"))
                    ends = list(accumulate(sizes, initial=0))
                    ids = decoder.read(at, at + ends[-1]).astype("<u4")
                    starts = [bases[row["part"]] + row["start"] + at + x for x in ends[:-1]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, kind), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()),
                         pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])
                    at += ends[-1]

    return stored.mapInArrow(decode, f"doc_id {key_type}, start long, n_tokens long, ids binary")
