"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

1. A text's fingerprint has a bit set where over half of its shingles' hashes
   have it.  Equal fingerprints are reduced to one before any comparison, so a
   large group of copies costs no more than one document.
2. Two fingerprints within k bits agree on one of k + 1 blocks of bits.  Each is
   dealt once per block, to the others with the same bits there.  A block's
   group that is still large is dealt again by its other bits.
3. A task takes its groups in order, some at a time, searches them with a
   hierarchical Gray-order index (``hamming_index``) and keeps only links that
   connect something new.
4. The links' components are the groups of near copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from starforge.llm.components import connected_components, stored
from starforge.llm.hamming_index import spanning_links

#: A group with more fingerprints is dealt again by its other bits.
LARGE_GROUP = 100_000

#: How often groups are dealt; 64 bits give out after that.
DEALS = 3

_HASHED_AT_ONCE = 1 << 18

#: Fingerprints (about) that a task searches at once: whole groups, so one larger group is searched alone.
SEARCHED_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's word shingles, ASCII letters lower-cased; 0 without words."""
    found = (text or "").encode().lower().split()
    n = max(1, len(found) - shingle_words + 1)
    if not found:
        return 0
    counts = np.zeros(64, np.int64)
    for at in range(0, n, _HASHED_AT_ONCE):
        some = found[at:at + _HASHED_AT_ONCE + shingle_words - 1]
        if len(some) < shingle_words:
            shingles = iter([b" ".join(some)])
        else:
            shingles = map(b" ".join, zip(*(some[i:] for i in range(shingle_words))))
        hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(seed))), np.uint8)
        counts += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed long) of each row."""
    rows = docs.select("doc_id", "text")
    key_type = rows.schema["doc_id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return rows.mapInArrow(hashed, f"doc_id {key_type}, fingerprint long")


def _blocks(taken: int, parts: int) -> list[int]:
    """Masks that split the bits not in ``taken`` into ``parts`` blocks."""
    free = [b for b in range(64) if not taken >> b & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    return [taken | sum(1 << b for b in free[a:b]) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _deal(rows: DataFrame, masks: list[int]) -> DataFrame:
    """One row per fingerprint and mask, with the bits under the mask as its group."""
    chosen = F.array(*(F.lit(_signed(m)) for m in masks))
    return (rows.select("fingerprint", F.explode(chosen).alias("mask"))
            .withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask"))))


def _groups(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Deal fingerprints so that any two within ``max_bits`` meet in a group (``mask``, ``bits``)."""
    masks = _blocks(0, max_bits + 1)
    dealt, done = _deal(distinct, masks), None
    for _ in range(DEALS - 1):
        large = dealt.groupBy("mask", "bits").count().filter(F.col("count") > LARGE_GROUP).drop("count")
        large = stored(large, "large-groups")
        if large.isEmpty():
            break
        small = dealt.join(large, ["mask", "bits"], "left_anti")
        done = small if done is None else done.unionByName(small)
        hot = dealt.join(large, ["mask", "bits"], "left_semi")
        finer = {m: _blocks(m, max_bits + 1) for m in masks}
        parts = [_deal(hot.filter(F.col("mask") == _signed(m)), finer[m]) for m in masks]
        masks = [x for m in masks for x in finer[m]]
        dealt = parts[0]
        for part in parts[1:]:
            dealt = dealt.unionByName(part)
        dealt = stored(dealt, "dealt-again")
    return dealt if done is None else done.unionByName(dealt)


def _whole_groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints and group numbers from batches in group order, about ``size`` rows at a time, no group cut."""
    held: list[list[np.ndarray]] = []

    def begins(columns: list[np.ndarray]) -> np.ndarray:
        _, masks, bits = columns
        return np.r_[False, (masks[1:] != masks[:-1]) | (bits[1:] != bits[:-1])]

    n, wanted = 0, size
    for batch in batches:
        held.append([column.to_numpy() for column in batch.columns])
        n += batch.num_rows
        if n >= wanted:
            columns = [np.concatenate(c) for c in zip(*held)]
            new = begins(columns)
            last = int(np.flatnonzero(new)[-1]) if new.any() else 0
            if last:
                yield columns[0][:last].view(np.uint64), np.cumsum(new[:last])
            held, n = [[c[last:] for c in columns]], n - last
            wanted = n + size
    if n:
        columns = [np.concatenate(c) for c in zip(*held)]
        yield columns[0].view(np.uint64), np.cumsum(begins(columns))


def links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits``, directly or in steps."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, groups in _whole_groups(batches, SEARCHED_AT_ONCE):
            a, b = spanning_links(values, groups, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                             names=["a", "b"])

    dealt = _groups(distinct, max_bits).select("fingerprint", "mask", "bits")
    return (dealt.repartition("mask", "bits").sortWithinPartitions("mask", "bits")
            .mapInArrow(search, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in steps.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest key of its group, for each input row.  Null
    and empty texts have fingerprint 0 and so form one group.  A null key stays
    null and never names a group that has another key; repeated keys keep a row
    each.  Other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(links(distinct.select("fingerprint"), max_bits))
    placed = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    named = placed.join(placed.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return marked.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document per group: that with the smallest key.

    Rows that repeat a key that stays all stay, and so do rows of a group without any key.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    firsts = found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("__first")).distinct()
    return docs.join(firsts, docs["doc_id"].eqNullSafe(firsts["__first"]), "left_semi")
