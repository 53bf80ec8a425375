"""Nearest neighbours by inner product, with candidates given up early.

Vectors lie in lists around centres, and a query looks only into the lists
nearest to it.  There it does not work out every product.  All vectors are
rotated at random, so that any few of their dimensions say the same about the
whole; they are then compared column block by column block.  After each block a
test asks whether a candidate can still be as near as others known to be near,
judging by its distance so far; those that fail it are given up.

Rows are searched in blocks: each task holds some lists and the part of the
queries that looks into them.  The centres, the rotation and the number of
lists to look into come from a sample of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the index is fitted on, lists at most, and rounds of fitting their centres.
SAMPLE, LISTS, ROUNDS = 16_384, 128, 8

#: Queries tried on the sample to find how many lists hold this share of the nearest.
TRIED, RECALL = 512, 0.97

#: Dimensions compared between two tests, and how many standard deviations the rest is given.
COLUMNS, DEVIATIONS = 16, 3.3

#: Vectors and queries that one task holds, and products it works on at a time.
BLOCK_ROWS, BLOCK_QUERIES, PRODUCTS = 1 << 17, 1 << 16, 1 << 22

#: Blocks that even few rows are dealt into.
LEAST_BLOCKS = 8


@dataclass(frozen=True)
class Index:
    """What a search needs besides the vectors; its size does not depend on theirs."""

    centres: np.ndarray
    rotation: np.ndarray
    n_probed: int
    sample_ids: np.ndarray
    sample: np.ndarray
    list_ends: np.ndarray

    def lists_of(self, vectors: np.ndarray) -> np.ndarray:
        """The list of each vector: that of the nearest centre."""
        return np.argmax(vectors @ self.centres.T - (self.centres ** 2).sum(1) / 2, axis=1)

    def probed(self, queries: np.ndarray) -> np.ndarray:
        """The lists that each query looks into."""
        return np.argsort(-(queries @ self.centres.T), axis=1, kind="stable")[:, :self.n_probed]

    def floor(self, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """A product that ``k`` vectors of the sample reach for each query, itself left out."""
        found, width = np.full(len(queries), -np.inf), max(1, PRODUCTS // len(self.sample))
        for at in range(0, len(queries) if len(self.sample) > k else 0, width):
            some = slice(at, at + width)
            products = queries[some].astype(np.float32) @ self.sample.T
            products[ids[some, None] == self.sample_ids] = -np.inf
            found[some] = np.partition(products, -k, axis=1)[:, -k]
        return found

    def blocks_of(self, lists: np.ndarray, share: np.ndarray | float, n_blocks: int) -> np.ndarray:
        """Blocks of about equal size hold the lists one after the other; ``share`` is a place within a list."""
        starts = np.r_[0, self.list_ends[:-1]]
        place = starts[lists] + share * (self.list_ends - starts)[lists]
        return np.minimum((place * n_blocks).astype(int), n_blocks - 1)


def fit_index(ids: np.ndarray, sample: np.ndarray, k: int, seed: int = 42) -> Index:
    """Centres by k-means, a random rotation, and the lists to look into for a recall of ``RECALL``."""
    random, n_lists = np.random.default_rng(seed), int(np.clip(len(sample) // 64, 1, LISTS))
    rotation = np.linalg.qr(random.standard_normal((sample.shape[1],) * 2))[0]
    index = Index(sample[random.choice(len(sample), n_lists, replace=False)], rotation, n_lists, ids,
                  sample.astype(np.float32), np.ones(n_lists))
    for _ in range(ROUNDS):
        of_list = index.lists_of(sample)
        sums, sizes = np.zeros_like(index.centres), np.bincount(of_list, minlength=n_lists)
        np.add.at(sums, of_list, sample)
        index = replace(index, centres=np.where(sizes[:, None], sums / np.maximum(sizes, 1)[:, None], index.centres))
    of_list = index.lists_of(sample)
    ends = np.cumsum(np.bincount(of_list, minlength=n_lists)) / len(sample)
    tried = random.choice(len(sample), min(TRIED, len(sample)), replace=False)
    products = sample[tried] @ sample.T
    products[np.arange(len(tried)), tried] = -np.inf
    near = np.argsort(-products, axis=1)[:, :min(k, len(sample) - 1)]
    turn = np.argsort(index.probed(sample[tried]), axis=1)
    needed = np.sort(np.take_along_axis(turn, of_list[near], axis=1), axis=None)
    n_probed = int(needed[int(np.ceil(RECALL * len(needed))) - 1]) + 1 if len(needed) else n_lists
    return replace(index, n_probed=n_probed, list_ends=ends)


def promising(vectors: np.ndarray, queries: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (vector, query) whose product may reach the query's floor; both sides rotated.

    A product of at least the floor means a distance of at most some length.  In
    rotated vectors, the part of a squared distance that lies in the first
    columns is close to their share of all columns.  A pair whose part exceeds
    that share of the greatest distance by ``DEVIATIONS`` is given up.
    """
    n_columns = vectors.shape[1]
    squares_v, squares_q = (np.cumsum(v * v, axis=1) for v in (vectors, queries))
    whole_v, whole_q = squares_v[:, -1], squares_q[:, -1]
    done = min(COLUMNS, n_columns)
    products, v, q = vectors[:, :done] @ queries[:, :done].T, None, None
    while done < n_columns:
        spread = np.sqrt(2 * (n_columns - done) / (done * (n_columns + 2)))
        most = done / n_columns * (1 + DEVIATIONS * spread)
        of_v = (squares_v[:, done - 1] - most * whole_v) / 2
        of_q = (squares_q[:, done - 1] - most * whole_q) / 2 + most * floor
        if v is None:
            v, q = np.nonzero(products >= of_v[:, None] + of_q)
            products = products[v, q]
        else:
            stays = products >= of_v[v] + of_q[q]
            v, q, products = v[stays], q[stays], products[stays]
        block = slice(done, done + COLUMNS)
        products = products + np.einsum("ij,ij->i", vectors[v, block], queries[q, block])
        done += COLUMNS
    if v is None:
        v, q = (i.ravel() for i in np.indices(products.shape))
        products = products.ravel()
    # The floor was worked out in single precision.
    stays = products >= floor[q] - 1e-5 * np.sqrt(whole_v[v] * whole_q[q])
    return v[stays], q[stays]


def best(query: np.ndarray, score: np.ndarray, key: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` highest scores, smaller keys first among equal ones; each key once."""
    order = np.lexsort((key, -score, query))
    again = (np.diff(query[order], prepend=-1) == 0) & (np.diff(key[order], prepend=-1) == 0)
    order = order[~again]
    starts = np.r_[True, np.diff(query[order]) != 0]
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(starts, np.arange(len(order)), 0))
    return order[place < k]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix of doubles."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(whole), -1)


def _search_block(index: Index, k: int, vectors: pa.Table, queries: pa.Table) -> pa.Table:
    """The best of one block's vectors for each of one part of the queries."""
    found = [np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)]
    ids, query_ids = vectors.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
    if len(ids) and len(query_ids):
        x, q, floor = _matrix(vectors.column("vector")), _matrix(queries.column("vector")), queries.column("floor").to_numpy()
        probed = queries.column("lists").combine_chunks()
        looks = np.zeros((len(q), len(index.centres)), bool)
        looks[np.repeat(np.arange(len(q)), np.diff(probed.offsets.to_numpy())), probed.flatten().to_numpy()] = True
        turned_x, turned_q = x @ index.rotation, q @ index.rotation
        of_list = vectors.column("list").to_numpy()
        for one in np.unique(of_list):
            members, asking = np.flatnonzero(of_list == one), np.flatnonzero(looks[:, one])
            width = max(1, PRODUCTS // max(1, len(members)))
            for at in range(0, len(asking), width):
                some = asking[at:at + width]
                v, w = promising(turned_x[members], turned_q[some], floor[some])
                v, w = members[v], some[w]
                other = ids[v] != query_ids[w]
                v, w = v[other], w[other]
                rows = [w, (x[v] * q[w]).sum(axis=1), ids[v]]
                found = [np.concatenate(c) for c in zip(found, rows)]
                if len(found[0]) > PRODUCTS:
                    kept = best(*found, k)
                    found = [c[kept] for c in found]
        kept = best(*found, k)
        found = [c[kept] for c in found]
    return pa.table({"query_id": query_ids[found[0]] if len(found[0]) else pa.array([], pa.int64()),
                     "vec_id": found[2], "score": found[1]})


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; the rows for which
    ``is_query`` holds are searched among all rows but themselves.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the product of
    the vectors as stored, in double precision; equal scores rank by ``vec_id``.
    About ``RECALL`` of the true neighbours are found.

    Rows take no part if their key or vector is null, if the vector is empty,
    zero or has null or non-finite components, or if it is of another length
    than most.  Rows with the same key count as one.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"),
                           is_query.alias("asks"))
            .filter("vec_id IS NOT NULL AND exists(vector, x -> x != 0) "
                    "AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"))
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    lengths = [len(v) for v in drawn.column("vector")]
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    n_columns = int(np.bincount(lengths).argmax())
    drawn = drawn.filter(pa.array(n == n_columns for n in lengths))
    drawn = drawn.take(np.unique(drawn.column("vec_id").to_numpy(), return_index=True)[1])
    rows = rows.filter(F.size("vector") == n_columns)
    index = fit_index(drawn.column("vec_id").to_numpy(), _matrix(drawn.column("vector")), k)
    searched = replace(index, sample=index.sample[:0], sample_ids=index.sample_ids[:0])
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    n_blocks, n_parts = max(LEAST_BLOCKS, -(-n_rows // BLOCK_ROWS)), max(1, -(-n_queries // BLOCK_QUERIES))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = searched.lists_of(_matrix(batch.column("vector")))
            blocks = searched.blocks_of(lists, batch.column("share").to_numpy(), n_blocks)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(lists, pa.int32()), pa.array(blocks, pa.int32())],
                names=["vec_id", "vector", "list", "block"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = np.arange(len(index.centres))
        first, last = (index.blocks_of(every, share, n_blocks) for share in (0.0, 1.0))
        for batch in batches:
            queries = _matrix(batch.column("vector"))
            floor, probed = index.floor(batch.column("vec_id").to_numpy(), queries, k), index.probed(queries)
            for block in range(n_blocks):
                here = ((first <= block) & (block <= last))[probed]
                asking = np.flatnonzero(here.any(axis=1))
                lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(here[asking].sum(axis=1))].astype(np.int32),
                                                 probed[asking][here[asking]].astype(np.int32))
                some = batch.take(pa.array(asking))
                yield pa.RecordBatch.from_arrays(
                    [some.column("vec_id"), some.column("vector"), pa.array(floor[asking]), lists,
                     pa.array([block] * len(asking), pa.int32())], names=["vec_id", "vector", "floor", "lists", "block"])

    kind = rows.schema["vector"].dataType.simpleString()
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) / float(1 << 20)
    part = F.pmod(F.xxhash64("vec_id"), F.lit(n_parts)).cast("int")
    held = (rows.select("vec_id", "vector", share.alias("share"))
            .mapInArrow(place, f"vec_id long, vector {kind}, list int, block int")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1)))))
    asked = (rows.filter("asks").select("vec_id", "vector")
             .mapInArrow(ask, f"vec_id long, vector {kind}, floor double, lists array<int>, block int")
             .withColumn("part", part))

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        return _search_block(searched, k, block, queries)

    found = (held.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
             .applyInArrow(search, "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
