"""SpotSigs: fingerprints of what is said after common words.

Articles, prepositions and the like stand all over running text and hardly
ever in menus or lists.  Each is an anchor: it and the next content words form
a signature, and a text's fingerprint is the set of its signatures.  As tables
and lists must be told apart too, about a quarter of the other words, chosen by
their letters, are anchors as well.  Texts
are compared by the Jaccard likeness of their sets.  Sets whose lengths alone
rule a likeness out are in different length partitions and are not compared.
"""

from __future__ import annotations

import hashlib
from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from starforge.llm.components import stored

#: Common words of English, French, German and Spanish.
ANCHORS = frozenset("""
a an and are as at be by for from in is it of on or that the this to was with
au avec dans de des du en est et la le les ou par pas pour que qui sur un une
auf das dem den der die ein eine ist mit nicht sich und von zu
como con del el las los no o para por se su una y
""".encode().split())

#: Content words of one signature.
CHAIN = 2

#: Likeness below which two sets are not compared.
LEAST = 0.05

_NTH = np.uint64(0x9E3779B97F4A7C15)

_AS_SPACE = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)


def signatures(text: str | None) -> np.ndarray:
    """The signatures of a text as sorted, distinct 64-bit hashes.

    A signature that occurs again counts again, under a hash of its own.
    ASCII letters are lower-cased and punctuation is ignored.  The start of the
    text is an anchor too, so only a text without a content word has none.
    """
    content: list[bytes] = []
    anchors: list[tuple[bytes, int]] = [(b"", 0)]
    for word in (text or "").encode(errors="replace").lower().translate(_AS_SPACE).split():
        if word in ANCHORS:
            anchors.append((word, len(content)))
        else:
            if not (word[0] + word[-1]) & 3:
                anchors.append((b"", len(content)))
            content.append(word)
    if not content:
        return np.empty(0, np.uint64)
    hashes = b"".join([xxh64_digest(b" ".join((word, *content[at:at + CHAIN]))) for word, at in anchors])
    found = np.sort(np.frombuffer(hashes, ">u8").astype(np.uint64))
    again = np.r_[False, found[1:] == found[:-1]]
    if again.any():
        place = np.arange(len(found))
        nth = place - np.maximum.accumulate(np.where(again, 0, place))
        found = np.unique(found + nth.astype(np.uint64) * _NTH)
    return found


#: Bounds of the length partitions: sets at least ``LEAST`` alike lie in the same or in neighbouring ones.
_LENGTHS = [round(LEAST ** -i) for i in range(8)]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard likeness of two signature sets; 0 if their lengths keep it below ``LEAST``.

    Two empty sets are equal.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if (abs(bisect(_LENGTHS, len(a)) - bisect(_LENGTHS, len(b))) > 1
            or min(len(a), len(b)) < LEAST * max(len(a), len(b))):
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def digest(found: np.ndarray) -> str:
    """A name for a set of signatures: equal sets, equal names."""
    return hashlib.md5(found.astype("<u8").tobytes(), usedforsecurity=False).hexdigest()


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``, or all of it."""
    cut = len(text) // 3
    return text[:len(text) - cut] + following[:cut]


_RESULT = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
           "n_signatures"]


def _compare(key, text: str, own: np.ndarray, following: str, of_next: np.ndarray) -> tuple:
    changed = edited(text, following)
    of_changed = signatures(changed)
    return (key, len(text), hashlib.sha256(changed.encode()).hexdigest(), digest(own), digest(of_changed),
            likeness(own, of_changed), likeness(own, of_next), len(own))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, its edited text and the next document, and compare them.

    The next document is the one with the next smaller key; the largest
    follows the smallest.  The edited text is the document's with its last
    third replaced by the start of the next one.  Returns, per input row:
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness, 0 to 1)
    and ``n_signatures``.

    A null text is an empty one.  Null keys come last; rows with the same key
    follow each other by text.  Other columns are ignored.

    Partitions hold ranges of keys.  The last document of each meets its
    successor, the first of the next partition, in a second step.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key_type = rows.schema["doc_id"].dataType.simpleString()
    result = (f"doc_id {key_type}, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double, n_signatures long")
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int64()]

    def table(found: list[tuple], key_kind: pa.DataType, part: int, edges: list[tuple[str, str]]) -> pa.RecordBatch:
        """Finished rows, and rows that wait for a neighbour, with their text."""
        columns = list(zip(*found)) or [()] * len(_RESULT)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, [key_kind, *kinds])]
            + [pa.array([part] * len(found), pa.int32()), pa.array([e for e, _ in edges], pa.string()),
               pa.array([t for _, t in edges], pa.string())], names=[*_RESULT, "part", "edge", "edge_text"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, kind = TaskContext.get().partitionId(), None, None
        waiting = lambda key: (key, *[None] * (len(_RESULT) - 1))
        for batch in batches:
            kind, found = batch.column("doc_id").type, []
            for key, text in zip(batch.column("doc_id"), batch.column("text")):
                key, text = key.as_py(), text.as_py()
                own = signatures(text)
                if last is None:
                    yield table([waiting(key)], kind, part, [("first", text)])
                else:
                    found.append(_compare(*last, text, own))
                last = key, text, own
            yield table(found, kind, part, [(None, None)] * len(found))
        if last:
            yield table([waiting(last[0])], kind, part, [("last", last[1])])

    # Range bounds are sampled on the driver, so they are of keys alone.
    ordered = (rows.repartitionByRange(F.col("doc_id").desc_nulls_last())
               .sortWithinPartitions(F.col("doc_id").desc_nulls_last(), "text"))
    walked = stored(ordered.mapInArrow(walk, f"{result}, part int, edge string, edge_text string"), "spot-signatures")
    edges = walked.filter("edge is not null").select("part", "edge", "doc_id", "edge_text")
    # One number per partition: bounded by the partitioning, not by the documents.
    parts = [r["part"] for r in edges.filter("edge = 'first'").select("part").orderBy("part").collect()]
    follows = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int")
    firsts = edges.filter("edge = 'first'").select(F.col("part").alias("next_part"), F.col("edge_text").alias("following"))
    open_ends = edges.filter("edge = 'last'").join(F.broadcast(follows), "part").join(firsts, "next_part")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_compare(r["doc_id"], r["edge_text"], signatures(r["edge_text"]), r["following"],
                              signatures(r["following"])) for r in batch.to_pylist()]
            yield table(found, batch.column("doc_id").type, 0, [(None, None)] * len(found)).select(_RESULT)

    closed = open_ends.select("doc_id", "edge_text", "following").mapInArrow(close, result)
    return walked.filter("edge is null").select(*_RESULT).unionByName(closed)
