"""Spelling variants: words one letter apart, and the form they stand for.

All words are laid out in two tries, one from their first letter and one from
their last, and the nodes of both are numbered.  A place in a word is then a
pair of numbers: the node of what precedes it and the node of what follows.
Leave out one letter, and the pair around the gap is shared by exactly the
words that have another letter there and by the word that has none.  Joining on
these pairs finds all neighbours without comparing words.  At most one word for
each letter of the alphabet, and one more, share a pair, however common they are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.components import stored

#: Words held by one task while it counts.
HELD = 1_000_000

#: Shortest word, in letters.
LEAST_LETTERS = 6

#: Letters that the number of a trie's upper nodes spells out; below them each subtree is numbered in one task.
SPELT_OUT = LEAST_LETTERS - 1

#: One in this many words of a document loses a letter.
MISSPELT = 199

#: Lower-cases A-Z, keeps a-z and the bytes of accented letters, and makes the rest spaces.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))

#: UTF-8 of all characters outside ASCII but U+00C0 to U+00FF.
_OTHER = re.compile(rb"[\xc2\xc4-\xf4][\x80-\xbf]+")


def words_of(text: bytes) -> list[bytes]:
    """The runs of letters of a UTF-8 text, A-Z lower-cased."""
    return (text if text.isascii() else _OTHER.sub(b" ", text)).translate(_LETTERS).split()


def misspelt(word: bytes, number: int) -> bytes:
    """``word`` without the letter that ``number`` points at."""
    letters = word.decode()
    at = number % len(letters)
    return (letters[:at] + letters[at + 1:]).encode()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of the long enough words, added up within the task."""
    found: Counter = Counter()

    def flush() -> pa.RecordBatch:
        rows = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()).cast(pa.string()),
                                           pa.array(found.values(), pa.int64())], names=["word", "n"])
        found.clear()
        return rows

    for batch in batches:
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text").cast(pa.binary())):
            start = crc32(f"{key}:".encode())
            for word, n in Counter(words_of(text.as_py())).items():
                if len(word) >= LEAST_LETTERS:
                    number = crc32(word, start)
                    found[word if number % MISSPELT else misspelt(word, number)] += n
        if len(found) > HELD:
            yield flush()
    yield flush()


def word_counts(docs: DataFrame, least: int = 5) -> DataFrame:
    """``word`` and ``n`` of all words with at least ``least`` occurrences, some of them misspelt.

    To have known variants among the words, one in ``MISSPELT`` words of a
    document, chosen by the document's key and the word, loses a letter.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"),
                       F.coalesce("text", F.lit("")).alias("text"))
    return (rows.mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .filter((F.col("n") >= least) & (F.char_length("word") >= LEAST_LETTERS)))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie nodes along each word, from words in order; equal beginnings, equal numbers."""
    last, path = "", [1]
    new = (TaskContext.get().partitionId() + 1) << 42
    for batch in batches:
        found = []
        for letters in batch.column("letters").to_pylist():
            del path[len(commonprefix((last, letters))) + 1:]
            for letter in letters[len(path) - 1:]:
                if len(path) <= SPELT_OUT:
                    path.append(path[-1] << 8 | ord(letter))
                else:
                    path.append(new)
                    new += 1
            found.append(path.copy())
            last = letters
        yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(found, pa.list_(pa.int64()))],
                                         names=["word", "nodes"])


def trie_nodes(words: DataFrame, letters: Column) -> DataFrame:
    """``word`` and ``nodes``: the number of the trie node after each of its ``letters``, root first.

    A subtree is numbered by one task: words that share its upper letters meet there, in order.
    """
    rows = words.select("word", letters.alias("letters"))
    return (rows.repartition(F.substring("letters", 1, SPELT_OUT)).sortWithinPartitions("letters")
            .mapInArrow(_numbered, "word string, nodes array<long>"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one letter inserted, deleted or replaced.

    ``words`` has distinct ``word`` of at least ``LEAST_LETTERS`` letters, and
    ``n``.  Returns ``word``, ``near`` and ``near_n``, each pair in both directions.
    """
    tries = (words.join(trie_nodes(words, F.col("word")).withColumnRenamed("nodes", "before"), "word")
             .join(trie_nodes(words, F.reverse("word")).withColumnRenamed("nodes", "after"), "word"))
    # `after` runs from the last letter: what follows a place is as long as what remains of the word.
    places = tries.select("word", "n", F.expr("""inline(concat(
        transform(sequence(1, length(word)), i -> struct(
            before[i - 1] AS before, after[length(word) - i] AS after, true AS gap,
            i = 1 OR substr(word, i, 1) != substr(word, i - 1, 1) AS first)),
        transform(sequence(0, length(word)), i -> struct(
            before[i] AS before, after[length(word) - i] AS after, false AS gap, false AS first))))"""))
    # Of equal letters in a row only the first gap counts: leaving out any of them gives the same word.
    shared = (places.groupBy("before", "after").agg(F.collect_list(F.struct("word", "n", "gap", "first")).alias("found"))
              .filter("size(found) > 1"))
    return (shared.select("found", F.explode("found").alias("one"))
            .select("one.word", F.expr("""inline(transform(filter(found, other -> other.word != one.word AND (
                one.gap AND other.gap OR one.first AND NOT other.gap OR other.first AND NOT one.gap)),
                other -> struct(other.word AS near, other.n AS near_n)))""")))


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last: ``word`` and ``root``.

    Each step doubles the way covered, over written tables; only the number of
    words still on their way reaches the driver.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(reached.join(onward, "root", "left")
                      .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                      "word-forms")
        reached = step.select("word", "root")
        if step.filter("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, least: int = 5, times: int = 5) -> DataFrame:
    """Group the words of ``docs`` by the spelling they are variants of.

    Words are runs of Latin letters, accented ones included, of at least six
    letters and with ``least`` occurrences (see :func:`word_counts`).  A word's
    ``form`` is its most frequent neighbour one letter away (of equal ones the
    first in code-point order), if that is at least ``times`` as frequent;
    else null.  ``root`` is where following the forms ends, the word itself
    where it has none.  Returns ``word``, ``form``, ``root``, ``n``, ``n_near``
    (neighbours, 0 if none) and ``form_n``.

    Null and empty texts have no words, rows that repeat count again, a null
    ``doc_id`` is an empty one, and other columns are ignored.
    """
    words = stored(word_counts(docs, least), "words")
    most = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), most.alias("most"))
    is_form = -F.col("most.order") >= times * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("most.near")).alias("form"),
        F.when(is_form, -F.col("most.order")).alias("form_n")), "near-words")
    return (formed.join(roots(formed.filter("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
