"""Token counts of whole texts, without keeping the tokens.

Texts travel to Python in Arrow batches.  There they are dealt into calls of
about equal bytes, so that neither many short texts nor one long text makes a
call large, and a long text is cut where no token can span the cut: before the
white space after a word, whatever its script, or before the punctuation after
a Chinese or Japanese character.  The counts of its pieces add up to the count
of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.encoding import load_encoder

#: Bytes (about) of one call, and the size above which a text is cut.
CALL_BYTES = 1 << 18

_SAFE = re.compile(r"(?<=\w)(?=[ \t\n\u3000])|(?<=[\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5])(?=[、。，！？；：])")


def safe_pieces(text: str, size: int = CALL_BYTES) -> list[str]:
    """Cut a text into pieces of at least ``size`` characters whose tokens are its own.

    A text without a safe place stays whole.
    """
    pieces, start = [], 0
    while len(text) - start > size:
        cut = _SAFE.search(text, start + size)
        if cut is None:
            break
        pieces.append(text[start:cut.start()])
        start = cut.start()
    pieces.append(text[start:])
    return pieces


def balanced_calls(pieces: list[tuple[int, str]], size: int = CALL_BYTES) -> Iterator[list[tuple[int, str]]]:
    """Group (row, piece) pairs into calls of about ``size`` characters."""
    call, held = [], 0
    for row, piece in pieces:
        if call and held + len(piece) > size:
            yield call
            call, held = [], 0
        call.append((row, piece))
        held += len(piece)
    if call:
        yield call


def token_counts(docs: DataFrame, tokenizer_path: str, text: str | Column = "text",
                 key: str | Column = "doc_id", limit: int = 512) -> DataFrame:
    """Count the tokens of each text.

    ``tokenizer_path`` must be readable on every executor.  Returns one row
    per input row: ``doc_id`` (the key as it came, nulls and repeats
    included), ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (``n_tokens > limit``).  A null text counts as empty: 0 bytes, 0 tokens.
    Other columns of ``docs`` are neither read nor returned.
    """
    as_column = lambda c: F.col(c) if isinstance(c, str) else c
    rows = docs.select(as_column(key).alias("doc_id"), F.coalesce(as_column(text), F.lit("")).alias("text"))
    key_type = rows.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_path)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            n_tokens = [0] * len(texts)
            pieces = [(row, piece) for row, t in enumerate(texts) for piece in safe_pieces(t)]
            for call in balanced_calls(pieces):
                for (row, _), ids in zip(call, encoder.ids([piece for _, piece in call])):
                    n_tokens[row] += len(ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(n_tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    counted = (rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
               .mapInArrow(count, f"doc_id {key_type}, n_bytes long, n_tokens long"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
