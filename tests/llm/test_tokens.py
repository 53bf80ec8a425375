"""Token operators against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from starforge.llm import merge_dropout, packing, repair, token_counts, token_files
from starforge.llm.encoding import load_encoder
from starforge.session import scratch_folder

from .conftest import ODD

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")


def library_ids(path: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_ids_are_the_library_s(tokenizers_dir, name):
    path = f"{tokenizers_dir}/{name}"
    rng = random.Random(5)
    odd = ["", " ", "a  b", "it's I'LL we've", "x y\u0085z", "\x1c1²2½", "ÀÉß µª", "á e", "'s's", "<|endoftext|>a", "\0a b"]
    made = ["".join(rng.choice("ab '.sT1é\n² !") for _ in range(60)) for _ in range(400)]
    texts = odd + made + [t for _, t in ODD if t]
    for text, ids in zip(texts, load_encoder(path).ids(texts)):
        assert ids.tolist() == library_ids(path, text), text[:80]


def test_token_counts(odd_docs, no_docs, tokenizers_dir):
    path = f"{tokenizers_dir}/{FILES[0]}"
    found = Counter(map(tuple, token_counts.token_counts(odd_docs, path).collect()))
    expected = Counter()
    for key, text in ODD:
        n = len(library_ids(path, text))
        expected[key, len((text or "").encode()), n, n > 512] += 1
    assert found == expected
    assert token_counts.token_counts(no_docs, path).count() == 0


def test_long_texts_are_cut_where_no_token_spans():
    text = "one two  three, four\nfive six " * 50
    pieces = token_counts.safe_pieces(text, 40)
    assert "".join(pieces) == text and len(pieces) > 10
    assert all(p[0].isspace() and before[-1].isalnum() for before, p in zip(pieces, pieces[1:]))
    assert token_counts.safe_pieces("x" * 100, 40) == ["x" * 100]


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("text", [
    "Мост закрыли, и никто не знал почему. ", "η γέφυρα έκλεισε\n\n  χθες ", "पुल बंद था और कोई नहीं ", "橋は閉鎖された。誰も、知らない！",
    "it's  <|endoftext|> a_b _ 1 2\t\t3 ½ x\u3000y ", "café ́x e\u0301 o \u0301 "])
def test_pieces_in_any_script_have_the_tokens_of_the_whole(tokenizers_dir, name, text):
    library = load_encoder(f"{tokenizers_dir}/{name}").library
    pieces = token_counts.safe_pieces(text * 30, 7)
    assert len(pieces) > 20 and "".join(pieces) == text * 30
    found = library.encode_batch([*pieces, text * 30], add_special_tokens=False)
    assert sum((e.ids for e in found[:-1]), []) == found[-1].ids


def test_packing_cuts_one_stream(odd_docs, no_docs, tokenizers_dir):
    path = f"{tokenizers_dir}/{FILES[0]}"
    pieces = packing.pack(odd_docs, path, sequence_tokens=64, end_id=0).cache()
    found = sorted(pieces.collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    at = 0
    for piece in found:  # gapless, and every sequence but the last is full
        assert (piece["sequence_id"], piece["offset"]) == divmod(at, 64)
        assert len(piece["ids"]) == 4 * piece["length"] and piece["offset"] + piece["length"] <= 64
        at += piece["length"]
    documents, held = Counter(), []
    for piece in found:
        if piece["start"] == 0:
            held = []
        held += np.frombuffer(piece["ids"], "<u4").tolist()
        if piece["start"] + piece["length"] == piece["doc_tokens"]:
            documents[piece["doc_id"], tuple(held)] += 1
    assert documents == Counter((k, (*library_ids(path, t), 0)) for k, t in ODD)
    joined = {r["sequence_id"]: r for r in packing.sequences(pieces).collect()}
    assert sum(r["n_tokens"] for r in joined.values()) == at
    assert joined[0]["ids"] == b"".join(r["ids"] for r in found if r["sequence_id"] == 0)
    assert packing.pack(no_docs, path).count() == 0


def test_token_files_give_back_every_document(spark, odd_docs, no_docs, tokenizers_dir):
    path = f"{tokenizers_dir}/{FILES[1]}"
    folder = scratch_folder(spark, "token-files")
    token_files.write_token_files(odd_docs, folder, path, end_id=2, shard_tokens=3000)
    found = sorted(token_files.read_documents(spark, folder).collect(), key=lambda r: r["start"])
    keys = [r["doc_id"] for r in found]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))
    at = 0
    for r in found:
        assert r["start"] == at
        at += r["n_tokens"]
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in found) == Counter(
        (k, (*library_ids(path, t), 2)) for k, t in ODD)
    shard = max((r.asDict() for r in spark.read.parquet(folder).collect()), key=lambda r: r["n_tokens"])
    whole = token_files.read_range(shard, 0, shard["n_tokens"])
    assert (token_files.read_range(shard, 1234, 1300) == whole[1234:1300]).all()
    empty = scratch_folder(spark, "token-files")
    token_files.write_token_files(no_docs, empty, path, end_id=2)
    assert token_files.read_documents(spark, empty).count() == 0


@pytest.mark.parametrize("ids", [[], [5], [1, 1, 1, 1] * 50, [1, 2, 3, 1, 2, 3, 4] * 400,
                                 np.random.default_rng(1).zipf(1.4, 20_000) % 900])
def test_grammar_round_trip(ids):
    ids = np.array(ids, np.int64)
    grammar = repair.compress(ids, first_rule=1000, least=4)
    decoder = repair.Decoder(grammar)
    assert (decoder.read(0, len(ids)) == ids).all() and len(decoder) == len(ids)
    for start in range(0, len(ids), 997):
        assert (decoder.read(start, min(start + 50, len(ids))) == ids[start:start + 50]).all()
    if len(ids) > 1000:
        assert len(grammar.symbols) < len(ids) and (grammar.lengths >= 2).all()


def test_grammar_goes_on_until_no_pair_is_frequent():
    passage = np.random.default_rng(2).integers(0, 900, 700)
    for ids, longest in ((np.full(100_000, 7), 4096), (np.tile(passage, 300), 700)):
        grammar = repair.compress(ids, first_rule=1000)
        assert len(grammar.symbols) < 40 and grammar.lengths.max() >= longest
        assert (repair.Decoder(grammar).read(0, len(ids)) == ids).all()
        pairs = Counter(zip(grammar.symbols.tolist(), grammar.symbols[1:].tolist()))
        assert max(pairs.values()) <= 16


def test_merge_dropout(odd_docs, no_docs, tokenizers_dir):
    import sentencepiece

    path = f"{tokenizers_dir}/piece_bpe_32k.model"
    plain = {(r["doc_id"], r["ids"]) for r in merge_dropout.segment(odd_docs, path, dropout=0).collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    assert plain == {(k, np.array(model.encode(t or ""), "<u4").tobytes()) for k, t in ODD}
    first, again, other = (merge_dropout.segment(odd_docs.repartition(n), path, 0.2, seed).collect()
                           for n, seed in ((1, 1), (5, 1), (2, 2)))
    assert all(r["lossless"] for r in first + other) and len(first) == len(ODD)
    assert Counter(first) == Counter(again) and Counter(first) != Counter(other)
    assert sum(r["n_tokens"] for r in first) > sum(len(x) // 4 for _, x in plain)
    assert merge_dropout.segment(no_docs, path).count() == 0


def test_space_mark_in_a_text_survives(tokenizers_dir):
    segmenter = merge_dropout.load_segmenter(f"{tokenizers_dir}/piece_bpe_32k.model")
    text = f"a{merge_dropout.SPACE}b  {merge_dropout.SPACE} c"
    assert segmenter.decode(segmenter.encode([text], [1], 0.3, 9)[0]) == text


def test_long_words_merge_alike(tokenizers_dir, monkeypatch):
    segmenter = merge_dropout.load_segmenter(f"{tokenizers_dir}/piece_bpe_32k.model")
    rng = random.Random(2)
    text = "so " + "".join(rng.choice("the and in") for _ in range(900)).replace(" ", "") + " it is"
    by_heap = segmenter.encode([text], [4], 0.1, 3)[0]
    monkeypatch.setattr(merge_dropout, "LONG_WORD", 10**9)
    assert (segmenter.encode([text], [4], 0.1, 3)[0] == by_heap).all()
