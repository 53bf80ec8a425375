"""Spelling variants and source divergence against plain Python over whole small tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from starforge.llm import source_divergence as divergence
from starforge.llm import spelling_variants as spelling

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


# -- spelling variants -------------------------------------------------------------

def counted_plainly(docs, least: int) -> dict[str, int]:
    counts: Counter = Counter()
    for key, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = run.translate(LOWER)
            h = crc32(f"{'' if key is None else key}:{word}".encode())
            counts[word[:h % len(word)] + word[h % len(word) + 1:] if h % 199 == 0 else word] += 1
    return {w: n for w, n in counts.items() if n >= least and len(w) >= 6}


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants_plainly(docs, least: int = 5) -> set[tuple]:
    counts = counted_plainly(docs, least)
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        most = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = most if most and counts[most] >= 5 * counts[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def variant_texts() -> list[tuple[int, str]]:
    """Made-up words around a few spellings, doubled letters and accents among them."""
    rnd, words = random.Random(5), []
    for stem in ("balloon", "committee", "bookkeeper", "größere", "Éclairs", "aaaaaaa", "letter"):
        words += [stem] * 400
        for _ in range(25):
            at = rnd.randrange(len(stem) + 1)
            words += [stem[:at] + rnd.choice(["", "l", "e", "é", "aa"]) + stem[at + rnd.randrange(2):]] * rnd.randrange(1, 90)
    words += ["letters"] * 2100 + ["lettres"] * 6 + ["lletters"] * 11000
    rnd.shuffle(words)
    return [(i, rnd.choice([" ", "—", "1", "\n", "_"]).join(words[i::97])) for i in range(97)]


def test_variants_are_those_of_comparing_all_words(make_docs):
    texts = [*variant_texts(), (1000, None), (1001, ""), (1002, "short œuvre日本 x" * 9)]
    found = {tuple(r) for r in spelling.spelling_variants(make_docs(texts).repartition(5)).collect()}
    assert found == variants_plainly(texts)
    assert any(form and root != form for _, form, root, *_ in found)  # a chain of forms
    assert any(n_near > 2 for *_, n_near, _ in found)


def test_variants_of_odd_rows_and_of_none(odd_docs, no_docs):
    from tests.llm.conftest import ODD

    assert {tuple(r) for r in spelling.spelling_variants(odd_docs).collect()} == variants_plainly(ODD)
    assert spelling.spelling_variants(no_docs).collect() == []


def test_trie_nodes_are_equal_for_equal_beginnings_only(spark):
    words = sorted({w for _, t in variant_texts() for w in counted_plainly([(0, t)], 1)})
    frame = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    nodes = {}
    for word, path in spelling.trie_nodes(frame, frame["word"]).collect():
        assert len(path) == len(word) + 1
        for depth, node in enumerate(path):
            assert nodes.setdefault(node, word[:depth]) == word[:depth]
    assert len(nodes) == len({w[:i] for w in words for i in range(len(w) + 1)})


# -- source divergence ---------------------------------------------------------------

def divergence_plainly(docs, least: int = 10, top: int = 10) -> set[tuple]:
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        terms = [t.translate(LOWER) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        groups[lang].add(source)
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    rows = set()
    ranked = lambda items: sorted(items, key=lambda i: (-i[1], i[0].encode()))
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def share(count, t):
            return 1 + 10**9 * (count[t] + 2) // (sum(count[x] for x in kept) + 2 * len(kept))

        p = {s: {t: share(counts[lang, s], t) for t in kept} for s in sources}
        of_lang = {t: share(whole, t) for t in kept}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(o, sum(f(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, f(p[s][t], of_lang[t])) for t in kept if counts[lang, s][t] and p[s][t] > of_lang[t]]
            rows |= {(lang, s, "pair", *item, i) for i, item in enumerate(ranked(pairs), 1)}
            rows |= {(lang, s, "term", *item, i) for i, item in enumerate(ranked(terms)[:top], 1)}
    return rows


def divergent_texts() -> list[tuple]:
    rnd, rows = random.Random(7), [(None, None, None), ("", "xx", "bare"), ("only once", "xx", "also bare")]
    vocabulary = ["".join(rnd.choice("abcdeABCé日") for _ in range(rnd.randrange(1, 5))) for _ in range(300)]
    for i in range(600):
        source = rnd.choice(["a", "b", "b", "b", "é", None, "Z"])
        words = rnd.choices(vocabulary[:60] if source == "b" else vocabulary, k=rnd.randrange(30))
        rows.append((rnd.choice([" ", "\x00", "\n7", "\x7f"]).join(words), rnd.choice(["en", "en", "en", "", None]), source))
    return rows


@pytest.mark.parametrize("held", [divergence.HELD, 40])
def test_divergence_is_that_of_adding_up_every_term(spark, monkeypatch, held):
    monkeypatch.setattr(divergence, "HELD", held)  # a small one deals the vocabulary over many tasks
    texts = divergent_texts()
    docs = spark.createDataFrame([(*row, "clash", 5) for row in texts], "text string, lang string, source string, "
                                 "item string, n long").repartition(3)
    found = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == divergence_plainly(texts)


def test_divergence_of_no_rows_and_of_huge_counts(spark, no_docs):
    import numpy as np

    assert divergence.source_divergence(no_docs).collect() == []
    assert divergence.shares(np.array([3 * 10**17]), 4 * 10**17, 5).tolist() == [1 + 10**9 * (3 * 10**17 + 2) // (4 * 10**17 + 10)]
