"""Exact token ids of many texts, from a tokenizer's own file.

``load_encoder(path)`` gives an encoder that is kept for the life of a Python
worker.  Its ids are those of ``tokenizers.Tokenizer`` without added begin or
end tokens.  That library spends most of its time on splitting and on places
in the text that nobody asks for here, so two kinds of BPE files, byte-level
and with word ends, are also given to the tiktoken library, which finds the
same ids several times faster.  It gets texts of Latin-1 characters, for which
the splitting rules are plain, without very long runs lacking a space.  All
other texts go to ``tokenizers``.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

#: How byte-level BPE splits words, as its reference implementation states it.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes that must hold a space and something else for the fast path.
_RUN = 2_000

#: Texts given to the tokenizers library at once.
_LIBRARY_CALL = 64


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: $TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_of_char() -> dict[str, int]:
    """Byte-level BPE writes printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _fast_byte_level(spec: dict):
    """A function from text to ids for byte-level BPE, or None if the file is of another kind.

    Such a file must state its merges in id order, as tiktoken takes ids for ranks.
    """
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    plain = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not split.get("add_prefix_space") and not spec.get("normalizer")
             and model["type"] == "BPE" and not model.get("end_of_word_suffix")
             and not model.get("ignore_merges") and not model.get("dropout"))
    if not plain:
        return None
    vocab, pairs = model["vocab"], (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    merged = [vocab[a + b] for a, b in pairs]
    if merged != sorted(merged):
        return None
    import tiktoken

    as_byte = _byte_of_char()
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(as_byte[c] for c in token): i for token, i in vocab.items() if token not in special}
    coder = tiktoken.Encoding("own", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: coder.encode_to_numpy(text, allowed_special="all")


#: How the supported file with word ends splits lower-cased text, and the same for Latin-1.
WORD_END_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTER, _NUMBER, _BLANK = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
_WORD_END_LATIN = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_NUMBER}]|[^{_BLANK}{_LETTER}{_NUMBER}]+")


def _fast_word_end(spec: dict):
    """A function from text to ids for BPE with word ends, or None if the file is of another kind.

    A zero byte ends each word.  Joining it to the last byte comes before any
    merge, as if the word's last character had been written with its end.
    """
    split, model = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}]), spec["model"]
    steps = [s["type"] for s in (spec.get("normalizer") or {}).get("normalizers", [])]
    if (model["type"] != "BPE" or not model.get("end_of_word_suffix") or steps != ["NFC", "Replace", "Lowercase"]
            or split[0].get("pattern") != {"Regex": WORD_END_SPLIT}
            or [s["type"] for s in split] != ["Split", "ByteLevel"] or split[1].get("use_regex")):
        return None
    import tiktoken

    as_byte, vocab, end = _byte_of_char(), model["vocab"], model["end_of_word_suffix"]

    def raw(token: str) -> bytes:
        if token.endswith(end):
            return bytes(as_byte[c] for c in token[:-len(end)]) + b"\0"
        return bytes(as_byte[c] for c in token)

    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merged = [a + b for a, b in pairs]
    special = {t["content"] for t in spec.get("added_tokens", [])}
    order = [t for t in vocab if len(t.removesuffix(end)) == 1] + merged
    ranks: dict[bytes, int] = {}
    ids = []
    for token in sorted(order[:len(order) - len(merged)], key=lambda t: not t.endswith(end)) + merged:
        if token not in special and raw(token) not in ranks:
            ranks[raw(token)] = len(ids)
            ids.append(vocab[token])
    ranks.setdefault(b"\0", len(ids))
    id_of = np.array([*ids, 0], "<u4")
    coder = tiktoken.Encoding("own", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray | None:
        if "\0" in text or any(s in text for s in special):
            return None
        found = _WORD_END_LATIN.findall(text.lower())
        return id_of[coder.encode_to_numpy("\0".join(found) + "\0")] if found else id_of[:0]

    return encode


class Encoder:
    """Token ids of texts, as unsigned 32-bit arrays."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.fast = _fast_byte_level(spec) or _fast_word_end(spec)

    def _fast_for(self, text: str) -> bool:
        try:
            raw = text.encode("latin-1")
        except UnicodeEncodeError:
            return False
        for at in range(0, len(raw) - _RUN, _RUN):
            part = raw[at:at + _RUN]
            if b" " not in part or part.isspace():
                return False
        return True

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        out = [self.fast(t) if self.fast and self._fast_for(t) else None for t in texts]
        rest = [i for i, x in enumerate(out) if x is None]
        for at in range(0, len(rest), _LIBRARY_CALL):
            some = rest[at:at + _LIBRARY_CALL]
            found = self.library.encode_batch_fast([texts[i] for i in some], add_special_tokens=False)
            for i, encoding in zip(some, found):
                out[i] = np.array(encoding.ids, "<u4")
        return out


@lru_cache(maxsize=4)
def load_encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, read once by each Python worker."""
    return Encoder(path)
