"""Re-Pair compression of arrays of token ids, decodable from any place.

Frequent pairs of neighbouring ids are replaced by new ids (nonterminals),
again and again.  A grammar holds one rule (a pair) per nonterminal and the
number of tokens each expands to; with these lengths, a range of tokens is
found and decoded without expanding what lies before it.

Replacing one pair at a time reads the whole array once per rule.  A round
here takes many frequent pairs at once, chosen so that no id ends one pair and
begins another: their places then cannot overlap, and the order of replacement
does not matter.  In a run of one id, every other place is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Nonterminals stop here, so that symbols stay 16-bit.
MAX_SYMBOLS = 1 << 16

_SLOTS = 20
_SPREAD = np.uint32(0x9E3779B1)


@dataclass
class Grammar:
    """``symbols`` over ids below ``first_rule`` and the rules from there on."""

    first_rule: int
    rules: np.ndarray     # (n, 2) symbols, each rule using earlier ones only
    lengths: np.ndarray   # (n,) tokens that each rule expands to
    symbols: np.ndarray


def _slots(keys: np.ndarray) -> np.ndarray:
    return ((keys * _SPREAD) >> np.uint32(32 - _SLOTS)).astype(np.int64)


def _chosen_pairs(keys: np.ndarray, slots: np.ndarray, counts: np.ndarray, least: int, most: int) -> np.ndarray:
    """Pairs met about ``least`` times or more, most frequent first, that can't overlap each other."""
    owner = np.zeros(1 << _SLOTS, np.uint32)
    owner[slots] = keys
    full = np.flatnonzero(counts >= least)
    full = full[np.argsort(-counts[full], kind="stable")][:4 * most]
    ends: set[int] = set()
    begins: set[int] = set()
    chosen = []
    for key in owner[full].tolist():
        a, b = key >> 16, key & 0xFFFF
        if a not in ends and b not in begins and (a != b or a not in begins and a not in ends):
            begins.add(a)
            ends.add(b)
            chosen.append(key)
            if len(chosen) == most:
                break
    return np.array(chosen, np.uint32)


def _every_other(places: np.ndarray) -> np.ndarray:
    """``places`` without the second, fourth, ... of neighbours: a run of one id holds half as many pairs."""
    number = np.arange(len(places))
    begins = np.r_[True, places[1:] != places[:-1] + 1]
    return (number - np.maximum.accumulate(np.where(begins, number, 0))) % 2 == 0


def compress(ids: np.ndarray, first_rule: int, per_round: int = 4000, least: int = 16) -> Grammar:
    """Build the grammar of ``ids``, all below ``first_rule`` (at most 65,536).

    Goes on until no pair is met ``least`` times or the 16-bit symbols run out.
    Whatever is chosen, expansion gives ``ids``.
    """
    symbols = ids.astype(np.uint16)
    rules = np.empty((0, 2), np.uint16)
    lengths = np.ones(first_rule, np.int64)
    # A pair that is rare stays so unless a new symbol is in it; only the other places are counted again.
    open_ = np.arange(max(0, len(symbols) - 1))
    while len(open_) >= least and first_rule + len(rules) < MAX_SYMBOLS:
        keys = ((symbols[:-1].astype(np.uint32) << np.uint32(16)) | symbols[1:])[open_]
        slots = _slots(keys)
        counts = np.bincount(slots, minlength=1 << _SLOTS)
        frequent = np.flatnonzero((counts >= least)[slots])
        open_, keys, slots = open_[frequent], keys[frequent], slots[frequent]
        pairs = _chosen_pairs(keys, slots, counts, least, min(per_round, MAX_SYMBOLS - first_rule - len(rules)))
        if not len(pairs):
            break
        rule_of = np.full(1 << _SLOTS, -1, np.int32)
        rule_of[_slots(pairs)] = np.arange(len(pairs))
        rule = rule_of[slots]
        found = np.flatnonzero(rule >= 0)
        found = found[pairs[rule[found]] == keys[found]]
        found = found[_every_other(open_[found])]
        places = open_[found]
        new = np.stack([pairs >> np.uint32(16), pairs & np.uint32(0xFFFF)], 1).astype(np.uint16)
        symbols[places] = first_rule + len(rules) + rule[found]
        again = np.zeros(len(symbols), bool)
        again[open_] = True
        again[places] = True
        again[np.maximum(places - 1, 0)] = True
        keep = np.ones(len(symbols), bool)
        keep[places + 1] = False
        symbols = symbols[keep]
        open_ = np.flatnonzero(again[keep][:-1])
        rules = np.concatenate([rules, new])
        lengths = np.concatenate([lengths, lengths[new].sum(1)])
    return Grammar(first_rule, rules, lengths[first_rule:], symbols)


class Decoder:
    """Reads any range of a grammar's tokens."""

    def __init__(self, grammar: Grammar):
        self.grammar = grammar
        lengths = np.ones(grammar.first_rule + len(grammar.rules), np.int64)
        lengths[grammar.first_rule:] = grammar.lengths
        self.symbol_ends = np.cumsum(lengths[grammar.symbols])
        self.lengths = lengths
        self.flat_start = np.zeros(len(lengths), np.int64)
        self.flat_start[:grammar.first_rule] = np.arange(grammar.first_rule)
        parts = [np.arange(grammar.first_rule, dtype=np.uint16)]
        expanded: list[np.ndarray] = []
        of = lambda s: parts[0][s:s + 1] if s < grammar.first_rule else expanded[s - grammar.first_rule]
        for a, b in grammar.rules.tolist():
            expanded.append(np.concatenate([of(a), of(b)]))
        if expanded:
            sizes = grammar.lengths
            self.flat_start[grammar.first_rule:] = grammar.first_rule + np.cumsum(sizes) - sizes
        self.flat = np.concatenate(parts + expanded)

    def __len__(self) -> int:
        return int(self.symbol_ends[-1]) if len(self.symbol_ends) else 0

    def read(self, start: int, stop: int) -> np.ndarray:
        """Tokens ``start`` to ``stop`` (exclusive), expanding only the symbols they touch."""
        if stop <= start:
            return np.empty(0, np.uint16)
        first = int(np.searchsorted(self.symbol_ends, start, "right"))
        last = int(np.searchsorted(self.symbol_ends, stop - 1, "right")) + 1
        symbols = self.grammar.symbols[first:last]
        sizes = self.lengths[symbols]
        ends = np.cumsum(sizes)
        places = np.repeat(self.flat_start[symbols] - (ends - sizes), sizes) + np.arange(ends[-1])
        before = int(self.symbol_ends[first] - sizes[0])
        return self.flat[places][start - before:stop - before]
