"""Probabilistic automata learned from example strings by merging states.

All examples form a prefix tree whose states count how often they are passed, left by
each symbol and ended in.  Two states are compatible when none of these shares
differs by more than chance allows (Hoeffding's bound), there and in all states below.
Merging compatible states turns a tree that knows its examples by heart into a small
automaton that knows their format.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

#: Confidence of the test: larger values merge less.
ALPHA = 0.05

_CLASSES = {**dict.fromkeys("0123456789", "d"), **dict.fromkeys("abcdef", "h"),
            **dict.fromkeys("ghijklmnopqrstuvwxyz", "l"), **dict.fromkeys("ABCDEF", "H"),
            **dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "L")}
_CLASS_OF = str.maketrans(_CLASSES)
_CLASS_SIZE = {"d": 10, "h": 6, "l": 20, "H": 6, "L": 20}


class FormatAutomaton:
    """An automaton over character classes; characters of a class are equally likely."""

    def __init__(self, examples: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        self.left: list[dict[str, int]] = [{}]
        self.ended = [0]
        for text in examples:
            state = 0
            for symbol in text.translate(_CLASS_OF):
                self.left[state][symbol] = self.left[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.left.append({})
                    self.ended.append(0)
                state = self.next[state][symbol]
            self.ended[state] += 1
        self._merge_states()
        self._drop_unreachable()
        self._logs = [{s: math.log((n + 0.05) / (self._passed(q) + 1.5) / _CLASS_SIZE.get(s, 1))
                       for s, n in self.left[q].items()} for q in range(len(self.next))]

    def _passed(self, state: int) -> int:
        return self.ended[state] + sum(self.left[state].values())

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._passed(a), self._passed(b)
            if not n or not m:
                continue
            bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (n ** -0.5 + m ** -0.5)
            if abs(self.ended[a] / n - self.ended[b] / m) > bound:
                return False
            for symbol in self.left[a].keys() | self.left[b].keys():
                if abs(self.left[a].get(symbol, 0) / n - self.left[b].get(symbol, 0) / m) > bound:
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a subtree's counts to the automaton from ``into`` on."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.ended[a] += self.ended[b]
            for symbol, count in self.left[b].items():
                self.left[a][symbol] = self.left[a].get(symbol, 0) + count
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
                else:
                    self.next[a][symbol] = self.next[b][symbol]

    def _merge_states(self) -> None:
        """Visit states breadth first; merge each into a settled one or settle it too."""
        settled, queue = [0], [(0, s) for s in sorted(self.next[0])]
        while queue:
            parent, symbol = queue.pop(0)
            state = self.next[parent][symbol]
            if state in settled:
                continue
            twin = next((q for q in settled if self._compatible(q, state)), None)
            if twin is None:
                settled.append(state)
                queue += [(state, s) for s in sorted(self.next[state])]
            else:
                self.next[parent][symbol] = twin
                self._fold(twin, state)
                queue += [(q, s) for q in settled for s in sorted(self.next[q])
                          if self.next[q][s] not in settled and (q, s) not in queue]

    def _drop_unreachable(self) -> None:
        order = [0]
        for state in order:
            order += [q for q in dict.fromkeys(self.next[state].values()) if q not in order]
        number = {old: new for new, old in enumerate(order)}
        self.next = [{s: number[q] for s, q in self.next[old].items()} for old in order]
        self.left = [self.left[old] for old in order]
        self.ended = [self.ended[old] for old in order]

    def log_likelihood(self, text: str) -> float:
        """Natural logarithm of the chance that the format spells ``text``, its end left open."""
        state, total = 0, 0.0
        for symbol in text.translate(_CLASS_OF):
            step = self._logs[state].get(symbol) if state >= 0 else None
            if step is None:
                # Off the format: an unexpected character, after which nothing is known.
                total += math.log(1e-4)
                state = state if state >= 0 else -1
                continue
            total += step
            state = self.next[state][symbol]
        return total
