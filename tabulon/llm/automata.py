"""Probabilistic automata inferred from example sequences by merging prefix-tree states.

The examples form a prefix tree with counts.  States are visited in breadth-
first order, and a state is merged into an earlier one when no observed
frequency below them differs by more than a Hoeffding bound allows.  The
training table is small, so this runs where it is called.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Sequence

#: A sequence ends with this symbol.
END = ""
#: Probability of a symbol that a state has never seen.
UNSEEN = 1e-8


class Automaton:
    """A deterministic probabilistic automaton; state 0 is the start."""

    def __init__(self, examples: Iterable[Sequence[str]], alpha: float = 0.05):
        self.counts: list[dict[str, int]] = [{}]
        self.next: list[dict[str, int]] = [{}]
        for text in examples:
            self._add(text)
        self._bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()
        self.totals = [sum(c.values()) for c in self.counts]
        self._usual = self._usual_targets()

    def _add(self, text: Sequence[str]) -> None:
        state = 0
        for symbol in text:
            self.counts[state][symbol] = self.counts[state].get(symbol, 0) + 1
            if symbol not in self.next[state]:
                self.next[state][symbol] = len(self.next)
                self.next.append({})
                self.counts.append({})
            state = self.next[state][symbol]
        self.counts[state][END] = self.counts[state].get(END, 0) + 1

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            na, nb = sum(self.counts[a].values()), sum(self.counts[b].values())
            bound = self._bound * (1 / math.sqrt(na) + 1 / math.sqrt(nb))
            for symbol in self.counts[a].keys() | self.counts[b].keys():
                if abs(self.counts[a].get(symbol, 0) / na - self.counts[b].get(symbol, 0) / nb) > bound:
                    return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            for symbol, n in self.counts[state].items():
                self.counts[into][symbol] = self.counts[into].get(symbol, 0) + n
            for symbol, child in self.next[state].items():
                if symbol in self.next[into]:
                    pairs.append((self.next[into][symbol], child))
                else:
                    self.next[into][symbol] = child

    def _merge_states(self) -> None:
        kept = [0]
        edges = deque((0, s) for s in sorted(self.next[0]))
        while edges:
            parent, symbol = edges.popleft()
            state = self.next[parent][symbol]
            if state in kept:
                continue
            for earlier in kept:
                if self._compatible(earlier, state):
                    self.next[parent][symbol] = earlier
                    self._fold(earlier, state)
                    edges.extend((earlier, s) for s in sorted(self.next[earlier]) if self.next[earlier][s] not in kept)
                    break
            else:
                kept.append(state)
                edges.extend((state, s) for s in sorted(self.next[state]))

    def _usual_targets(self) -> dict[str, int]:
        """Where each symbol leads most often, over all states that can be reached."""
        seen, open_states, edges = {0}, [0], {}
        while open_states:
            state = open_states.pop()
            for symbol, child in self.next[state].items():
                edges[symbol] = max(edges.get(symbol, (0, 0)), (self.counts[state][symbol], child))
                if child not in seen:
                    seen.add(child)
                    open_states.append(child)
        return {symbol: child for symbol, (_, child) in edges.items()}

    def log_likelihood(self, text: Sequence[str]) -> float:
        """Mean natural log probability per symbol, the end included.

        After a symbol that is unseen in its state, reading goes on where the
        symbol usually leads; one that is unseen everywhere changes nothing.
        """
        total, state = 0.0, 0
        for symbol in (*text, END):
            n = self.counts[state].get(symbol, 0)
            total += math.log(n / self.totals[state]) if n else math.log(UNSEEN)
            state = self.next[state].get(symbol, self._usual.get(symbol, state))
        return total / (len(text) + 1)
