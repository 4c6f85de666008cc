"""A lexicon that also recognises misspelled terms."""

from __future__ import annotations

from collections.abc import Iterable


class FuzzyLexicon:
    """Finds whether a word is within a few edits of any term.

    The terms form a trie. A state is the set of (trie node, edits spent) that a
    word's letters so far can lead to: the Levenshtein automata of all terms run
    side by side on the trie. States and steps are remembered, so common
    beginnings cost a dictionary lookup per letter, and most words fail early.
    Terms of fewer than ``long_from`` letters must match exactly. Words in
    ``others`` are near a term but mean something else, and never match.
    """

    def __init__(self, terms: list[str], edits: int = 1, long_from: int = 4, others: Iterable[str] = ()):
        self.edits = edits
        self.others = frozenset(others)
        self.children: list[dict[str, int]] = [{}]
        self.allowed = [-1]  # edits a word may need to end at a node; -1: no term ends there
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(-1)
                node = self.children[node][letter]
            self.allowed[node] = edits if len(term) >= long_from else 0
        self.sets: list[frozenset[tuple[int, int]]] = []
        self.numbers: dict[frozenset[tuple[int, int]], int] = {}
        self.steps: list[dict[str, int]] = []
        self.ends: list[int] = []
        self.start = self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> int:
        """The number of a state, after adding what leaving out letters of a term can reach."""
        todo = list(reached)
        while todo:
            node, spent = todo.pop()
            if spent < self.edits:
                for child in self.children[node].values():
                    if (child, spent + 1) not in reached:
                        reached.add((child, spent + 1))
                        todo.append((child, spent + 1))
        key = frozenset(reached)
        if key not in self.numbers:
            self.numbers[key] = len(self.sets)
            self.sets.append(key)
            self.steps.append({})
            self.ends.append(min((s for n, s in key if s <= self.allowed[n]), default=-1))
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, spent in self.sets[state]:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], spent))
            if spent < self.edits:
                reached.add((node, spent + 1))
                reached.update((child, spent + 1) for child in self.children[node].values())
        self.steps[state][letter] = following = self._state(reached)
        return following

    def distance(self, word: str) -> int:
        """Edits from ``word`` to the nearest term, or -1 if none is near enough."""
        if word in self.others:
            return -1
        state = self.start
        for letter in word:
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if not self.sets[state]:
                return -1
        return self.ends[state]
