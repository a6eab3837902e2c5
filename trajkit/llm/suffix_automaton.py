"""A generalised suffix automaton that indexes every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Each state represents the substrings with the same end positions. ``link`` holds each state's suffix link."""

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        prefix_ends = []
        for sequence_idx, sequence in enumerate(sequences):
            state = ROOT
            for position, token in enumerate(sequence):
                state = self._extend(state, token)
                prefix_ends.append((state, sequence_idx, position + 1))
        # For each state, the (sequence index, end position) of every occurrence of its substrings.
        self.places: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, sequence_idx, end in prefix_ends:
            while state != ROOT:
                self.places[state].append((sequence_idx, end))
                state = self.link[state]

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.longest.append(max_length)
        self.link.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _exact_target(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.longest[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= ROOT and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exact_target(state, token)
        new_state = self._add_state(self.longest[state] + 1, ROOT, {})
        while state >= ROOT and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= ROOT:
            self.link[new_state] = self._exact_target(state, token)
        return new_state

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each token, yield the length and state of the longest indexed substring that ends at that token."""
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield length, state
