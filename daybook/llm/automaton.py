"""A generalised suffix automaton, which recognises every contiguous subsequence of a set of word sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

ROOT_STATE = 0


class SuffixAutomaton:
    """Suffix automaton in which each state represents the substrings that share the same end positions.

    `length[state]` is the word count of the state's longest substring. `link[state]` is its suffix link: the state
    of the longest suffix that also ends at other positions. There are fewer than two states and three transitions
    per input word.
    """

    def __init__(self, sequences: Iterable[Sequence[Hashable]]) -> None:
        self.length = [0]
        self.link = [-1]
        self._next = [{}]
        for sequence in sequences:
            state = ROOT_STATE
            for word in sequence:
                state = self._extend(state, word)

    def longest_matches(self, words: Iterable[Hashable]) -> Iterator[tuple[int, int]]:
        """For each word, yield the state and length of the longest indexed substring that ends at that word."""
        transitions = self._next
        link = self.link
        length = self.length
        state = match_length = ROOT_STATE
        for word in words:
            while state != ROOT_STATE and word not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state].get(word, ROOT_STATE)
            match_length += state != ROOT_STATE
            yield state, match_length

    def _extend(self, last_state: int, word: Hashable) -> int:
        if word in self._next[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add(self.length[last_state] + 1, ROOT_STATE, {})
        state = last_state
        while state >= 0 and word not in self._next[state]:
            self._next[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: Hashable) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning the target if needed."""
        target = self._next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(
            self.length[state] + 1, self.link[target], dict(self._next[target])
        )
        self.link[target] = clone
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self.link[state]
        return clone

    def _add(self, length: int, link: int, transitions: dict) -> int:
        self.length.append(length)
        self.link.append(link)
        self._next.append(transitions)
        return len(self.length) - 1
