"""A generalised suffix automaton over sequences of token ids (Blumer et al., 1987)."""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Accepts every substring of the input sequences. Stored in flat arrays once built.

    A state represents substrings with the same set of end positions. `lengths` holds the length of
    each state's longest substring, and `links` holds its suffix link. State 0 is the empty string.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.lengths = array("i")
        self.links = array("i")
        transitions = _Moves()
        self._add_state(transitions, 0, -1)
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(transitions, state, token)
        self._bounds = array("i", [0])
        self._tokens = array("i")
        self._targets = array("i")
        for state in range(len(self.links)):
            for token, target in sorted(transitions.of(state)):
                self._tokens.append(token)
                self._targets.append(target)
            self._bounds.append(len(self._tokens))

    def stream(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        state = length = 0
        for token in tokens:
            while not (target := self._move(state, token)) and state:
                state = self.links[state]
                length = self.lengths[state]
            state, length = (target, length + 1) if target else (0, 0)
            yield state, length

    def windows(self, tokens: Iterable[int], size: int) -> Iterator[int]:
        """Yield the state for each sliding window of `size` tokens in an accepted sequence."""
        state = 0
        for count, token in enumerate(tokens, start=1):
            state = self._move(state, token)
            while self.lengths[self.links[state]] >= size:
                state = self.links[state]
            if count >= size:
                yield state

    def _move(self, state: int, token: int) -> int:
        end = self._bounds[state + 1]
        idx = bisect_left(self._tokens, token, self._bounds[state], end)
        return self._targets[idx] if idx < end and self._tokens[idx] == token else 0

    def _extend(self, transitions: "_Moves", state: int, token: int) -> int:
        if transitions.get(state, token):
            return self._direct_target(transitions, state, token)
        new_state = self._add_state(transitions, self.lengths[state] + 1, 0)
        while state >= 0 and not transitions.get(state, token):
            transitions.put(state, token, new_state)
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._direct_target(transitions, state, token)
        return new_state

    def _direct_target(self, transitions: "_Moves", state: int, token: int) -> int:
        """Return the state exactly one token longer, cloning the current target if necessary."""
        target = transitions.get(state, token)
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(transitions, length, self.links[target])
        for transition in transitions.of(target):
            transitions.put(clone, *transition)
        self.links[target] = clone
        while state >= 0 and transitions.get(state, token) == target:
            transitions.put(state, token, clone)
            state = self.links[state]
        return clone

    def _add_state(self, transitions: "_Moves", length: int, link: int) -> int:
        self.lengths.append(length)
        self.links.append(link)
        transitions.add_state()
        return len(self.links) - 1


class _Moves:
    """Build-time transition table. Most states have a single transition, so they need no dict."""

    def __init__(self):
        self._tokens = array("i")
        self._targets = array("i")
        self._further: dict[int, dict[int, int]] = {}

    def add_state(self) -> None:
        self._tokens.append(-1)
        self._targets.append(0)

    def get(self, state: int, token: int) -> int:
        """Return the target state, or 0 if there is no transition."""
        if self._tokens[state] == token:
            return self._targets[state]
        return self._further[state].get(token, 0) if state in self._further else 0

    def put(self, state: int, token: int, target: int) -> None:
        if self._tokens[state] in (-1, token):
            self._tokens[state], self._targets[state] = token, target
        else:
            self._further.setdefault(state, {})[token] = target

    def of(self, state: int) -> list[tuple[int, int]]:
        first = (
            [(self._tokens[state], self._targets[state])]
            if self._targets[state]
            else []
        )
        return [*first, *self._further.get(state, {}).items()]
