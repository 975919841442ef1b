"""A generalised suffix automaton over token sequences, with a helper that chains its matches into spans."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """An exact match of `length` tokens, beginning at `start` in the text and `template_start` in the template."""

    template: int
    start: int
    template_start: int
    length: int


class Chain(NamedTuple):
    """A run of matches in the same order in the text and the template. `covered` is the number of matched tokens."""

    template: int
    start: int
    stop: int
    template_stop: int
    covered: int


class SuffixAutomaton:
    """Accepts every substring of the given templates, using at most two states per token (Blumer et al., 1987).

    A match is reported if it has at least `min_length` tokens or covers a whole template.
    """

    def __init__(self, templates: Sequence[Sequence[Hashable]], min_length: int):
        self._next: list[dict[Hashable, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for template in templates:
            state = 0
            for token in template:
                state = self._extend(state, token)
        self._needed = [min(min_length, len(template)) for template in templates]
        self._endings = self._find_endings(templates)

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (position, state, length) for the longest template substring ending at each position, if any."""
        transitions = self._next
        suffix_links = self._link
        max_lengths = self._longest
        state = length = 0
        for position, token in enumerate(tokens):
            if token not in transitions[0]:
                state = length = 0
                continue
            while token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][token]
            length = length + 1
            yield position, state, length

    def matches(self, tokens: Iterable[Hashable]) -> list[Match]:
        """Return all maximal exact matches that meet their template's minimum length."""
        lengths = {}
        for position, state, max_length in self.matching_statistics(tokens):
            for (template_idx, end), common_length in self._endings[state].items():
                length = min(max_length, common_length)
                if length >= self._needed[template_idx]:
                    lengths[template_idx, position + 1 - length, end + 1 - length] = (
                        length
                    )
        return sorted(Match(*key, length) for key, length in lengths.items())

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[Hashable, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._next.append(transitions)
        return len(self._next) - 1

    def _extend(self, last_state: int, token: Hashable) -> int:
        if token in self._next[last_state]:
            return self._solid_target(last_state, token)
        new_state = self._add_state(self._longest[last_state] + 1, 0, {})
        state = last_state
        while state >= 0 and token not in self._next[state]:
            self._next[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_target(state, token)
        return new_state

    def _solid_target(self, state: int, token: Hashable) -> int:
        """Return the state whose longest string is that of `state` plus `token`, cloning the current target if needed."""
        target = self._next[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._longest[state] + 1, self._link[target], dict(self._next[target])
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(token) == target:
            self._next[state][token] = clone
            state = self._link[state]
        return clone

    def _suffix_states(self, state: int) -> Iterator[int]:
        while state > 0:
            yield state
            state = self._link[state]

    def _find_endings(
        self, templates: Sequence[Sequence[Hashable]]
    ) -> list[dict[tuple[int, int], int]]:
        """For each state, map (template, end position) to the length of the suffix shared with its longest string.

        Suffixes shorter than the template's minimum match length are omitted.
        """
        end_positions: list[list[tuple[int, int]]] = [[] for _ in self._next]
        for template_idx, template in enumerate(templates):
            for position, state, _ in self.matching_statistics(template):
                for suffix in self._suffix_states(state):
                    if self._longest[suffix] >= self._needed[template_idx]:
                        end_positions[suffix].append((template_idx, position))
        return [
            {
                end: self._longest[suffix]
                for suffix in reversed([*self._suffix_states(state)])
                for end in end_positions[suffix]
            }
            for state in range(len(end_positions))
        ]


def chain_matches(matches: Sequence[Match], max_gap: int) -> list[Chain]:
    """Return the highest-coverage chain for each template and start position.

    Each gap may span at most `max_gap` tokens in the text and in the template. `matches` must be sorted by template
    and start. Each match extends the best chain that ends just before it, if there is one.
    """
    best_chains: dict[tuple[int, int], Chain] = {}
    active_chains: list[Chain] = []
    for template_idx, start, template_start, length in matches:
        active_chains = [
            chain
            for chain in active_chains
            if chain.template == template_idx and start - chain.stop <= max_gap
        ]
        candidate = Chain(
            template_idx, start, start + length, template_start + length, length
        )
        for chain in active_chains:
            added_tokens = length - max(
                chain.stop - start, chain.template_stop - template_start, 0
            )
            is_within_gap = template_start - chain.template_stop <= max_gap
            if (
                added_tokens > 0
                and is_within_gap
                and chain.covered + added_tokens > candidate.covered
            ):
                candidate = candidate._replace(
                    start=chain.start, covered=chain.covered + added_tokens
                )
        active_chains.append(candidate)
        current_best = best_chains.setdefault(
            (template_idx, candidate.start), candidate
        )
        if candidate.covered > current_best.covered:
            best_chains[template_idx, candidate.start] = candidate
    return list(best_chains.values())
