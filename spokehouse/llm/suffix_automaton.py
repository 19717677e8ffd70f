"""A generalised suffix automaton over multiple word sequences (Blumer et al., 1987)."""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain

ROOT = 0


class SuffixAutomaton:
    """Accepts every contiguous subsequence of the items, which are lists of word ids.

    A window is `window` consecutive words of an item, or the entire item if it is shorter. Each
    state represents at most one window, so the state id identifies the window. The automaton has
    fewer than two states and three transitions per word, all stored in flat arrays.
    """

    def __init__(self, items: Sequence[Sequence[int]], window: int):
        transitions, links, lengths = _build_automaton(items)
        self.links = array("i", links)
        self.lengths = array("i", lengths)
        self.first_edge = array("i", accumulate(map(len, transitions), initial=0))
        self.words = array("i", chain.from_iterable(map(sorted, transitions)))
        self.targets = array(
            "i", (edges[word] for edges in transitions for word in sorted(edges))
        )

        self.widths = array("i", bytes(4 * len(links)))
        items_by_state = defaultdict(set)
        for item_index, item in enumerate(items):
            width = min(window, len(item))
            state = ROOT
            for words_read, word in enumerate(item, 1):
                state = transitions[state][word]
                while lengths[links[state]] >= width:
                    state = links[state]
                if words_read >= width:
                    self.widths[state] = width
                    items_by_state[state].add(item_index)
        postings = [items_by_state.get(state, ()) for state in range(len(links))]
        self.first_holder = array("i", accumulate(map(len, postings), initial=0))
        self.holders = array("i", chain.from_iterable(postings))

        # The nearest suffix-link ancestor that represents a window, or the root if there is none.
        self.shorter_window = array("i", bytes(4 * len(links)))
        for state in sorted(range(1, len(links)), key=lengths.__getitem__):
            link = links[state]
            self.shorter_window[state] = (
                link if self.widths[link] else self.shorter_window[link]
            )

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Scan a stream of words, tracking the longest match ending at each position.

        Yields (end position, window state, longest match length) for each window occurrence.
        """
        first_edge = self.first_edge
        labels = self.words
        widths = self.widths
        state, match_length = ROOT, 0
        for end, word in enumerate(words, 1):
            while True:
                edge_end = first_edge[state + 1]
                edge = bisect_left(labels, word, first_edge[state], edge_end)
                if edge < edge_end and labels[edge] == word:
                    state = self.targets[edge]
                    match_length = match_length + 1
                    break
                if state == ROOT:
                    break
                state = self.links[state]
                match_length = self.lengths[state]

            window = (
                state
                if 0 < widths[state] <= match_length
                else self.shorter_window[state]
            )
            while window != ROOT:
                yield end, window, match_length
                window = self.shorter_window[window]

    def items_with(self, window: int) -> Sequence[int]:
        return self.holders[self.first_holder[window] : self.first_holder[window + 1]]


def _build_automaton(
    items: Sequence[Sequence[int]],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Return each state's transitions, suffix link, and longest word sequence length."""
    transitions, links, lengths = [{}], [-1], [0]

    def add_state(edges: dict[int, int], link: int, length: int) -> int:
        transitions.append(edges)
        links.append(link)
        lengths.append(length)
        return len(links) - 1

    def get_or_clone_successor(state: int, word: int) -> int:
        """Return the state whose longest sequence is that of `state` plus `word`, cloning if needed."""
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = add_state(dict(transitions[target]), links[target], lengths[state] + 1)
        links[target] = clone
        while state >= ROOT and transitions[state][word] == target:
            transitions[state][word] = clone
            state = links[state]
        return clone

    def extend(state: int, word: int) -> int:
        if word in transitions[state]:
            return get_or_clone_successor(state, word)
        new_state = add_state({}, ROOT, lengths[state] + 1)
        while state >= ROOT and word not in transitions[state]:
            transitions[state][word] = new_state
            state = links[state]
        if state >= ROOT:
            links[new_state] = get_or_clone_successor(state, word)
        return new_state

    for item in items:
        state = ROOT
        for word in item:
            state = extend(state, word)
    return transitions, links, lengths
