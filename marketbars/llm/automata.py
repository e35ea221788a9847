"""Probabilistic automata for credential formats, inferred with ALERGIA.

Follows Carrasco and Oncina (1994): build a frequency prefix tree from the examples, then merge
states whose downstream transition frequencies do not differ significantly. Edges are labelled with
character classes, so a format can be learned from a few examples. Each state also counts individual
characters, which lets it learn fixed prefixes.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import cached_property

import numpy as np

END = " "
_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
    "+/",
    "_-",
    ".",
    "=",
    END,
)
CLASS_OF = {character: members for members in _CLASSES for character in members}
_PSEUDO_COUNT = 0.5
_FEW_STRINGS = 32

# One mapping per state: character -> (cost in bits, next state). State 0 is the initial state.
Automaton = list[dict[str, tuple[float, int]]]


class _State:
    """A prefix tree state reached by the given examples after `depth` characters.

    Children are expanded lazily to avoid storing a state for every character of a long example.
    """

    def __init__(self, examples: Sequence[str] = (), depth: int = 0):
        self.characters = Counter(example[depth] for example in examples)
        self.classes = Counter(CLASS_OF[example[depth]] for example in examples)
        self._examples, self._depth = examples, depth

    @cached_property
    def following(self) -> dict[str, "_State"]:
        """Mutable mapping of successor states, cached on first access."""
        return self.peek()

    def peek(self) -> dict[str, "_State"]:
        """Return the successor states without caching them. Treat the result as read-only."""
        if "following" in vars(self):
            return self.following
        by_symbol = defaultdict(list)
        for example in self._examples:
            by_symbol[CLASS_OF[example[self._depth]]].append(example)
        by_symbol.pop(END, None)
        return {
            symbol: _State(examples, self._depth + 1)
            for symbol, examples in by_symbol.items()
        }


def infer_automaton(examples: Sequence[str], significance: float = 0.05) -> Automaton:
    """Infer an automaton from example strings over the `CLASS_OF` alphabet."""
    states = [_State([example + END for example in examples])]
    fallback = _State()
    for example in examples:
        fallback.characters.update(example + END)
        fallback.classes.update(map(CLASS_OF.get, example + END))

    tolerance = math.sqrt(math.log(2 / significance) / 2)
    while edge := _most_frequent_frontier_edge(states):
        parent, symbol = edge
        state = parent.following[symbol]
        merge_target = next(
            (
                accepted
                for accepted in states
                if _are_compatible(accepted, state, tolerance)
            ),
            None,
        )
        if merge_target is None:
            states.append(state)
        else:
            parent.following[symbol] = merge_target
            _merge_states(state, merge_target)

    # Unseen character classes transition to the fallback state, which only has global frequencies.
    state_ids = {state: state_id for state_id, state in enumerate([*states, fallback])}
    return [_build_transitions(state, fallback, state_ids) for state in state_ids]


def negative_log_likelihood(automaton: Automaton, text: str) -> float:
    """Return the string's negative log2 probability, or infinity if it has an unknown character."""
    nll, state = 0.0, 0
    for character in text + END:
        transition = automaton[state].get(character)
        if transition is None:
            return math.inf
        nll, state = nll + transition[0], transition[1]
    return nll


def min_negative_log_likelihoods(
    automata: Sequence[Automaton], texts: Sequence[str]
) -> np.ndarray:
    """Return each string's minimum `negative_log_likelihood` across the automata (vectorised)."""
    codes = np.frombuffer(END.join([*texts, ""]).encode("ascii", "replace"), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64) + 1
    longest, order = np.split(np.argsort(-sizes), [_FEW_STRINGS])
    starts = (np.cumsum(sizes) - sizes)[order]
    active_counts = len(order) - np.cumsum(np.bincount(sizes[order]))
    codes_by_step = [
        codes[starts[:count] + step] for step, count in enumerate(active_counts)
    ]

    min_nll = np.full(len(texts), np.inf)
    for automaton in automata:
        costs, targets = _build_transition_tables(automaton)
        nll = np.zeros(len(order))
        states = np.zeros(len(order), np.int64)
        for step_codes in codes_by_step:
            indices = states[: len(step_codes)] + step_codes
            nll[: len(step_codes)] += costs[indices]
            states = targets[indices]
        min_nll[order] = np.minimum(min_nll[order], nll)
        # Score the longest strings individually, since vectorising over only a few is slower.
        min_nll[longest] = np.minimum(
            min_nll[longest],
            [negative_log_likelihood(automaton, texts[i]) for i in longest],
        )
    return min_nll


def _build_transition_tables(automaton: Automaton) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of cost in bits and 128 * target, indexed by 128 * state + ASCII code."""
    costs = np.full(128 * len(automaton), np.inf)
    targets = np.zeros(128 * len(automaton), np.int64)
    for state, transitions in enumerate(automaton):
        for character, (cost, target) in transitions.items():
            index = 128 * state + ord(character)
            costs[index], targets[index] = cost, 128 * target
    return costs, targets


def _most_frequent_frontier_edge(states: list[_State]) -> tuple[_State, str] | None:
    """Return the most frequent edge from an accepted state to one not yet accepted or merged."""
    accepted = set(states)
    edges = [
        (state, symbol)
        for state in states
        for symbol, target in state.following.items()
        if target not in accepted
    ]
    return max(edges, key=lambda edge: edge[0].classes[edge[1]], default=None)


def _are_compatible(kept: _State, candidate: _State, tolerance: float) -> bool:
    """Return whether the Hoeffding bound holds for these states and all their descendant pairs."""
    pairs = [(kept, candidate)]
    while pairs:
        left, right = pairs.pop()
        m, n = left.classes.total(), right.classes.total()
        bound = tolerance * (m**-0.5 + n**-0.5)
        if any(
            abs(left.classes[symbol] / m - right.classes[symbol] / n) > bound
            for symbol in _CLASSES
        ):
            return False
        left_next, right_next = left.peek(), right.peek()
        pairs.extend(
            (left_next[symbol], right_next[symbol])
            for symbol in left_next.keys() & right_next.keys()
        )
    return True


def _merge_states(source_root: _State, target_root: _State) -> None:
    pairs = [(source_root, target_root)]
    while pairs:
        source, target = pairs.pop()
        target.classes.update(source.classes)
        target.characters.update(source.characters)
        for symbol, child in source.peek().items():
            if target.following.setdefault(symbol, child) is not child:
                pairs.append((child, target.following[symbol]))


def _build_transitions(
    state: _State, fallback: _State, state_ids: dict[_State, int]
) -> dict:
    transitions = {}
    for symbol, global_count in fallback.classes.items():
        class_count = state.classes[symbol]
        class_prob = (class_count + global_count / fallback.classes.total()) / (
            state.classes.total() + 1
        )
        target = state_ids[state.following.get(symbol, fallback)]
        for character in symbol:
            smoothed_count = state.characters[character] + _PSEUDO_COUNT
            conditional_prob = smoothed_count / (
                class_count + _PSEUDO_COUNT * len(symbol)
            )
            transitions[character] = -math.log2(class_prob * conditional_prob), target
    return transitions
