"""Matching lengths of sequences against each other through a suffix automaton."""

from __future__ import annotations

from collections.abc import Sequence


def match_lengths(sequences: Sequence[Sequence[int]]) -> list[list[int]]:
    """For every place in the sequences, the length of the longest run that ends there and at another place too.

    The sequences hold numbers from 0. They may overlap with themselves; a run
    lies within one sequence. One automaton reads them all, each after a
    separator of its own. What a state's suffix link leads to is the longest
    suffix that has another end as well.
    """
    steps, length, link = [{}], [0], [-1]
    last, places = 0, []
    for number, sequence in enumerate(sequences):
        first = len(places)
        for symbol in (~number, *sequence):
            new = len(steps)
            steps.append({})
            length.append(length[last] + 1)
            link.append(0)
            state = last
            while state >= 0 and symbol not in steps[state]:
                steps[state][symbol] = new
                state = link[state]
            if state >= 0:
                after = steps[state][symbol]
                if length[after] > length[state] + 1:
                    # Only the shorter runs of this state also end here; they get a state of their own.
                    short = len(steps)
                    steps.append(steps[after].copy())
                    length.append(length[state] + 1)
                    link.append(link[after])
                    link[after] = short
                    while state >= 0 and steps[state].get(symbol) == after:
                        steps[state][symbol] = short
                        state = link[state]
                    after = short
                link[new] = after
            last = new
            places.append(new)
        places[first] = None
    found = []
    for place in places:
        if place is None:
            found.append([])
        else:
            found[-1].append(length[link[place]])
    return found
