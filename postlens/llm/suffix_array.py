"""Suffix array by linear grouping.

Suffixes are first grouped by their longest prefix that is a Lyndon word. Groups are taken in descending order;
each suffix of a group points to the nearest earlier suffix in a lower group, and suffixes pointed to move up to a
new group right above their old one, the more pointers the higher. When all groups have been taken, one pass
over the growing array emits every group's suffixes in order. Nothing is renamed or sorted again.
"""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes of ``text`` in lexicographic order; a suffix sorts before its extensions."""
    n = len(text)
    if not n:
        return []
    used = sorted(set(text))
    number = {symbol: k for k, symbol in enumerate(used)}
    group = [number[symbol] for symbol in text]
    members: list[list[int]] = [[] for _ in used]
    for place, g in enumerate(group):
        members[g].append(place)
    alive = [len(places) for places in members]
    # Neighbours in the order of the groups, to insert new ones.
    lower, higher = list(range(-1, len(used) - 1)), [*range(1, len(used)), -1]
    smaller, jump, taken = [-1] * n, list(range(-1, n - 1)), bytearray(n)
    order, current = [], len(used) - 1
    while current >= 0:
        own = members[current]
        if len(own) != alive[current]:
            own = members[current] = [place for place in own if group[place] == current]
        for place in own:
            taken[place] = 1
        pointers: dict[int, int] = {}
        for place in own:
            target = jump[place]
            if target >= 0 and taken[target]:
                passed = [place]
                while target >= 0 and taken[target]:
                    passed.append(target)
                    target = jump[target]
                for k in passed:
                    jump[k] = target
            smaller[place] = target
            if target >= 0:
                pointers[target] = pointers.get(target, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for target, count in pointers.items():
            # A suffix alone in its group has no one to part from.
            if alive[old := group[target]] > 1:
                moved.setdefault((-count, old), []).append(target)
        for (_, old), places in sorted(moved.items()) if len(moved) > 1 else moved.items():
            if len(places) == alive[old]:
                continue
            alive[old] -= len(places)
            alive.append(len(places))
            new = len(members)
            members.append(places)
            for place in places:
                group[place] = new
            above = higher[old]
            lower.append(old)
            higher.append(above)
            higher[old] = new
            if above >= 0:
                lower[above] = new
        order.append(current)
        current = lower[current]
    free, at = [0] * len(members), 0
    for g in reversed(order):
        free[g] = at
        at += len(members[g])
    array, placed = [-1] * n, bytearray(n)
    # The empty suffix comes first and places the suffixes whose Lyndon word ends the text.
    for k in range(-1, n):
        place = (array[k] if k >= 0 else n) - 1
        while place >= 0 and not placed[place]:
            g = group[place]
            array[free[g]] = place
            free[g] += 1
            placed[place] = 1
            place = smaller[place]
    return array
