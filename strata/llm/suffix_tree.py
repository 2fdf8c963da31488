"""Suffix trees by Ukkonen's algorithm, and how far any two suffixes of a text agree, in constant time for each pair."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class SuffixTree:
    """The suffixes of ``text``, whose symbols are numbers from 1 up. Its end is a symbol smaller than all others."""

    def __init__(self, text: Sequence[int]):
        self.text = [*text, 0]
        self.width = max(self.text) + 1
        self.starts, self.ends = [0], [0]  # of each node's edge; leaves end at the end of the text
        self._build()
        keys = np.fromiter(self.children, np.int64, len(self.children))
        nodes = np.fromiter(self.children.values(), np.int64, len(self.children))
        order = np.argsort(keys)
        self.below = nodes[order].tolist()  # children by parent, then by symbol
        self.first = np.searchsorted(keys[order], np.arange(len(self.starts) + 1) * self.width).tolist()

    def _build(self) -> None:
        text, width, starts, ends = self.text, self.width, self.starts, self.ends
        size, links, children = len(text), [0], {}
        self.children, self.suffixes = children, [-1]
        node = edge = length = waiting = made = 0
        for at, symbol in enumerate(text):
            waiting, unlinked = waiting + 1, 0
            while waiting:
                if not length:
                    edge = at
                key = node * width + text[edge]
                child = children.get(key)
                if child is None:
                    above = node
                    children[key] = len(starts)
                else:
                    span = min(ends[child], at + 1) - starts[child]
                    if length >= span:
                        edge, length, node = edge + span, length - span, child
                        continue
                    middle = starts[child] + length
                    if text[middle] == symbol:
                        links[unlinked] = node if unlinked else 0
                        length += 1
                        break
                    above = children[key] = len(starts)
                    starts.append(starts[child])
                    ends.append(middle)
                    links.append(0)
                    self.suffixes.append(-1)
                    starts[child] = middle
                    children[above * width + text[middle]] = child
                    children[above * width + symbol] = len(starts)
                starts.append(at)
                ends.append(size)
                links.append(0)
                self.suffixes.append(made)  # leaves appear in the order of their suffixes
                made += 1
                if unlinked:
                    links[unlinked] = above
                unlinked = above
                waiting -= 1
                if node:
                    node = links[node]
                elif length:
                    length, edge = length - 1, at - waiting + 1

    def tour(self, reverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Leaves in the order of an Euler tour: the rank of each suffix, and the depth of the highest node between each
        leaf and the one before. With ``reverse`` the symbols are in reverse order, but the end stays the smallest."""
        starts, ends, below, first, suffixes = self.starts, self.ends, self.below, self.first, self.suffixes
        depths, found, lows, low = [0] * len(starts), [], [], 0
        stack = [0]
        while stack:
            node = stack.pop()
            if node < 0:
                low = min(low, depths[~node])
                continue
            children = below[first[node] : first[node + 1]]
            if not children:
                found.append(suffixes[node])
                lows.append(low)
                low = len(self.text)
                continue
            if not reverse:
                children.reverse()
            elif self.text[starts[children[0]]] == 0:
                children.append(children.pop(0))
            depth = depths[node]
            for child in children:
                depths[child] = depth + ends[child] - starts[child]
                stack += (~node, child)
        ranks = np.empty(len(found), np.int64)
        ranks[found] = np.arange(len(found))
        return ranks, np.array(lows)


class CommonPrefixes:
    """How many symbols two suffixes share: the least depth on the tour between their leaves, from a table of minima."""

    def __init__(self, ranks: np.ndarray, lows: np.ndarray):
        self.ranks, self.minima = ranks, [lows]
        while 2 << len(self.minima) <= 2 * len(lows):
            last, half = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Of the suffixes that start at ``left`` and ``right``, which must differ."""
        a, b = self.ranks[left], self.ranks[right]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            row = self.minima[k]
            found[at] = np.minimum(row[low[at]], row[high[at] - (1 << int(k))])
        return found
