"""Deep-shallow suffix sorting of chosen positions in a byte text."""

from __future__ import annotations

import numpy as np

WORD = 8                # bytes that one shallow step compares
SHALLOW = 2             # steps before a group is left to a blind trie


class BlindTrie:
    """A trie that stores only where strings branch.

    Looking a string up follows branching bytes without comparing the rest; one
    comparison with the leaf found then tells how much the two share.
    """

    def __init__(self):
        self.root = None

    @staticmethod
    def _shared(a: bytes, b: bytes) -> int:
        differs = int.from_bytes(a, "big") ^ int.from_bytes(b, "big")
        return len(a) - (differs.bit_length() + 7) // 8

    def add(self, string: bytes, items: list[int]) -> None:
        """All strings of a trie have the same length."""
        leaf = (string, items)
        if self.root is None:
            self.root = leaf
            return
        node = self.root
        while isinstance(node, list):
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        shared = self._shared(string, node[0])
        if shared == len(string):
            node[1].extend(items)
            return
        above, node = None, self.root
        while isinstance(node, list) and node[0] < shared:
            above, node = node, node[1][string[node[0]]]
        if isinstance(node, list) and node[0] == shared:
            node[1][string[shared]] = leaf
            return
        other = node
        while isinstance(other, list):
            other = next(iter(other[1].values()))
        branch = [shared, {string[shared]: leaf, other[0][shared]: node}]
        if above is None:
            self.root = branch
        else:
            above[1][string[above[0]]] = branch

    def leaves(self) -> list[list[int]]:
        """Items of equal strings together, in the order of the strings."""
        out, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            node = open_nodes.pop()
            if isinstance(node, list):
                open_nodes += [node[1][c] for c in sorted(node[1], reverse=True)]
            else:
                out.append(node[1])
        return out


def sort_suffixes(text: bytes, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at ``starts`` by their first ``depth`` bytes, and
    for each place in that order the number of its group of equal prefixes.

    The shallow part is a multikey sort whose characters are eight bytes wide:
    each step sorts the groups still tied by their next character.  Groups that
    stay tied share a long prefix and are ordered by a blind trie each.  The text
    must reach ``depth`` and eight more bytes past every start.
    """
    words = np.ndarray(len(text) - WORD + 1, ">u8", text, strides=(1,))     # one from each byte
    order = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    for step in range(min(SHALLOW, depth // WORD)):
        if not len(tied):
            break
        key = words[starts[order[tied]] + step * WORD].astype(np.uint64)
        by = np.lexsort((key, group[tied]))
        order[tied], key = order[tied][by], key[by]
        new = np.zeros(len(order), bool)
        new[tied[1:]] = key[1:] != key[:-1]
        new[1:] |= group[1:] != group[:-1]
        group = np.cumsum(new)
        size = np.bincount(group)
        tied = np.flatnonzero(size[group] > 1)
    if not len(tied):
        return order, group
    items, begins, places = order[tied].tolist(), starts[order[tied]].tolist(), tied.tolist()
    ordered, begun, low = [], [], 0                 # begun: places where new groups begin
    for high in [*(np.flatnonzero(np.diff(group[tied])) + 1).tolist(), len(tied)]:
        strings: dict[bytes, list[int]] = {}
        for item, begin in zip(items[low:high], begins[low:high], strict=True):
            strings.setdefault(text[begin:begin + depth], []).append(item)
        trie, low = BlindTrie(), high
        for string, equal in strings.items():
            trie.add(string, equal)
        for k, equal in enumerate(trie.leaves()):
            if k:
                begun.append(places[len(ordered)])
            ordered += equal
    order[tied] = ordered
    extra = np.zeros(len(order), np.int64)
    extra[begun] = 1
    return order, group + np.cumsum(extra)
