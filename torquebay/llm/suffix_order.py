"""Order of byte strings by deep-shallow sorting.

A multikey quicksort orders the strings by their first bytes.  Strings that still
agree at the shallow depth have a long common prefix, which a comparison sort would
read again and again; a blind trie orders them by looking only at the bytes where
they branch, with one full comparison for each string.
"""

from __future__ import annotations

WORD = 8
SHALLOW_DEPTH = 3 * WORD


def common_prefix(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share."""
    shortest = min(len(a), len(b))
    differ = int.from_bytes(a[:shortest], "big") ^ int.from_bytes(b[:shortest], "big")
    return shortest - (differ.bit_length() + 7) // 8


class BlindTrie:
    """Strings by the bytes where they branch; an end of string comes before every byte."""

    def __init__(self, texts: list[bytes]) -> None:
        self.texts, self.root = texts, None

    def branch(self, at: int, depth: int) -> int:
        text = self.texts[at]
        return text[depth] if depth < len(text) else -1

    def insert(self, at: int) -> None:
        node = self.root
        if node is None:
            self.root = [at]
            return
        while isinstance(node, tuple):  # without comparing the bytes between branches
            depth, children = node
            node = children.get(self.branch(at, depth)) or next(iter(children.values()))
        text, other = self.texts[at], self.texts[node[0]]
        if text == other:
            node.append(at)
            return
        shared, parent, node = common_prefix(text, other), None, self.root
        while isinstance(node, tuple) and node[0] < shared:
            parent, node = node, node[1][self.branch(at, node[0])]
        if isinstance(node, tuple) and node[0] == shared:
            node[1][self.branch(at, shared)] = [at]
            return
        first = node
        while isinstance(first, tuple):
            first = next(iter(first[1].values()))
        split = (shared, {self.branch(first[0], shared): node, self.branch(at, shared): [at]})
        if parent is None:
            self.root = split
        else:
            parent[1][self.branch(at, parent[0])] = split

    def ordered(self) -> list[int]:
        out, stack = [], [self.root]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack.extend(node[1][byte] for byte in sorted(node[1], reverse=True))
            else:
                out.extend(node)
        return out


def sorted_strings(texts: list[bytes]) -> list[int]:
    """Positions of the strings in ascending order."""
    out, stack = [], [(list(range(len(texts))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) <= 1:
            out.extend(group)
        elif depth >= SHALLOW_DEPTH:
            trie = BlindTrie(texts)
            for at in group:
                trie.insert(at)
            out.extend(trie.ordered())
        else:
            words = [texts[at][depth:depth + WORD] for at in group]
            pivot = sorted((words[0], words[len(words) // 2], words[-1]))[1]
            less, more = ([at for at, word in zip(group, words) if keep(word)]
                          for keep in (pivot.__gt__, pivot.__lt__))
            equal = [at for at, word in zip(group, words) if word == pivot]
            # a word cut short by the end of the string leaves nothing more to compare
            ended = depth + WORD if len(pivot) == WORD else SHALLOW_DEPTH
            stack += [(more, depth), (equal, ended), (less, depth)]
    return out
