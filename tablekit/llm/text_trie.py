"""A compressed trie of byte strings."""

from __future__ import annotations

from collections.abc import Iterator


def common_length(a: bytes, b: bytes, start: int = 0) -> int:
    """How many first bytes of ``a`` also stand in ``b`` from ``start`` on."""
    low, high = 0, min(len(a), len(b) - start)
    while low < high:  # whole slices are compared, which is far faster than byte by byte
        middle = (low + high + 1) // 2
        if a[low:middle] == b[start + low : start + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """``edges`` leads from a first byte to the rest of a label and the node below; ``held`` is what a text that ends here holds."""

    __slots__ = ("edges", "held")

    def __init__(self):
        self.edges: dict[int, tuple[bytes, Node]] = {}
        self.held = None


class TextTrie:
    """Texts share the nodes of common beginnings; each text ends at a node of its own."""

    def __init__(self):
        self.root = Node()
        self.size = 0  # bytes of all labels

    def end_of(self, text: bytes) -> Node:
        """The node where ``text`` ends, added where the trie lacks it."""
        node, at = self.root, 0
        while at < len(text):
            label, below = node.edges.get(text[at], (None, None))
            if label is None:
                below = Node()
                node.edges[text[at]] = (text[at:], below)
                self.size += len(text) - at
                return below
            if not text.startswith(label, at):
                same = common_length(label, text, at)
                middle = Node()
                middle.edges[label[same]] = (label[same:], below)
                node.edges[text[at]] = (label[:same], middle)
                label, below = label[:same], middle
            node, at = below, at + len(label)
        return node

    def __iter__(self) -> Iterator[tuple[bytes, object]]:
        """Every text that holds something, with what it holds."""
        todo = [(b"", self.root)]
        while todo:
            text, node = todo.pop()
            if node.held is not None:
                yield text, node.held
            todo += [(text + label, below) for label, below in node.edges.values()]
