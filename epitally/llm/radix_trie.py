"""A compressed radix (Patricia) trie of byte strings that can spill one subtree at a time."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import Any

# Approximate memory footprint of a node and its value, excluding the label bytes.
_NODE_BYTES = 600


class Node:
    """A trie node with its incoming edge label. ``value`` is set on terminal nodes."""

    __slots__ = ("children", "label", "value")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[bytes, Node] = {}
        self.value: Any = None


class RadixTrie:
    """A path-compressed trie in which keys with a common prefix share edges."""

    def __init__(self):
        self._subtrees: dict[bytes, Node] = {}
        self._subtree_bytes: Counter[bytes] = Counter()
        self.bytes_held = 0

    def terminal(self, key: bytes) -> Node:
        """Return the terminal node for ``key``, creating it if needed."""
        siblings, depth = self._subtrees, 0
        while True:
            branch = key[depth : depth + 1]
            node = siblings.get(branch)
            if node is None:
                node = siblings[branch] = Node(key[depth:])
                self._account(key, len(node.label))
            elif not key.startswith(node.label, depth):
                node = siblings[branch] = _split_edge(
                    node, _common_prefix_length(node.label, key[depth:])
                )
                self._account(key, 0)
            depth += len(node.label)
            if depth == len(key):
                return node
            siblings = node.children

    def spill(self) -> Iterator[tuple[bytes, Any]]:
        """Remove the largest top-level subtree and return an iterator over its key-value pairs."""
        ((branch, size),) = self._subtree_bytes.most_common(1)
        del self._subtree_bytes[branch]
        self.bytes_held -= size
        return _iter_entries(self._subtrees.pop(branch))

    def _account(self, key: bytes, label_bytes: int) -> None:
        self._subtree_bytes[key[:1]] += label_bytes + _NODE_BYTES
        self.bytes_held += label_bytes + _NODE_BYTES


def _split_edge(node: Node, length: int) -> Node:
    """Split the edge into ``node`` after ``length`` bytes and return the new parent node."""
    parent = Node(node.label[:length])
    node.label = node.label[length:]
    parent.children[node.label[:1]] = node
    return parent


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def _iter_entries(root: Node) -> Iterator[tuple[bytes, Any]]:
    path, stack = bytearray(), [(0, root)]
    while stack:
        depth, node = stack.pop()
        path[depth:] = node.label
        if node.value is not None:
            yield bytes(path), node.value
        stack.extend((len(path), child) for child in node.children.values())
