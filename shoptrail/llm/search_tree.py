"""An ordered set backed by a height-balanced (AVL) tree."""

from __future__ import annotations

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: _Node | None
    key: Any
    right: _Node | None
    height: int


class SearchTree:
    """An AVL tree of distinct keys with O(log n) insertion, removal and lookup."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: Any) -> None:
        self._root = _add(self._root, key)

    def remove(self, key: Any) -> None:
        self._root = _remove(self._root, key)

    def ceiling(self, key: Any) -> Any | None:
        """Return the smallest key greater than or equal to ``key``, or None if there is none."""
        candidate, node = None, self._root
        while node:
            if node.key < key:
                node = node.right
            else:
                candidate, node = node.key, node.left
        return candidate


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, rotating if the difference is two."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, key, right)


def _add(node: _Node | None, key: Any) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_add(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _add(node.right, key))


def _remove(node: _Node | None, key: Any) -> _Node | None:
    if node is None:
        raise KeyError(key)
    if key < node.key:
        return _rebalance(_remove(node.left, key), node.key, node.right)
    if key > node.key:
        return _rebalance(node.left, node.key, _remove(node.right, key))
    if node.right is None:
        return node.left
    successor = node.right
    while successor.left:
        successor = successor.left
    return _rebalance(node.left, successor.key, _remove(node.right, successor.key))
