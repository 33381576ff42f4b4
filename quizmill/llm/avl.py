"""A sorted collection backed by an AVL tree, with the two operations needed for best-fit packing."""

from typing import Any, NamedTuple, Optional


class _Node(NamedTuple):
    left: Optional["_Node"]
    item: Any
    right: Optional["_Node"]
    height: int


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, item: Any, right: _Node | None) -> _Node:
    return _Node(left, item, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, item: Any, right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, rotating if they differ by two."""
    if _height(left) > _height(right) + 1:
        outer, inner = left.left, left.right
        if _height(outer) >= _height(inner):
            return _make_node(outer, left.item, _make_node(inner, item, right))
        new_left = _make_node(outer, left.item, inner.left)
        return _make_node(new_left, inner.item, _make_node(inner.right, item, right))
    if _height(right) > _height(left) + 1:
        inner, outer = right.left, right.right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, item, inner), right.item, outer)
        new_right = _make_node(inner.right, right.item, outer)
        return _make_node(_make_node(left, item, inner.left), inner.item, new_right)
    return _make_node(left, item, right)


def _insert(node: _Node | None, item: Any) -> _Node:
    if not node:
        return _make_node(None, item, None)
    if item < node.item:
        return _rebalance(_insert(node.left, item), node.item, node.right)
    return _rebalance(node.left, node.item, _insert(node.right, item))


def _remove_ceiling(node: _Node | None, bound: Any) -> tuple[_Node | None, Any]:
    if not node:
        return None, None
    if node.item < bound:
        right, ceiling = _remove_ceiling(node.right, bound)
        return _rebalance(node.left, node.item, right), ceiling
    left, ceiling = _remove_ceiling(node.left, bound)
    if ceiling is not None:
        return _rebalance(left, node.item, node.right), ceiling
    right, successor = _remove_ceiling(node.right, bound)
    return left if successor is None else _rebalance(left, successor, right), node.item


class BalancedTree:
    """Sorted collection of comparable items with O(log n) insertion and removal."""

    def __init__(self):
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """The number of nodes on the longest path from the root."""
        return _height(self._root)

    def add(self, item: Any) -> None:
        """Insert an item."""
        self._root = _insert(self._root, item)

    def pop_ceiling(self, bound: Any) -> Any:
        """Remove and return the smallest item that is at least ``bound``; None if there is none."""
        self._root, ceiling = _remove_ceiling(self._root, bound)
        return ceiling
