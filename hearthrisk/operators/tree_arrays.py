"""Vectorized decision tree traversal, applied to one Arrow batch at a time.

MLlib cannot load trees that it did not train, and thousands of nested CASE branches are more
than whole-stage code generation can compile. This module depends only on NumPy so that it can
be serialized with the tasks.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import product

import numpy as np

Tree = Mapping[str, np.ndarray]

# Rows and trees per traversal block, sized so that their inputs and nodes fit in the CPU cache.
_BLOCK_ROWS = 2_048
_BLOCK_TREES = 6
_PACKED_TYPES = {
    "feature": np.int16,
    "threshold": np.float64,
    "left_child": np.int32,
    "value": np.float64,
}

# Indices are always in bounds here, and "wrap" is faster than NumPy's default "raise" mode.
_take = partial(np.ndarray.take, mode="wrap")


def pack_trees(trees: Iterable[Tree]) -> dict:
    """Pack the trees into flat node arrays, consuming one tree at a time.

    Each tree's nodes are stored breadth-first, with a right child directly after its left sibling. A leaf
    is its own left child and always branches left, so every traversal can run for the same number of steps.
    """
    buffers = {name: bytearray() for name in _PACKED_TYPES}
    roots = [0]
    max_depth = 0
    for tree in trees:
        children = np.column_stack([tree["left_child"], tree["right_child"]])
        is_split = tree["feature"] >= 0
        levels = [np.arange(1)]
        while (parents := levels[-1][is_split[levels[-1]]]).size:
            levels.append(children[parents].ravel())

        bfs_order = np.concatenate(levels)
        is_split = is_split[bfs_order]
        left_child = roots[-1] + np.where(
            is_split, 2 * np.cumsum(is_split) - 1, np.arange(len(bfs_order))
        )
        node_arrays = {
            "feature": np.where(is_split, tree["feature"][bfs_order], 0),
            "threshold": np.where(is_split, tree["threshold"][bfs_order], np.inf),
            "left_child": left_child,
            "value": tree["node_value"][bfs_order],
        }
        for name, dtype in _PACKED_TYPES.items():
            buffers[name] += node_arrays[name].astype(dtype).tobytes()
        roots.append(roots[-1] + len(bfs_order))
        max_depth = max(max_depth, len(levels) - 1)
    nodes = {
        name: np.frombuffer(buffers[name], dtype)
        for name, dtype in _PACKED_TYPES.items()
    }
    return {"roots": np.array(roots[:-1]), "depth": max_depth, **nodes}


def cumulative_leaf_sums(
    packed: Mapping, inputs: np.ndarray, start: np.ndarray | None = None
) -> np.ndarray:
    """Return each input row's cumulative sum of leaf values after each tree.

    Values are added in tree order, on top of ``start`` if given, so a row's result does not depend on its batch.
    """
    roots = packed["roots"]
    leaf_values = np.empty((len(roots), len(inputs)))
    for tree_start, row_start in product(
        range(0, len(roots), _BLOCK_TREES), range(0, len(inputs), _BLOCK_ROWS)
    ):
        tree_slice = slice(tree_start, tree_start + _BLOCK_TREES)
        row_slice = slice(row_start, row_start + _BLOCK_ROWS)
        block = inputs[row_slice]
        nodes = roots[tree_slice, None]
        row_offsets = np.arange(0, block.size, block.shape[1])
        for _ in range(packed["depth"]):
            goes_right = block.take(
                row_offsets + packed["feature"].take(nodes)
            ) > packed["threshold"].take(nodes)
            nodes = np.add(packed["left_child"].take(nodes), goes_right, dtype=np.intp)
        leaf_values[tree_slice, row_slice] = packed["value"].take(nodes)
    if start is not None:
        leaf_values[0] += start
    return np.cumsum(leaf_values, axis=0, out=leaf_values).T


def _iter_reachable_leaves(
    packed: Mapping, columns: np.ndarray
) -> Iterator[tuple[float, dict, np.ndarray]]:
    """Yield each reachable leaf's value, the (low, high] bounds of each feature on its path, and its row indices.

    A row is included if some combination of its features and the baseline's reaches the leaf. Rows pruned
    at a node are not tested in its subtree.
    """
    all_rows = np.arange(columns.shape[1])
    stack = [(root, {}, all_rows) for root in reversed(packed["roots"].tolist())]
    while stack:
        node, bounds, rows = stack.pop()
        feature, threshold, left = (
            packed[field].item(node) for field in ("feature", "threshold", "left_child")
        )
        if left == node:
            yield packed["value"].item(node), bounds, rows
            continue
        low, high = bounds.get(feature, (-math.inf, math.inf))
        for child, interval in (
            (left, (low, min(high, threshold))),
            (left + 1, (max(low, threshold), high)),
        ):
            child_rows = (
                rows
                if _inside(0, *interval)
                else rows.compress(_inside(_take(columns[feature], rows), *interval))
            )
            if child_rows.size:
                stack.append((child, {**bounds, feature: interval}, child_rows))


def compute_shapley_values(packed: Mapping, inputs: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values for the sum of leaf values, relative to an all-zero baseline.

    A hybrid of a row and the baseline reaches a leaf if it takes from the row the ``a`` features whose
    bounds only the row satisfies, and from the baseline the ``b`` whose bounds only the baseline satisfies.
    This game has a closed-form solution (Lundberg et al., 2020): the leaf value divided by C(a+b, a) is split
    evenly as a positive contribution among the former and as a negative contribution among the latter.
    """
    columns = np.ascontiguousarray(np.nan_to_num(inputs).T)
    shapley_values = np.zeros_like(columns)
    for leaf_value, bounds, rows in _iter_reachable_leaves(packed, columns):
        required_features = [
            feature for feature, (low, high) in bounds.items() if not low < 0 <= high
        ]
        violation_masks = {
            f: ~_inside(_take(columns[f], rows), *bounds[f])
            for f in bounds
            if f not in required_features
        }
        n_violations = sum(
            violation_masks.values(),
            np.zeros(len(rows), np.min_scalar_type(len(violation_masks))),
        ).astype(np.intp)
        weighted_values = [
            leaf_value / math.comb(len(required_features) + b, b)
            for b in range(len(violation_masks) + 1)
        ]
        positive_contribution = _take(
            np.array(
                [value / max(len(required_features), 1) for value in weighted_values]
            ),
            n_violations,
        )
        negative_contribution = _take(
            np.array([value / max(b, 1) for b, value in enumerate(weighted_values)]),
            n_violations,
        )
        for feature in required_features:
            np.add.at(shapley_values[feature], rows, positive_contribution)
        for feature, mask in violation_masks.items():
            np.subtract.at(shapley_values[feature], rows, negative_contribution * mask)
    return shapley_values.T


def _inside(values: np.ndarray, low: float, high: float) -> np.ndarray:
    return (values > low) & (values <= high)
