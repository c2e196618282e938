"""Brute-force, quadratic reference implementations of the text similarity operators."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations


def shingles(items: Sequence, size: int) -> set:
    return {
        items[start : start + size] for start in range(max(1, len(items) - size + 1))
    }


def find_similar_pairs(sets: dict) -> dict[tuple, float]:
    """Map each key pair (smaller key first) to its Jaccard similarity, keeping those of at least 0.8."""
    inverted_index = defaultdict(list)
    for key in sorted(sets):
        for element in sets[key]:
            inverted_index[element].append(key)
    overlaps = Counter()
    for keys, count in Counter(map(tuple, inverted_index.values())).items():
        overlaps.update(dict.fromkeys(combinations(keys, 2), count))
    union_sizes = {
        (a, b): len(sets[a]) + len(sets[b]) - overlap
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: n / union_sizes[pair]
        for pair, n in overlaps.items()
        if 5 * n >= 4 * union_sizes[pair]
    }


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
