"""Word-level suffix trees for a single document, with constant-time longest common extension queries."""

import numpy as np

_END_SENTINEL = -1


class SuffixTree:
    """Suffix tree of non-negative ``symbols`` plus a negative end sentinel, built in linear time (Ukkonen, 1995).

    Internal nodes are numbered from the root, 0. Their ``children`` are keyed by the edge's first symbol, and their
    ``depths`` are measured in symbols. The leaf for the suffix starting at i is ``~i``.
    """

    def __init__(self, symbols: list[int]) -> None:
        text, root = [*symbols, _END_SENTINEL], {}
        children = [root]
        depths = [0]
        label_starts = [0]
        suffix_links = [0]
        # Suffixes from ``start`` onwards have no leaf yet. The longest of them ends at or below ``node``.
        start = node = 0
        for end, symbol in enumerate(text):
            if start == end:
                if symbol not in root:
                    root[symbol] = ~start
                    start += 1
                continue
            unlinked_node = 0
            while start <= end:
                edges = children[node]
                edge_symbol = text[start + depths[node]]
                child = edges.get(edge_symbol)
                match_length = end - start
                split_node = 0
                if child is None:
                    edges[edge_symbol] = ~start
                elif child > 0 and depths[child] <= match_length:
                    node = child
                    continue
                elif (
                    expected := text[
                        match_length + (~child if child < 0 else label_starts[child])
                    ]
                ) != symbol:
                    split_node = edges[edge_symbol] = len(children)
                    children.append({expected: child, symbol: ~start})
                    depths.append(match_length)
                    label_starts.append(start)
                    suffix_links.append(0)
                else:
                    if unlinked_node:
                        suffix_links[unlinked_node] = node
                    break
                if unlinked_node:
                    suffix_links[unlinked_node] = split_node or node
                start = start + 1
                node = suffix_links[node]
                unlinked_node = split_node
        self.children, self.depths = children, depths

    @property
    def longest_repeat(self) -> int:
        """The length of the longest repeated substring."""
        return max(self.depths)

    def euler_tour(self) -> list[int]:
        """Return the nodes in Euler tour order, visiting children in symbol order."""
        unvisited = list(self.children)
        tour = []
        stack = [0]
        while stack:
            node = stack.pop()
            tour.append(node)
            if node >= 0 and (edges := unvisited[node]):
                unvisited[node] = None
                for edge_symbol in sorted(edges, reverse=True):
                    stack += node, edges[edge_symbol]
        return tour


class LongestCommonExtensions:
    """Computes the common prefix length of two suffixes as the depth of their leaves' lowest common ancestor.

    That ancestor is the shallowest node on the Euler tour between the leaves (Bender and Farach-Colton, 2000). A sparse
    table stores the minimum depth over every range of 2^k leaves, so two overlapping ranges answer any query.
    ``ranks`` holds the lexicographic rank of each suffix; its last entry is for the empty suffix.
    """

    def __init__(self, tree: SuffixTree) -> None:
        tour = np.array(tree.euler_tour())
        leaves = np.flatnonzero(tour < 0)
        self.ranks = np.empty(len(leaves), np.int64)
        self.ranks[~tour[leaves]] = np.arange(len(leaves))
        depths = np.where(
            tour < 0, len(leaves), np.array(tree.depths).take(tour, mode="clip")
        )
        self._least = np.zeros((len(leaves).bit_length(), len(leaves)), np.int32)
        self._least[0] = np.minimum.reduceat(depths, leaves)
        for level, (current_row, next_row) in enumerate(
            zip(self._least, self._least[1:])
        ):
            half = 2**level
            np.minimum(current_row[:-half], current_row[half:], out=next_row[:-half])

    def between(self, left_starts: np.ndarray, right_starts: np.ndarray) -> np.ndarray:
        """Return the common prefix length for each pair of distinct suffixes, given their start positions."""
        left_ranks = self.ranks[left_starts]
        right_ranks = self.ranks[right_starts]
        low = np.minimum(left_ranks, right_ranks)
        high = np.maximum(left_ranks, right_ranks)
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._least[level, low], self._least[level, high - (1 << level)]
        )
