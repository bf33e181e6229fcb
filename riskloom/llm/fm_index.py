"""A bidirectional FM-index (Lam et al., 2009) over a block of words, with vectorised batch search.

The words are concatenated into a cyclic text, each preceded by a delimiter. A pattern is represented by a *match*:
the start of its suffix array interval, the start of the reversed pattern's interval in the reversed text, and the
interval size. Extending the pattern on one side is a backward search step in that side's index. The other interval is
then narrowed using the number of occurrences with a smaller symbol, so a search can change direction at any point.
"""

from collections.abc import Iterator

import numpy as np

from riskloom.llm.arrays import counts_to_offsets

LEFT, RIGHT = -1, 1
DELIMITER = 0


class WaveletMatrix:
    """A wavelet matrix over the Burrows-Wheeler transform (BWT) of a text, with one level of prefix sums per bit.

    Both methods accept and return matches as arrays with three rows: start, start in the opposite index, and size.
    """

    def __init__(self, bwt: np.ndarray) -> None:
        self._ones, counts = [], np.bincount(bwt)
        for bit in reversed(range(max(len(counts) - 1, 1).bit_length())):
            is_one = (bwt >> bit & 1).astype(bool)
            self._ones.append(counts_to_offsets(is_one))
            bwt = np.concatenate([bwt[~is_one], bwt[is_one]])
        # Equal symbols are contiguous after the last level; these offsets map their positions to suffix array ranks.
        self._to_rank = counts_to_offsets(counts)[:-1]
        run_starts = np.flatnonzero(np.diff(bwt, prepend=-1))
        self._to_rank[bwt[run_starts]] -= run_starts

    def extend(self, matches: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Prepend the corresponding symbol to each match. The size is 0 if the extended pattern does not occur."""
        for level, ones in enumerate(self._ones, 1):
            with_zero, with_one = _split_intervals(matches, ones)
            matches = np.where(
                symbols >> len(self._ones) - level & 1, with_one, with_zero
            )
        matches[0] += self._to_rank[symbols]
        return matches

    def branch(self, matches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the source match index, symbol and extended match for every one-symbol extension in the text."""
        origins = np.arange(matches.shape[1])
        symbols = np.zeros(matches.shape[1], int)
        for ones in self._ones:
            matches = np.hstack(_split_intervals(matches, ones))
            non_empty = np.flatnonzero(matches[2])
            bit, parent = np.divmod(non_empty, len(origins))
            origins = origins[parent]
            symbols = 2 * symbols[parent] + bit
            matches = matches.take(non_empty, axis=1)
        matches[0] += self._to_rank[symbols]
        return origins, symbols, matches


class WordIndex:
    """An index for finding words one code point substitution or deletion away. Words must be distinct and non-empty."""

    def __init__(self, words: list[str]) -> None:
        self._lengths = np.fromiter(map(len, words), int, len(words))
        symbols = (
            np.unique(
                np.frombuffer("".join(words).encode("utf-32-le"), "<u4"),
                return_inverse=True,
            )[1]
            + 1
        )
        text = np.insert(symbols, counts_to_offsets(self._lengths)[:-1], DELIMITER)
        self._starts = counts_to_offsets(self._lengths + 1)[:-1] + 1
        self._text = np.append(text, DELIMITER)
        forward_sa = _sorted_rotations(text)
        reverse_sa = _sorted_rotations(text[::-1])
        self._sides = {
            LEFT: WaveletMatrix(text[forward_sa - 1]),
            RIGHT: WaveletMatrix(text[::-1][reverse_sa - 1]),
        }
        # Suffixes starting with a delimiter sort first, so the rank of a fully delimited word identifies it.
        self._word_of_rank = {
            LEFT: np.searchsorted(self._starts, forward_sa[: len(words)]),
            RIGHT: (
                np.searchsorted(self._starts, len(text) - 1 - reverse_sa[: len(words)])
                - 1
            )
            % len(words),
        }

    def neighbours(
        self, word_ids: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> np.ndarray:
        """Return (query, neighbour) word ids as a two-row array, for edits at positions in [low, high).

        Two search schemes are used. For an edit in the right half, the left part is matched exactly up to its
        delimiter, and the search then extends right. The scheme for the left half is symmetric. If each word's ranges
        cover the whole word, every pair of neighbours is found exactly once.
        """
        starts = self._starts[word_ids]
        lengths = self._lengths[word_ids]
        in_right_half = lows >= lengths // 2
        schemes = (
            (RIGHT, in_right_half, starts + lows, lows, lengths - lows),
            (LEFT, ~in_right_half, starts + highs - 1, lengths - highs, highs),
        )
        pairs = [np.zeros((2, 0), int)]
        for side, mask, *search_args in schemes:
            pairs += self._search(
                side, *(arg[mask] for arg in (word_ids, highs - lows, *search_args))
            )
        return np.hstack(pairs)

    def _search(
        self,
        side: int,
        word_ids: np.ndarray,
        edit_spans: np.ndarray,
        pivots: np.ndarray,
        num_behind: np.ndarray,
        num_ahead: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Match exactly behind each pivot, then ahead of it with one edit in the first ``edit_spans`` code points."""
        full_intervals = np.tile([[0], [0], [len(self._text) - 1]], len(word_ids))
        exact = self._follow(-side, full_intervals, pivots - side, num_behind + 1)[
            [1, 0, 2]
        ]
        active = np.arange(len(word_ids))
        for offset in range(edit_spans.max(initial=0)):
            in_span = edit_spans[active] > offset
            active, exact = active[in_span], exact[:, in_span]
            positions = pivots[active] + side * offset
            origins, symbols, branches = self._sides[side].branch(exact)
            query_symbols = self._text[positions]
            # To avoid duplicate pairs, substitute only larger symbols and delete only the last symbol of a run.
            can_substitute = symbols > query_symbols[origins]
            can_delete = query_symbols != self._text[positions + 1]
            candidates = np.concatenate(
                [active[origins[can_substitute]], active[can_delete]]
            )
            after_edit = np.hstack([branches[:, can_substitute], exact[:, can_delete]])
            ranks, _, sizes = self._follow(
                side,
                after_edit,
                pivots[candidates] + side * (offset + 1),
                num_ahead[candidates] - offset,
            )
            yield np.array(
                [
                    word_ids[candidates[sizes > 0]],
                    self._word_of_rank[side][ranks[sizes > 0]],
                ]
            )
            is_exact = symbols == query_symbols[origins]
            active = active[origins[is_exact]]
            exact = branches[:, is_exact]

    def _follow(
        self, side: int, matches: np.ndarray, positions: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Extend matches in place by ``counts`` symbols of the text, starting at ``positions``, with no edits."""
        active, step = np.arange(len(positions)), 0
        while len(active):
            extended = self._sides[side].extend(
                matches[:, active], self._text[positions[active] + side * step]
            )
            matches[:, active], step = extended, step + 1
            active = active[(extended[2] > 0) & (counts[active] > step)]
        return matches


def _split_intervals(
    matches: np.ndarray, ones: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each interval into its 0-bit and 1-bit subintervals on the next wavelet matrix level."""
    start, other_start, size = matches
    ones_before = ones[start]
    num_ones = ones[start + size] - ones_before
    num_zeros = size - num_ones
    total_zeros = len(ones) - 1 - ones[-1]
    return np.array([start - ones_before, other_start, num_zeros]), np.array(
        [total_zeros + ones_before, other_start + num_zeros, num_ones]
    )


def _sorted_rotations(text: np.ndarray) -> np.ndarray:
    """Build the cyclic suffix array of ``text`` by prefix doubling. All rotations must be distinct."""
    ranks = text
    num_ranks = int(text.max()) + 1
    span = 1
    while True:
        while num_ranks**2 < 2**63 and span < len(text):
            ranks = ranks * num_ranks + np.roll(ranks, -span)
            num_ranks = num_ranks**2
            span = 2 * span
        order = np.argsort(ranks)
        dense_ranks = np.cumsum(np.diff(ranks[order], prepend=-1) > 0) - 1
        if dense_ranks[-1] == len(text) - 1 or span >= len(text):
            return order
        ranks = np.empty_like(dense_ranks)
        num_ranks = int(dense_ranks[-1]) + 1
        ranks[order] = dense_ranks
