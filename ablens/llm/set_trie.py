"""Trie-based Jaccard similarity join between two blocks of ordered sets.

Each token represents ``weight`` shingles, and its id is its rank in the global ordering. Shingles unique
to one set have no token and contribute only to that set's size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np

from ablens.llm.arrays import lengths_to_bounds, owners

# Traverse long edges in increasing step sizes to prune non-matching probes early and limit memory use.
_FIRST_STEP, _LONGEST_STEP = 16, 512


@dataclass(frozen=True)
class OrderedSets:
    """A block of sets, where set i has ``sizes[i]`` shingles and sorted tokens ``tokens[bounds[i]:bounds[i + 1]]``.

    To avoid duplicate pairs, a probe is compared only with indexed sets that have a higher ``seniority``.
    """

    tokens: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray
    seniority: np.ndarray


class SetTrie:
    """An implicit trie over sorted token sequences. A subtree is a contiguous range whose edge is its common prefix."""

    def __init__(self, sets: OrderedSets, weights: np.ndarray):
        paths = np.split(sets.tokens, sets.bounds[1:-1])
        self.rows = sorted(
            range(len(paths)), key=lambda row: paths[row].astype(">u4").tobytes()
        )
        self.paths = [paths[row] for row in self.rows]
        self.path_weights = np.diff(
            lengths_to_bounds(weights[sets.tokens])[sets.bounds]
        )[self.rows]
        self.sizes, self.seniority, self.weights = (
            sets.sizes[self.rows],
            sets.seniority[self.rows],
            weights,
        )

    def join(
        self, probes: OrderedSets, first_token_mask: np.ndarray, min_percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(indexed row, matching probe rows)`` for pairs that meet the Jaccard threshold.

        A pair is emitted only if ``first_token_mask`` is true for its first shared token. All probes traverse
        the trie together, so overlap with a prefix is computed once and reused for every set under it. A probe
        is pruned from a subtree when even the longest remaining path could not provide enough overlap.
        """
        index = _ProbeIndex(probes, self.weights)

        def can_match(
            active: np.ndarray, overlap: np.ndarray, subtree: slice
        ) -> np.ndarray:
            meets_threshold = (100 + min_percent) * overlap >= min_percent * (
                probes.sizes[active] + self.sizes[subtree].min()
            )
            return meets_threshold & (
                probes.seniority[active] < self.seniority[subtree].max()
            )

        stack = [
            (
                0,
                len(self.paths),
                0,
                np.arange(len(probes.sizes)),
                np.zeros(len(probes.sizes)),
            )
        ]
        while stack:
            start, stop, depth, active, overlap = stack.pop()
            edge = self._edge(start, stop, depth)
            depth += len(edge)
            if len(edge):
                has_token = index.holds(edge, active)
                is_excluded = (
                    (overlap == 0)
                    & has_token.any(axis=0)
                    & ~first_token_mask[edge][has_token.argmax(axis=0)]
                )
                overlap = overlap + self.weights[edge].astype(np.float64) @ has_token
                remaining_weight = (
                    self.path_weights[start:stop].max()
                    - self.weights[self.paths[start][:depth]].sum()
                )
                max_overlap = overlap + np.minimum(
                    remaining_weight, index.weight_after(edge[-1], active)
                )
                is_candidate = (
                    can_match(active, max_overlap, slice(start, stop)) & ~is_excluded
                )
                active, overlap = active[is_candidate], overlap[is_candidate]
            if not len(active):
                continue
            for token, group in groupby(
                range(start, stop), lambda pos: self.paths[pos][depth:][:1].tobytes()
            ):
                positions = list(group)
                if token:
                    stack.append(
                        (positions[0], positions[-1] + 1, depth, active, overlap)
                    )
                    continue
                for pos in positions:
                    if len(
                        matches := active[
                            can_match(active, overlap, slice(pos, pos + 1))
                        ]
                    ):
                        yield self.rows[pos], matches

    def _edge(self, start: int, stop: int, depth: int) -> np.ndarray:
        end = depth + min(max(3 * depth, _FIRST_STEP), _LONGEST_STEP)
        end = min(end, len(self.paths[start]), len(self.paths[stop - 1]))
        first = self.paths[start][depth:end]
        last = self.paths[stop - 1][depth:end]
        return first[: np.append(first != last, True).argmax()]


class _ProbeIndex:
    """A token-to-probe bitmap index, with prefix sums for looking up a probe's remaining weight after a token."""

    def __init__(self, probes: OrderedSets, weights: np.ndarray):
        rows = owners(probes.bounds)
        self.bits = np.zeros((len(weights), len(probes.sizes) // 8 + 1), dtype=np.uint8)
        np.bitwise_or.at(
            self.bits, (probes.tokens, rows >> 3), (128 >> (rows & 7)).astype(np.uint8)
        )
        self.keys = rows * len(weights) + probes.tokens
        self.weight_before = lengths_to_bounds(weights[probes.tokens])
        self.ends = probes.bounds[1:]

    def holds(self, tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.bits[tokens], axis=1).take(rows, axis=1)

    def weight_after(self, token: int, rows: np.ndarray) -> np.ndarray:
        suffix_starts = np.searchsorted(
            self.keys, rows * len(self.bits) + token, side="right"
        )
        return self.weight_before[self.ends[rows]] - self.weight_before[suffix_starts]
