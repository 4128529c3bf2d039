"""The best ``k`` matches of many targets in one block of candidates, without scoring all pairs.

Works for any score that never exceeds the product of a number of the target
(``reach``) and one of the candidate (``strength``).  Candidates are scored
strongest first, and a target stops as soon as the next one can't enter its list.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from starling._shipping import ship_with_tasks

ship_with_tasks(__name__)

_TARGETS = 256
_FIRST, _LATER = 256, 4096


def best_matches(
    reach: np.ndarray,
    strength: np.ndarray,
    ids: np.ndarray,
    k: int,
    score: Callable[[np.ndarray, np.ndarray], np.ndarray],
    rank_by: Callable[[np.ndarray], np.ndarray] = np.asarray,
    least: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each target's ``k`` candidates of highest ``rank_by(score)``; ties go to the smaller of ``ids``.

    ``score(targets, candidates)`` gives the scores of some targets (rows) and
    some candidates (columns), told by their positions; minus infinity leaves a
    pair out.  ``rank_by`` must never fall as the score rises.  Matches that
    rank below ``least`` (one for each target) aren't needed.

    Returns the positions of target and candidate, and the score, of every match.
    """
    order = np.argsort(-strength, kind="stable")
    found = []
    for start in range(0, len(reach), _TARGETS):
        stop = min(start + _TARGETS, len(reach))
        floor = np.full(stop - start, -np.inf) if least is None else least[start:stop].astype(np.float64)
        kept = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        first, width = 0, _FIRST
        while first < len(order):
            # The margin covers rounding in the bound.
            bound = rank_by(reach[start:stop] * strength[order[first]] * (1 + 1e-9) + 1e-12)
            able = np.flatnonzero(bound >= floor)
            if not len(able):
                break
            candidates = order[first : first + width]
            scores = score(start + able, candidates)
            row, col = np.nonzero((scores > -np.inf) & (rank_by(scores) >= floor[able, None]))
            kept = tuple(np.concatenate(pair) for pair in zip(kept, (able[row], candidates[col], scores[row, col])))
            by_rank = np.lexsort((ids[kept[1]], -rank_by(kept[2]), kept[0]))
            rows = kept[0][by_rank]
            nth = np.arange(len(rows)) - np.searchsorted(rows, rows)
            kept = tuple(part[by_rank[nth < k]] for part in kept)
            full = nth[nth < k] == k - 1
            floor[kept[0][full]] = np.maximum(floor[kept[0][full]], rank_by(kept[2][full]))
            first, width = first + width, min(4 * width, _LATER)
        found.append((kept[0] + start, kept[1], kept[2]))
    return tuple(np.concatenate(parts) for parts in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
