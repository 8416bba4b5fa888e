"""Picking each query's best targets inside a task."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.functions.arrays import (
    lengths_to_offsets,
    index_in,
    concat_ranges,
    split_by_budget,
    to_lists,
)
from matinee.functions.numbers import SCORE_DECIMALS

# Scores this close may compare as equal, so every bound leaves this much room.
SCORE_TOLERANCE = 2 * 10.0**-SCORE_DECIMALS
NO_THRESHOLD = -1e300
# A step scores about this many pairs, of at least this many queries.
SCORES_PER_STEP = 500_000
LEAST_QUERIES_PER_STEP = 32

# Given a tile's queries and targets, a scorer returns a function from some queries' row numbers and a range of the
# targets to the matrix of their scores.
ScoreRows = Callable[[np.ndarray, slice], np.ndarray]
Scorer = Callable[[pa.Table, pa.Table], ScoreRows]


class _Pairs(NamedTuple):
    """Queries, targets and their scores."""

    queries: np.ndarray
    targets: np.ndarray
    scores: np.ndarray

    @classmethod
    def joined(cls, parts: list["_Pairs"]) -> "_Pairs":
        nothing = cls(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return cls(*map(np.concatenate, zip(nothing, *parts)))

    def take(self, chosen: np.ndarray) -> "_Pairs":
        return _Pairs(*(column[chosen] for column in self))

    def best(self, k: int, cosines: bool) -> "_Pairs":
        """Each query's ``k`` best distinct targets, by query and then from best to worst."""
        pairs = self.take(
            np.lexsort([self.targets, -_sort_keys(self.scores, cosines), self.queries])
        )
        again = (pairs.queries[1:] == pairs.queries[:-1]) & (
            pairs.targets[1:] == pairs.targets[:-1]
        )
        pairs = pairs.take(
            np.delete(np.arange(len(pairs.queries)), 1 + np.flatnonzero(again))
        )
        return pairs.take(
            np.arange(len(pairs.queries))
            - np.searchsorted(pairs.queries, pairs.queries)
            < k
        )

    def as_lists(self, cosines: bool) -> pa.RecordBatch:
        """A row for each run of pairs with one query."""
        starts = np.flatnonzero(np.diff(self.queries, prepend=~self.queries[:1]))
        lengths = np.diff(starts, append=len(self.queries))
        scores = self.scores.clip(-1, 1) if cosines else self.scores
        lists = [
            to_lists(pa.array(values), lengths) for values in (self.targets, scores)
        ]
        return pa.record_batch(
            [self.queries[starts], *lists], names=["id", "neighbors", "scores"]
        )


class TopKBuffer:
    """The best ``k`` targets so far of each of a tile's queries, in room for twice as many.

    A target must reach a query's entry in ``floors`` to enter its list, and may be offered to it only once.
    """

    def __init__(self, queries: pa.Table, k: int, cosines: bool) -> None:
        self.queries = queries
        self.k = k
        self.cosines = cosines
        self.floors = np.full(len(queries), NO_THRESHOLD)
        self._filled = np.zeros(len(queries), np.int64)
        self._ids = np.zeros((len(queries), 2 * k), np.int64)
        self._scores = np.full((len(queries), 2 * k), -np.inf)

    def offer_all(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer targets with ascending ``ids`` to the queries in ascending ``rows``, given a matrix of scores."""
        hopeful = scores.max(axis=1) >= self.floors[rows] - SCORE_TOLERANCE
        if not hopeful.all():
            rows, scores = rows[hopeful], scores[hopeful]
        if len(rows):
            if "excluded" in self.queries.column_names:
                _mask_excluded(scores, self.queries["excluded"].take(rows), ids)
            row, place = _top_k_indices(scores, self.k, self.floors[rows], self.cosines)
            self.offer(rows[row], ids[place], scores[row, place])

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer one target for each of the ascending ``rows``, which may repeat. A score of NaN is no offer."""
        pairs = _Pairs(rows, ids, scores).take(
            scores >= self.floors[rows] - SCORE_TOLERANCE
        )
        if np.any(pairs.queries[self.k :] == pairs.queries[: -self.k]):
            pairs = pairs.best(self.k, self.cosines)
        starts = np.flatnonzero(np.diff(pairs.queries, prepend=-1))
        rows = pairs.queries[starts]
        counts = np.diff(starts, append=len(pairs.queries))
        self._cut(rows[self._filled[rows] + counts > 2 * self.k])
        places = pairs.queries, concat_ranges(self._filled[rows], counts)
        self._ids[places], self._scores[places] = pairs.targets, pairs.scores
        self._filled[rows] += counts
        self._cut(
            rows[
                (self._filled[rows] >= self.k)
                & ((self.floors[rows] == NO_THRESHOLD) | (2 * counts > self.k))
            ]
        )

    def lists(self) -> Iterator[pa.Table]:
        """The neighbour lists that are not empty."""
        query_ids = np.asarray(self.queries["id"])
        for step in split_by_budget(
            np.full(len(query_ids), 2 * self.k), SCORES_PER_STEP
        ):
            self._cut(np.arange(step.start, step.stop))
            row, place = np.nonzero(np.arange(self.k) < self._filled[step, None])
            pairs = _Pairs(
                query_ids[step][row],
                self._ids[step][row, place],
                self._scores[step][row, place],
            )
            yield pa.Table.from_batches([pairs.as_lists(self.cosines)])

    def _cut(self, rows: np.ndarray) -> None:
        """Put these queries' lists in order, keep the first ``k`` entries and raise the floors."""
        if not len(rows):
            return
        width = max(self.k, self._filled[rows].max())
        ids = self._ids[rows, :width]
        scores = self._scores[rows, :width]
        order = np.lexsort([ids, -_sort_keys(scores, self.cosines)])
        for table, values in ((self._ids, ids), (self._scores, scores)):
            table[rows, : self.k] = np.take_along_axis(
                values, order[:, : self.k], axis=1
            )
        self._scores[rows, self.k :] = -np.inf
        self._filled[rows] = np.minimum(self._filled[rows], self.k)
        self.floors[rows] = np.maximum(self._scores[rows, self.k - 1], NO_THRESHOLD)


def top_k_in_tile(
    queries: pa.Table, targets: pa.Table, scorer: Scorer, k: int, cosines: bool
) -> pa.Table:
    """The neighbour list of each query among the targets of all its ``part``s, unless it is empty."""
    queries = queries.filter(
        pc.is_in(queries["part"], targets["part"])
    ).combine_chunks()
    if not len(queries):
        return pa.Table.from_batches([_Pairs.joined([]).as_lists(cosines)])
    targets, meetings = _group_queries_and_targets(queries, targets)
    score_rows = scorer(queries, targets)
    query_ids = np.asarray(queries["id"])
    ids = np.asarray(targets["id"])

    found = []
    for askers, offered in meetings:
        step = max(
            LEAST_QUERIES_PER_STEP, SCORES_PER_STEP // (offered.stop - offered.start)
        )
        for rows in np.split(askers, range(step, len(askers), step)):
            scores = score_rows(rows, offered)
            if "excluded" in queries.column_names:
                _mask_excluded(scores, queries["excluded"].take(rows), ids[offered])
            row, place = _top_k_indices(
                scores, k, np.full(len(rows), NO_THRESHOLD), cosines
            )
            found.append(
                _Pairs(query_ids[rows[row]], ids[offered][place], scores[row, place])
            )
    pairs = _Pairs.joined(found)
    asked = query_ids[np.concatenate([askers for askers, _ in meetings])]
    lists = pairs if len(np.unique(asked)) == len(asked) else pairs.best(k, cosines)
    return pa.Table.from_batches([lists.as_lists(cosines)])


def merge_neighbor_lists(
    batches: Iterator[pa.RecordBatch], k: int, cosines: bool
) -> Iterator[pa.RecordBatch]:
    """Fold the neighbour lists of each id, which come in order of id, into one."""
    unfinished = _Pairs.joined([])
    step = max(1, SCORES_PER_STEP // k)
    for lists in (
        batch.slice(start, step)
        for batch in batches
        for start in range(0, len(batch), step)
    ):
        owners = np.asarray(lists["id"]).repeat(
            pc.list_value_length(lists["neighbors"])
        )
        arrived = _Pairs(
            owners,
            np.asarray(lists["neighbors"].flatten()),
            np.asarray(lists["scores"].flatten()),
        )
        pairs = _Pairs.joined([unfinished, arrived]).best(k, cosines)
        last = pairs.queries == lists["id"][-1].as_py()
        unfinished = pairs.take(last)
        yield pairs.take(~last).as_lists(cosines)
    yield unfinished.as_lists(cosines)


def _group_queries_and_targets(
    queries: pa.Table, targets: pa.Table
) -> tuple[pa.Table, list[tuple[np.ndarray, slice]]]:
    """The targets sorted into groups, and for each group the rows of the queries that meet it and its range."""
    parts = pc.unique(targets["part"])
    askers = np.arange(len(queries))
    asked = index_in(queries["part"], parts)
    held = index_in(targets["part"], parts)
    by_group = np.lexsort([np.asarray(targets["id"]), held])
    by_asked = np.argsort(asked, kind="stable")
    groups, sizes = np.unique(held, return_counts=True)
    firsts, ends = (
        np.searchsorted(asked, groups, side, by_asked) for side in ("left", "right")
    )
    spans = zip(firsts, ends, lengths_to_offsets(sizes), sizes)
    return targets.take(by_group), [
        (askers[by_asked[a:b]], slice(at, at + size)) for a, b, at, size in spans
    ]


def _mask_excluded(
    scores: np.ndarray, excluded: pa.ChunkedArray, ids: np.ndarray
) -> None:
    """Rule out each row's excluded targets, as far as they are among the ascending ``ids``."""
    barred = np.asarray(pc.list_flatten(excluded))
    rows = np.arange(len(scores)).repeat(pc.list_value_length(excluded).fill_null(0))
    places = np.searchsorted(ids, barred).clip(max=len(ids) - 1)
    here = ids[places] == barred
    scores[rows[here], places[here]] = -np.inf


def _top_k_indices(
    scores: np.ndarray, k: int, floors: np.ndarray, cosines: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` best scores that reach its floor: best first, ties to the earlier."""
    count, width = scores.shape
    reached = scores >= floors[:, None] - SCORE_TOLERANCE
    if np.count_nonzero(reached) > count * k:
        # The k-th highest of some groups' maxima is a cheap lower bound on the k-th highest score.
        groups = min(width, 4 * k)
        maxima = (
            scores[:, : width - width % groups]
            .reshape(count, width // groups, groups)
            .max(axis=1)
        )
        floors = np.maximum(floors, np.partition(maxima, -k, axis=1)[:, -k])
        reached = scores >= floors[:, None] - SCORE_TOLERANCE
    near = np.flatnonzero(reached)
    starts = np.searchsorted(near, width * np.arange(count + 1))
    filled = np.arange(np.diff(starts).max(initial=0)) < np.diff(starts)[:, None]
    keys = np.full(filled.shape, np.inf)
    keys[filled] = -_sort_keys(scores.take(near), cosines)
    best = (starts[:-1, None] + np.argsort(keys, axis=1, kind="stable")[:, :k])[
        filled[:, :k]
    ]
    return np.divmod(near[best], width)


def _sort_keys(scores: np.ndarray, cosines: bool) -> np.ndarray:
    return np.rint(scores * 10.0**SCORE_DECIMALS) if cosines else scores
