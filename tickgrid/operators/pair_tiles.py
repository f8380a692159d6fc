"""Return correlations of every pair of symbols, without a stored row per pair and bucket.

The pairs of a market share far more buckets than there are closes, so aligned rows are never
shuffled. Symbols are dealt into blocks, and a tile holds the pairs of two blocks. Each tile gets
the closes of its blocks in order of time, a stretch at a time, aligns each pair on its common
buckets and keeps only the moments of its returns. What is shuffled grows with the closes times
the blocks, and what a task holds depends on the size of a block and a stretch alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickgrid.functions.stats import DEFAULT_REL_TOL
from tickgrid.functions.timecols import floor_div

# Symbols of a block on average, and the fewest blocks, which keep many tasks busy. Each close is
# copied once for each block, so more blocks take more disk and larger ones more memory.
BLOCK_SYMBOLS = 1000
MIN_BLOCKS = 7

# Most symbols whose blocks are broadcast to their closes; more are joined by shuffle.
MAX_BROADCAST_SYMBOLS = 200_000

# Bucket numbers of a stretch.
STRETCH = 1 << 13

# Aligned rows that a task works on at once, unless one pair has more in a stretch.
ALIGNED_ROWS = 1 << 17

SCHEMA = "sec1 string, sec2 string, width_ms long, shift int, n long, correlation double"


def tile_correlations(closes: DataFrame, widths_ms: Sequence[int], shifts: Sequence[int] = (0,),
                      stretch: int = STRETCH, blocks: int | None = None) -> DataFrame:
    """``sec1, sec2, width_ms, shift, n, correlation`` for every pair of symbols in ``closes``, ``n = 0`` included.

    ``closes`` holds ``symbol, width_ms, bucket, close``, once each, and is read several times.
    Shift ``s`` pairs the return of ``sec1`` with that of ``sec2`` ``s`` common steps later.
    """
    shifts = sorted({int(s) for s in shifts})
    if any(s < 0 for s in shifts):
        raise ValueError("shifts must be non-negative")
    widths_ms = [int(w) for w in widths_ms]
    symbols = closes.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    known = symbols.count()
    blocks = blocks or max(MIN_BLOCKS, -(-known // BLOCK_SYMBOLS))
    block = Window.partitionBy("block")
    places = symbols.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")).select(
        "symbol", "block", (F.row_number().over(block.orderBy("symbol")) - 1).alias("place"),
        F.count("symbol").over(block).cast("int").alias("size"))
    part = F.struct(F.pmod("bucket", F.lit(stretch)).cast("short" if stretch <= 1 << 15 else "int").alias("at"), "close")
    usable = F.col("width_ms").isin(widths_ms) & F.col("bucket").isNotNull() & F.col("close").isNotNull()
    series = closes.where(usable).groupBy("symbol", "width_ms", floor_div(F.col("bucket"), stretch).alias("stretch")).agg(
        F.sort_array(F.collect_list(part)).alias("part"))
    series = series.join(F.broadcast(places) if known <= MAX_BROADCAST_SYMBOLS else places, "symbol")
    # A symbol without a close at some width still has a row there, so that its pairs are listed.
    widths = F.explode(F.array(*[F.lit(w).cast("long") for w in widths_ms]))
    series = series.unionByName(places.withColumn("width_ms", widths), allowMissingColumns=True)
    tile = ["width_ms", "left", "right"]
    dealt = series.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "width_ms", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "stretch",
        "block", "place", "size", "symbol", F.col("part.at").alias("at"), F.col("part.close").alias("close"))
    tiles = len(widths_ms) * blocks * (blocks + 1) // 2
    ordered = dealt.repartition(tiles, *tile).sortWithinPartitions(*tile, "stretch")

    def correlate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (width, left, right), stretches in groupby(_series(batches), key=itemgetter(0, 1, 2)):
            pairs = _Pairs(left, right, shifts, stretch)
            for _, rows in groupby(stretches, key=itemgetter(3)):
                pairs.add([row[4:] for row in rows])
            yield from pairs.correlations(width)

    return ordered.mapInArrow(correlate, SCHEMA)


def _series(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of a task, with their buckets and closes as arrays."""
    for batch in batches:
        *plain, at, close = batch.columns
        for row, a, c in zip(zip(*(x.to_pylist() for x in plain), strict=True), at, close, strict=True):
            yield *row, *((a.values.to_numpy(), c.values.to_numpy()) if a.is_valid else (np.empty(0, "int32"), np.empty(0)))


class _Pairs:
    """The returns of all pairs between two blocks of symbols, summed up as time goes on."""

    def __init__(self, left: int, right: int, shifts: list[int], stretch: int) -> None:
        self.left, self.right, self.shifts, self.stretch = left, right, shifts, stretch
        self.names: dict[int, np.ndarray] = {}

    def add(self, rows: list[tuple]) -> None:
        """Take the next stretch: ``block, place, size, symbol, buckets, closes`` of each symbol that has one."""
        for block, place, size, symbol, *_ in rows:
            self.names.setdefault(block, np.full(size, None, dtype=object))[place] = symbol
        rank = {name: k for k, name in enumerate(sorted(row[3] for row in rows))}
        others = sorted((row for row in rows if row[0] == self.right and row[4].size), key=itemgetter(1))
        mine = [row for row in rows if row[0] == self.left and row[4].size]
        if not mine or not others:
            return
        if not hasattr(self, "last"):
            self._begin(mine[0][2], others[0][2])
        places = np.array([row[1] for row in others])
        ranks = np.array([rank[row[3]] for row in others])
        traded = np.zeros((len(others), self.stretch), dtype=bool)
        price = np.zeros((len(others), self.stretch))
        for k, (*_, at, close) in enumerate(others):
            traded[k, at] = True
            price[k, at] = close
        for _, x, _, symbol, at, close in mine:
            first = int(np.searchsorted(places, x, "right")) if self.left == self.right else 0
            some = max(1, ALIGNED_ROWS // at.size)
            for k in range(first, len(others), some):
                which, when = np.nonzero(traded[k:k + some, at])
                if which.size:
                    which += k
                    self._add_aligned(x, places[which], close[when], price[which, at[when]], ranks[which] < rank[symbol])

    def _begin(self, rows: int, columns: int) -> None:
        ahead = self.shifts[-1]
        # The last common closes of each pair; a price of zero, as at first, gives no return.
        self.last = np.zeros((2, rows, columns))
        # Number of returns of each pair, and the latest of its first symbol, newest first.
        self.seen = np.zeros((rows, columns), dtype="int64")
        self.latest = np.zeros((ahead, rows, columns))
        # Count, both means, squares, product and largest absolute values.
        self.moments = np.zeros((len(self.shifts), rows, columns, 8))

    def _add_aligned(self, x: int, y: np.ndarray, c1: np.ndarray, c2: np.ndarray, swapped: np.ndarray) -> None:
        """Add common buckets of ``x`` with each symbol of ``y``, which come pair by pair in order of time."""
        starts, ends, _ = _runs(y)
        p1, p2 = np.roll(c1, 1), np.roll(c2, 1)
        p1[starts], p2[starts] = self.last[:, x, y[starts]]
        self.last[:, x, y[ends]] = c1[ends], c2[ends]
        valid = (p1 != 0) & (p2 != 0)
        if not valid.all():
            y, c1, c2, p1, p2, swapped = (v[valid] for v in (y, c1, c2, p1, p2, swapped))
        if not y.size:
            return
        r1, r2 = (c1 - p1) / p1, (c2 - p2) / p2
        if self.shifts[-1]:
            r1, r2 = np.where(swapped, r2, r1), np.where(swapped, r1, r2)
        starts, ends, length = _runs(y)
        pair = y[starts]
        for k, s in enumerate(self.shifts):
            earlier, known = np.roll(r1, s), np.ones(y.size, dtype=bool)
            for q in range(s):
                of = length > q
                earlier[starts[of] + q] = self.latest[s - 1 - q, x, pair[of]]
                known[starts[of] + q] = self.seen[x, pair[of]] > s - 1 - q
            self._add_returns(self.moments[k, x], *((y[known], earlier[known], r2[known]) if s else (y, r1, r2)))
        before = self.latest[:, x, pair]
        for j in range(self.shifts[-1]):
            older = before[np.maximum(j - length, 0), np.arange(pair.size)]
            self.latest[j, x, pair] = np.where(length > j, r1[np.maximum(ends - j, 0)], older)
        self.seen[x, pair] += length

    @staticmethod
    def _add_returns(moments: np.ndarray, y: np.ndarray, r1: np.ndarray, r2: np.ndarray) -> None:
        if not y.size:
            return
        starts, _, n = _runs(y)
        m1, m2 = np.add.reduceat(r1, starts) / n, np.add.reduceat(r2, starts) / n
        d1, d2 = r1 - np.repeat(m1, n), r2 - np.repeat(m2, n)
        old = moments[y[starts]].T
        total = old[0] + n
        e1, e2, both = m1 - old[1], m2 - old[2], old[0] * n / total
        moments[y[starts]] = np.stack([
            total, old[1] + e1 * n / total, old[2] + e2 * n / total,
            old[3] + np.add.reduceat(d1 * d1, starts) + e1 * e1 * both,
            old[4] + np.add.reduceat(d2 * d2, starts) + e2 * e2 * both,
            old[5] + np.add.reduceat(d1 * d2, starts) + e1 * e2 * both,
            np.maximum(old[6], np.maximum.reduceat(np.abs(r1), starts)),
            np.maximum(old[7], np.maximum.reduceat(np.abs(r2), starts))], axis=1)

    def correlations(self, width: int) -> Iterator[pa.RecordBatch]:
        """The rows of all pairs, by the rule of :func:`tickgrid.functions.stats.pearson_columns`."""
        if self.left not in self.names or self.right not in self.names:
            return
        left, right = self.names[self.left], self.names[self.right]
        if not hasattr(self, "last"):
            self._begin(left.size, right.size)
        x, y = np.triu_indices(left.size, 1) if self.left == self.right else np.indices((left.size, right.size)).reshape(2, -1)
        if not x.size:
            return
        one, two = left[x], right[y]
        swapped = one > two
        sec1, sec2 = pa.array(np.where(swapped, two, one), pa.string()), pa.array(np.where(swapped, one, two), pa.string())
        for s, moments in zip(self.shifts, self.moments, strict=True):
            n, _, _, s11, s22, s12, top1, top2 = moments[x, y].T
            with np.errstate(all="ignore"):
                sd1, sd2 = np.sqrt(s11 / n), np.sqrt(s22 / n)
                known = (n >= 2) & (sd1 > DEFAULT_REL_TOL * top1) & (sd2 > DEFAULT_REL_TOL * top2) & (sd1 * sd2 > 0)
                found = np.clip(s12 / n / (sd1 * sd2), -1.0, 1.0)
            yield pa.RecordBatch.from_arrays([
                sec1, sec2, pa.array(np.full(x.size, width, "int64")), pa.array(np.full(x.size, s, "int32")),
                pa.array(n.astype("int64")), pa.array(found, mask=~known)], names=["sec1", "sec2", "width_ms", "shift", "n", "correlation"])


def _runs(y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last place and length of each run of equal values."""
    starts = np.flatnonzero(np.r_[True, y[1:] != y[:-1]])
    length = np.diff(np.r_[starts, y.size])
    return starts, starts + length - 1, length
