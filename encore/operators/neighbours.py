"""Exact k-nearest neighbours by Euclidean distance, without comparing all pairs.

Space is cut into cells of about equally many rows, each known by the box that
its rows fill. A row is compared with its own cell first. Its k-th distance
found there rules out every box farther away; with the cells that remain it is
compared next, all at once, and the best of all cells are its neighbours.

Cells are compared within a task, which passes on only each row's best, so what
is stored and shuffled grows with the rows and not with the pairs. Of rows in
exactly the same place only the first k + 1 can be anyone's neighbours, so only
those are compared with, however many copies there are.

Rows are handled by numeric ids that follow the key's order, so sorting
candidates is cheap and ties still break by the key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.ids import order_preserving_ids
from encore.sources.workspace import materialize

ROWS_PER_CELL = 2048
#: Rows that decide where space is cut, per cell. Any cuts give the same neighbours.
CUT_BY = 32
#: Distances that a task holds at a time.
COMPARED = 1 << 20

_FOUND = "row_id long, place array<double>, cell int, near array<long>, distance array<double>"
_Grouped = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _cuts(places: np.ndarray, cells: int) -> tuple | None:
    """A tree of (feature, value, below, from there on) that cuts space into about so many cells; None is a cell."""
    if cells < 2 or len(places) < 2:
        return None
    feature = int(np.argmax(np.ptp(places, axis=0)))
    values = places[:, feature]
    value = np.median(values)
    if value == values.min():
        above = values[values > value]
        if not len(above):
            return None
        value = above.min()
    low = values < value
    return feature, float(value), _cuts(places[low], cells // 2), _cuts(places[~low], cells - cells // 2)


def _cells(places: np.ndarray, tree: tuple | None) -> np.ndarray:
    """The number of each place's cell."""
    found = np.zeros(len(places), dtype=np.int32)
    open_parts, cell = [(tree, np.arange(len(places)))], 0
    while open_parts:
        cut, rows = open_parts.pop()
        if cut is None:
            found[rows] = cell
            cell += 1
        else:
            low = places[rows, cut[0]] < cut[1]
            open_parts += [(cut[3], rows[~low]), (cut[2], rows[low])]
    return found


def _places(batch: pa.RecordBatch | pa.Table, column: str = "place") -> np.ndarray:
    values = batch.column(column)
    flat = values.combine_chunks().flatten() if isinstance(values, pa.ChunkedArray) else values.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _distances(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    total = np.zeros((len(one), len(two)))
    for f in range(one.shape[1]):
        apart = one[:, f, None] - two[None, :, f]
        apart *= apart
        total += apart
    return np.sqrt(total, out=total)


def _apart(places: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Distance of each place to each box; rounded as `_distances` is, so never more than that to a row in the box."""
    total = np.zeros((len(places), len(low)))
    for f in range(places.shape[1]):
        x = places[:, f, None]
        total += np.maximum(np.maximum(low[None, :, f] - x, x - high[None, :, f]), 0.0) ** 2
    return np.sqrt(total, out=total)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values))


def _nearest_in_cell(k: int) -> _Grouped:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k nearest of a cell's candidates to each row that asks, if no farther than its `within`."""
        rows = pa.Table.from_batches(list(batches))
        known, asking = rows.filter(rows.column("known")).sort_by("row_id"), rows.filter(rows.column("asks"))
        if not known.num_rows:
            known = rows.slice(0, 0)
        ids, places = known.column("row_id").to_numpy(), _places(known) if known.num_rows else np.zeros((0, 1))
        step = max(COMPARED // max(len(ids), 1), 1)
        for part in (asking.slice(i, step) for i in range(0, asking.num_rows, step)):
            own, within = part.column("row_id").to_numpy(), part.column("within").to_numpy()
            at = np.searchsorted(ids, own)
            if len(ids):
                apart = _distances(_places(part), places)
                itself = np.flatnonzero(ids[np.minimum(at, len(ids) - 1)] == own)
                apart[itself, at[itself]] = np.inf
                if len(ids) > k:
                    within = np.minimum(within, np.partition(apart, k - 1, axis=1)[:, k - 1])
                apart[itself, at[itself]] = np.nan
                row, to = np.nonzero(apart <= within[:, None])
            else:
                apart, row, to = np.zeros((len(own), 0)), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
            distance = apart[row, to]
            order = np.lexsort((to, distance, row))
            row, to, distance = row[order], to[order], distance[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            sizes = np.bincount(row[best], minlength=len(own))
            yield pa.record_batch([pa.array(own), part.column("place").combine_chunks(), part.column("cell").combine_chunks(),
                                   _lists(ids[to[best]], sizes), _lists(distance[best], sizes)], ["row_id", "place", "cell", "near", "distance"])

    return search


def k_nearest(vectors: DataFrame, key: str, features: Sequence[str], k: int = 10,
              rows_per_cell: float = ROWS_PER_CELL) -> DataFrame:
    """(key, neighbour_no, neighbour_id, distance): the k closest other rows, ties by neighbour_id.

    Rows that lack a feature take no part.
    """
    for f in features:
        vectors = vectors.where(F.col(f).isNotNull() & ~F.isnan(f))
    ids = materialize(order_preserving_ids(vectors, key, "row_id"), "knn_ids")
    copies = Window.partitionBy("place").orderBy("row_id")
    rows = materialize(vectors.join(ids, key).select("row_id", F.array(*[F.col(f).cast("double") for f in features]).alias("place")), "knn_rows")
    first = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("row_id", F.lit(True).alias("known"))
    rows = rows.join(first, "row_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    rows = materialize(rows, "knn_known")
    known = rows.where("known")
    cells = int(known.count() / rows_per_cell) + 1
    share = min(1.0, CUT_BY / rows_per_cell)
    tree = _cuts(np.array([r["place"] for r in known.sample(share, seed=1).select("place").toLocalIterator()]).reshape(-1, len(features)), cells)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("cell", pa.array(_cells(_places(batch), tree)))

    rows = materialize(rows.mapInArrow(placed, "row_id long, place array<double>, known boolean, cell int"), "knn_cells")
    everywhere = F.lit(float("inf")).alias("within")
    own = materialize(rows.select("*", F.lit(True).alias("asks"), everywhere).groupBy("cell").applyInArrow(_nearest_in_cell(k), _FOUND), "knn_own")

    sides = [side(F.col("place")[i]).alias(f"{name}{i}") for name, side in (("low", F.min), ("high", F.max)) for i in range(len(features))]
    boxes = np.array(rows.where("known").groupBy("cell").agg(*sides).collect(), dtype=np.float64).reshape(-1, 1 + 2 * len(features))
    numbers, low, high = boxes[:, 0].astype(np.int32), boxes[:, 1:1 + len(features)], boxes[:, 1 + len(features):]

    def elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row once for every other cell that may hold one of its neighbours."""
        for batch in batches:
            within = batch.column("within").to_numpy()
            row, box = np.nonzero((_apart(_places(batch), low, high) <= within[:, None])
                                  & (batch.column("cell").to_numpy()[:, None] != numbers[None, :]))
            yield pa.record_batch([batch.column("row_id").take(pa.array(row)), batch.column("place").take(pa.array(row)),
                                   pa.array(numbers[box]), pa.array(within[row])], ["row_id", "place", "cell", "within"])

    reach = F.when(F.size("near") >= k, F.element_at("distance", -1)).otherwise(F.lit(float("inf"))).alias("within")
    asking = own.select("row_id", "place", "cell", reach).mapInArrow(elsewhere, "row_id long, place array<double>, cell int, within double")
    asked = (asking.withColumns({"known": F.lit(False), "asks": F.lit(True)})
             .unionByName(rows.where("known").withColumns({"asks": F.lit(False), "within": F.lit(0.0)})))
    others = asked.groupBy("cell").applyInArrow(_nearest_in_cell(k), _FOUND).where(F.size("near") > 0)

    pairs = F.arrays_zip("distance", "near").alias("found")
    best = F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k)
    found = own.select("row_id", pairs).unionByName(others.select("row_id", pairs)).groupBy("row_id").agg(best.alias("found"))
    names = ids.select(F.col(key).alias("neighbour_id"), F.col("row_id").alias("near"))
    return (found.join(ids, "row_id").select(key, F.posexplode("found").alias("place", "found"))
            .select(key, (F.col("place") + 1).alias("neighbour_no"), "found.near", "found.distance").join(names, "near")
            .select(key, "neighbour_no", "neighbour_id", "distance"))
