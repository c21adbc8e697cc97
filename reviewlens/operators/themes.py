"""Group items into themes by the direction of their vectors.

Items move to the nearest theme centre and centres to the mean of their items, in turn, until
hardly any item is nearer to another theme. The centres, a few for each class, are the only data
that leave the tasks: every pass sums the items of each theme inside them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.vectors import unit
from reviewlens.plans.common import stored

SETTLED = 0.005  # share of a class that may be nearer to another theme when the passes end
NEARER = 1e-6  # smaller differences of distance don't count

Centres = dict[str, np.ndarray]


def _unit_rows(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return np.divide(vectors, lengths, out=np.zeros_like(vectors), where=lengths > 0)


def _by_class(frames: Iterator[pd.DataFrame], class_col: str) -> Iterator[tuple[str, pd.DataFrame, np.ndarray]]:
    for frame in frames:
        for name, rows in frame.groupby(class_col):
            yield name, rows, np.stack(rows["unit"].to_numpy())


def _farthest(items: DataFrame, centres: Centres, class_col: str, id_col: str) -> dict[str, np.ndarray]:
    """The item of each class that is least like any of its centres, if it differs from all."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name, rows, vectors in _by_class(frames, class_col):
            nearest = (vectors @ centres[name].T).max(axis=1) if name in centres else np.full(len(rows), -2.0)
            at = int(np.argmin(nearest))
            yield pd.DataFrame({"name": [name], "like": [nearest[at]], "id": [str(rows[id_col].iloc[at])],
                                "unit": [vectors[at]]})

    best = (items.mapInPandas(run, "name string, like double, id string, unit array<double>").groupBy("name")
            .agg(F.min(F.struct("like", "id", "unit")).alias("best")).collect())  # one row per class
    return {r["name"]: np.array(r.best.unit) for r in best if r.best.like < 1 - NEARER}


def first_centres(items: DataFrame, k: int, class_col: str, id_col: str) -> Centres:
    """Up to ``k`` items of each class, each the one least like those before it."""
    centres: Centres = {}
    for _ in range(k):
        found = _farthest(items, centres, class_col, id_col)
        centres |= {name: np.vstack([*centres.get(name, []), v]) for name, v in found.items()}
        if not found:
            break
    return centres


def _next_centres(items: DataFrame, before: Centres, now: Centres, class_col: str) -> tuple[Centres, float]:
    """The means of the items nearest to each centre of ``now``, and the largest share of a class
    that has left its theme of ``before`` for a nearer one."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name, _, vectors in _by_class(frames, class_col):
            like = vectors @ now[name].T
            theme, own = like.argmax(axis=1), (vectors @ before[name].T).argmax(axis=1)
            left = like.max(axis=1) > like[np.arange(len(own)), own] + NEARER
            for t in np.unique(theme):
                at = theme == t
                yield pd.DataFrame({"name": [name], "theme": [t], "n": [at.sum()], "moved": [left[at].sum()],
                                    "total": [vectors[at].sum(axis=0)]})

    size = next(iter(now.values())).shape[1]
    sums = (items.mapInPandas(run, "name string, theme int, n long, moved long, total array<double>")
            .groupBy("name", "theme").agg(F.sum("n").alias("n"), F.sum("moved").alias("moved"),
                                          F.array(*(F.sum(F.col("total")[i]) for i in range(size))).alias("total"))
            .collect())  # one row per theme
    after = {name: np.zeros_like(c) for name, c in now.items()}
    for row in sums:
        after[row["name"]][row.theme] = row.total
    shares = [sum(r.moved for r in sums if r["name"] == name) / sum(r.n for r in sums if r["name"] == name)
              for name in now]
    return {name: _unit_rows(c) for name, c in after.items()}, max(shares)


def themes(items: DataFrame, k: int = 10, class_col: str = "sentiment", id_col: str = "review_id",
           vec: str = "embedding") -> DataFrame:
    """Every item's ``theme`` (from 1), its cosine ``distance`` to the centre of the theme, the mean of
    the items' unit vectors, and ``is_central`` for the nearest item (ties: the smallest id).

    A class has ``k`` themes, or one for each direction if it has fewer. At most ``SETTLED`` of its
    items are nearer to the centre of another theme. Items without a direction are left out.
    """
    items = stored(items.select(class_col, id_col, unit(vec).alias("unit")).where("unit is not null"), "themes")
    kind = items.schema[id_col].dataType.simpleString()
    before = first_centres(items, k, class_col, id_col)
    if not before:
        return items.select(class_col, id_col, F.lit(0).alias("theme"), F.lit(0.0).alias("distance"),
                            F.lit(False).alias("is_central"))
    now, _ = _next_centres(items, before, before, class_col)
    while True:
        empty = {name: np.flatnonzero(~centres.any(axis=1)) for name, centres in now.items()}
        worst = _farthest(items, now, class_col, id_col) if any(map(len, empty.values())) else {}
        worst = {name: v for name, v in worst.items() if len(empty[name])}
        if worst:  # an empty theme starts again at the item that fits worst
            before = {name: c.copy() for name, c in now.items()}
            for name, v in worst.items():
                before[name][empty[name][0]] = v
            now, _ = _next_centres(items, before, before, class_col)
            continue
        after, moved = _next_centres(items, before, now, class_col)
        if moved <= SETTLED:
            break
        before, now = now, after

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name, rows, vectors in _by_class(frames, class_col):
            theme = (vectors @ before[name].T).argmax(axis=1)
            yield pd.DataFrame({class_col: name, id_col: rows[id_col].to_numpy(), "theme": theme + 1,
                                "distance": 1 - (vectors * now[name][theme]).sum(axis=1)})

    placed = stored(items.mapInPandas(assign, f"{class_col} string, {id_col} {kind}, theme int, distance double"),
                    "themes")
    central = placed.groupBy(class_col, "theme").agg(F.min(F.struct("distance", id_col)).alias("best"))
    return (placed.join(F.broadcast(central), [class_col, "theme"])  # one row per theme
            .select(class_col, id_col, "theme", "distance", (F.col(id_col) == F.col(f"best.{id_col}")).alias("is_central")))
