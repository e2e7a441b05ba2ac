"""Mining hard negatives: rows of another label that are almost as close to an anchor as its positives.

Closeness is the inner product of vectors in whole numbers.  An anchor's positives are the closest other
rows of its label.  A positive's negatives are the closest rows of other labels whose score lies between
``LEAST_SHARE`` percent of the positive's score and that score.

Every row keeps its norm and its angles to a few reference directions, the mean vectors of the
commonest labels.  By the triangle inequality, two vectors are at least as far apart as their angles to
any reference differ, and at most as far as these add up.  Rows are sorted by label, nearest reference
and angle and cut into windows, so an anchor's angles and norm bound all its scores in a window.  The bounds allow
for rounding; only windows whose bounds overlap the wanted scores are scored, exactly.

Anchors are the stated query set.  They meet all rows in packed blocks of bounded size, and a pair of
blocks returns a few rows for each anchor or positive.

Defined cases: rows with a null label, a null vector or a component that is null or not finite take no
part; missing components at the end of a vector count as 0; equal scores rank by smaller id; rows that
repeat an id are rows of their own but never an anchor's positive.  Scores are exact up to 2^53 divided
by the rows of a block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# Percent of the positive's score that a negative reaches at least.
LEAST_SHARE = 80
REFERENCES = 16
BLOCK_BYTES = 600_000
WINDOW = 64
ROUNDING = 1e-6
NONE = np.iinfo(np.int64).min


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector``: usable rows of (vec_id, embedding, label), components scaled and floored."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = embeddings.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    return usable.select("vec_id", F.col("label").cast("long").alias("label"), F.transform(
        "embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double")).alias("vector"))


def reference_directions(rows: DataFrame, dimensions: int) -> np.ndarray:
    """Unit vectors along the means of the ``REFERENCES`` commonest labels; one column each."""
    common = rows.groupBy("label").count().orderBy(F.desc("count"), "label").limit(REFERENCES)
    means = (rows.join(F.broadcast(common.select("label")), "label").select("label", F.posexplode("vector"))
             .groupBy("label", "pos").agg(F.avg("col").alias("mean")).collect())
    labels = {label: place for place, label in enumerate(sorted({row["label"] for row in means}))}
    directions = np.zeros((dimensions, len(labels) + 1))
    directions[0, -1] = 1
    for row in means:
        directions[row["pos"], labels[row["label"]]] = row["mean"]
    norms = np.linalg.norm(directions, axis=0)
    return directions[:, norms > 0] / norms[norms > 0]


def with_angles(rows: DataFrame, directions: np.ndarray) -> DataFrame:
    """Add ``norm``, ``angles`` to all references, and the ``nearest`` reference with its ``angle``."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.zeros((len(batch), len(directions)))
                for place, vector in enumerate(batch["vector"]):
                    vectors[place, :len(vector)] = vector
                norms = np.linalg.norm(vectors, axis=1)
                cosines = vectors @ directions / np.where(norms > 0, norms, 1)[:, None]
                angles = np.arccos(np.clip(cosines, -1, 1))
                yield batch.assign(vector=list(vectors), norm=norms, angles=list(angles),
                                   nearest=angles.argmin(axis=1), angle=angles.min(axis=1))
    return rows.mapInPandas(measure, "vec_id long, label long, vector array<double>, norm double, "
                                     "angles array<double>, nearest int, angle double")


def packed(rows: DataFrame, columns: Sequence[str], size: int, count: int) -> DataFrame:
    """Blocks of up to ``size`` neighbouring rows: the values of each column as bytes, and the range of labels."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), size):
                part = batch.iloc[first:first + size]
                values = {name: [np.stack(part[name].to_list()).tobytes()] for name in columns}
                yield pd.DataFrame(values | {"first_label": part["label"].min(), "last_label": part["label"].max()})
    order = ["label", "nearest", "angle", "vec_id"]
    schema = ", ".join([f"{name} binary" for name in columns] + ["first_label long", "last_label long"])
    return (rows.repartitionByRange(count // (20 * size) + 1, *order).sortWithinPartitions(*order)
            .mapInPandas(pack, schema))


class Block(NamedTuple):
    """Packed rows."""

    ids: np.ndarray
    labels: np.ndarray
    norms: np.ndarray
    angles: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, ids: bytes, labels: bytes, norms: bytes, angles: bytes, vectors: bytes) -> Block:
        known = np.frombuffer(ids, np.int64)
        return cls(known, np.frombuffer(labels, np.int64), np.frombuffer(norms),
                   np.frombuffer(angles).reshape(len(known), -1), np.frombuffer(vectors).reshape(len(known), -1))


PACKED = ["vec_id", "label", "norm", "angles", "vector"]


def score_bounds(anchors: Block, rows: Block) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each anchor can have in each window of rows."""
    starts = np.arange(0, len(rows.ids), WINDOW)
    low, high = (f.reduceat(rows.angles, starts, axis=0) for f in (np.minimum, np.maximum))
    short, long = (f.reduceat(rows.norms, starts) for f in (np.minimum, np.maximum))
    own = anchors.angles[:, None, :]
    near = np.cos(np.clip(np.maximum(low - own, own - high).max(axis=2) - ROUNDING, 0, np.pi))
    far = np.cos(np.clip(np.minimum(own + high, 2 * np.pi - own - low).min(axis=2) + ROUNDING, 0, np.pi))
    norms = anchors.norms[:, None]
    slack = 1 + ROUNDING * norms * long
    return (norms * far * np.where(far > 0, short, long) - slack,
            norms * near * np.where(near > 0, long, short) + slack)


def scores_in(anchors: Block, rows: Block, wanted: np.ndarray) -> np.ndarray:
    """Scores of all anchors and rows, ``NONE`` outside the wanted windows."""
    scores = np.full((len(anchors.ids), len(rows.ids)), NONE)
    for window in np.flatnonzero(wanted.any(axis=0)).tolist():
        part, who = slice(window * WINDOW, (window + 1) * WINDOW), wanted[:, window]
        scores[who, part] = (anchors.vectors[who] @ rows.vectors[part].T).astype(np.int64)
    return scores


def closest(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``most`` best scores in each row, smaller ids first among equal ones."""
    places = np.empty(len(ids), np.int64)
    places[np.argsort(-ids, kind="stable")] = np.arange(len(ids))
    keys = np.where(scores == NONE, NONE, scores * len(ids) + places)
    best = np.argpartition(keys, -most, axis=1)[:, -most:] if len(ids) > most else np.tile(
        np.arange(len(ids)), (len(keys), 1))
    rows = np.repeat(np.arange(len(keys)), best.shape[1])
    found = keys[rows, best.ravel()] != NONE
    return rows[found], best.ravel()[found]


def block_positives(*columns: bytes) -> list[tuple[int, int, int]]:
    """``anchor_id, positive_id, positive_score``: each anchor's closest rows of its label in a block."""
    anchors, rows = Block.of(*columns[:5]), Block.of(*columns[5:])
    fitting = (anchors.labels[:, None] == rows.labels) & (anchors.ids[:, None] != rows.ids)
    in_window = np.add.reduceat(fitting, np.arange(0, len(rows.ids), WINDOW), axis=1, dtype=np.int64)
    low, high = score_bounds(anchors, rows)
    # The windows of highest bounds that hold enough rows give a score that the closest ones reach.
    order = np.argsort(-low, axis=1)
    enough = np.cumsum(np.take_along_axis(in_window, order, axis=1), axis=1) >= POSITIVES
    floor = np.where(enough, np.take_along_axis(low, order, axis=1), -np.inf).max(axis=1)
    scores = scores_in(anchors, rows, (in_window > 0) & (high >= floor[:, None]))
    at, row = closest(np.where(fitting, scores, NONE), rows.ids, POSITIVES)
    return list(zip(anchors.ids[at].tolist(), rows.ids[row].tolist(), scores[at, row].tolist(), strict=True))


def block_negatives(positive_ids: bytes, positive_scores: bytes, *columns: bytes) -> list[tuple[int, ...]]:
    """``anchor_id, positive_id, positive_score, negative_id, negative_score`` within a block."""
    anchors, rows = Block.of(*columns[:5]), Block.of(*columns[5:])
    positives = np.frombuffer(positive_ids, np.int64).reshape(-1, POSITIVES)
    ceilings = np.frombuffer(positive_scores, np.int64).reshape(-1, POSITIVES)
    low, high = score_bounds(anchors, rows)
    least = np.where(ceilings == NONE, np.inf, ceilings * (LEAST_SHARE / 100))
    overlap = (high[:, :, None] >= least[:, None, :]) & (low[:, :, None] <= ceilings[:, None, :])
    scores = scores_in(anchors, rows, overlap.any(axis=2))
    scores[anchors.labels[:, None] == rows.labels] = NONE
    found: list[tuple[int, ...]] = []
    for place in range(POSITIVES):
        most = ceilings[:, place, None]
        fits = (scores != NONE) & (most != NONE) & (scores <= most) & (100 * scores >= LEAST_SHARE * most)
        at, row = closest(np.where(fits, scores, NONE), rows.ids, NEGATIVES)
        found += zip(anchors.ids[at].tolist(), positives[at, place].tolist(), ceilings[at, place].tolist(),
                     rows.ids[row].tolist(), scores[at, row].tolist(), strict=True)
    return found


def first_of_each(rows: DataFrame, keys: Sequence[str], score: str, row_id: str, most: int) -> DataFrame:
    """The ``most`` best rows of each key, with their ``rank`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``is_anchor`` picks the anchors among the rows of ``embeddings`` (vec_id, embedding, label) by their
    ``vec_id`` and ``label``.
    """
    rows = whole_vectors(embeddings)
    dimensions = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    directions = reference_directions(rows, dimensions)
    measured = materialize(with_angles(rows, directions), "measured-vectors")
    size = max(WINDOW, BLOCK_BYTES // (8 * (dimensions + directions.shape[1] + 3)))
    count = measured.count()
    blocks = materialize(packed(measured, PACKED, size, count), "vector-blocks").alias("r")
    anchors = measured.where(is_anchor)
    row_columns = [f"r.{name}" for name in PACKED]
    anchor_columns = [f"a.{name}" for name in PACKED]

    # Rows hold whole blocks, so few of them are sent to Python at once.
    positives_in = F.udf(block_positives, "array<struct<anchor_id:long,positive_id:long,positive_score:long>>",
                         useArrow=False)
    sheets = packed(anchors, PACKED, size // 4, count // 4).alias("a")
    alike = (F.col("a.first_label") <= F.col("r.last_label")) & (F.col("r.first_label") <= F.col("a.last_label"))
    near = sheets.join(blocks, alike).select(F.inline(positives_in(*anchor_columns, *row_columns)))
    positives = materialize(first_of_each(near, ["anchor_id"], "positive_score", "positive_id", POSITIVES), "positives")

    negatives_in = F.udf(block_negatives, "array<struct<anchor_id:long,positive_id:long,positive_score:long,"
                                          "negative_id:long,negative_score:long>>", useArrow=False)
    own = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct("rank", "positive_id", "positive_score"))).alias("own"))

    def filled(name: str) -> Column:
        nothing = F.array_repeat(F.lit(NONE), POSITIVES)
        return F.slice(F.concat(F.col("own")[name], nothing), 1, POSITIVES).alias(name)
    targets = (anchors.join(own, F.col("vec_id") == F.col("anchor_id"))
               .select(*anchors.columns, filled("positive_id"), filled("positive_score")))
    sheets = packed(targets, ["positive_id", "positive_score", *PACKED], size // 4, count // 4).alias("a")
    other = (F.col("a.first_label") != F.col("r.last_label")) | (F.col("r.first_label") != F.col("a.last_label"))
    close = sheets.join(blocks, other).select(
        F.inline(negatives_in("a.positive_id", "a.positive_score", *anchor_columns, *row_columns)))
    return first_of_each(close, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
