"""Exact search for the vectors with the highest inner products, pruned by distances to pivots.

Among vectors given one more component that brings them all to the same length, the highest inner
product is the smallest distance. The index keeps each vector under its nearest pivot, in order of its
distance from it, cut into rings. A query at distance d from a pivot cannot lie closer to a ring's
vectors than d is to the ring, by the triangle inequality, which limits their inner products. A search
takes the most promising rings first and stops when the next one cannot reach the k-th best answer.

Vectors are levelled among those of about their own length (a *band*), so that a few very long ones
leave the distances of the others as they are. Every query starts from the k-th best score it has in the
pivot sample, so that no task has to find its own way up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from paddock.llm.storage import materialize, new_folder

#: Components count as no larger than this, and scores as no larger than a long.
WIDEST = 1 << 52
LEAST, GREATEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def quantized(embedding: Column, scale: int) -> Column:
    """Components as ``floor(scale * x)``; null for empty vectors and ones with null or non-finite components."""
    infinite = F.lit(float("inf"))
    valid = ~F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite)) & (F.size(embedding) > 0)
    scaled = F.transform(embedding, lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * scale, F.lit(float(WIDEST))), F.lit(-float(WIDEST)))))
    return F.when(F.coalesce(valid, F.lit(False)), scaled)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _squares(vectors: np.ndarray) -> np.ndarray:
    return (vectors.astype(np.float64) ** 2).sum(1)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer matrices; those beyond a long count as its ends."""
    near = a.astype(np.float64) @ b.T.astype(np.float64)
    if not near.size or np.sqrt(_squares(a).max() * _squares(b).max()) < 2**52:
        return near.astype(np.int64)  # doubles hold every partial sum exactly
    exact = a @ b.T  # right but for multiples of 2^64
    return np.where(np.abs(near - exact) < 2.0**63, exact, np.where(near > 0, GREATEST, LEAST))


def _level(squares: np.ndarray, length: float) -> np.ndarray:
    """The component that brings vectors of these squared lengths to ``length``; 0 for longer ones."""
    return np.sqrt(np.maximum(length - squares, 0))


def _distances(a: np.ndarray, b: np.ndarray, level_a: np.ndarray | float = 0.0, level_b: np.ndarray | float = 0.0) -> np.ndarray:
    """Distances of all rows of two matrices with one more component each."""
    square = (_squares(a) + level_a**2)[:, None] + (_squares(b) + level_b**2)[None]
    square -= 2 * (a.astype(np.float64) @ b.T.astype(np.float64) + np.multiply.outer(
        np.broadcast_to(level_a, len(a)), np.broadcast_to(level_b, len(b))))
    return np.sqrt(np.maximum(square, 0))


def build_index(vectors: DataFrame, id_column: str, column: str, scale: int, pivots: int, sample: int,
                ) -> tuple[DataFrame, np.ndarray, dict[int, float], tuple[np.ndarray, np.ndarray]]:
    """Key all vectors by band, nearest pivot and distance.

    Returns the index, the pivots, the squared length to which each band is levelled, and the ids and
    vectors of the sample that pivots come from: at most ``sample``, drawn by the hash of their ids. Every
    vector is indexed, in files ordered by band, pivot and distance.
    """
    ints = vectors.select(F.col(id_column).alias("id"), quantized(F.col(column), scale).alias("v")).where(
        "id IS NOT NULL AND v IS NOT NULL")
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    ints = materialize(ints.withColumn("square", square).withColumn(
        "band", F.round(F.log2(F.greatest("square", F.lit(1.0))) / 2).cast("int")), "vectors")
    lengths = {r.band: r.length for r in ints.groupBy("band").agg(F.max("square").alias("length")).collect()}
    drawn = ints.orderBy(F.xxhash64("id"), "id").limit(sample).select("id", "v").toArrow()
    if not drawn.num_rows:
        none = np.zeros((0, 1), np.int64)
        return ints.selectExpr("band", "0 pivot", "0D distance", "id", "v"), none, lengths, (none[:, 0], none)
    names, drawn = drawn["id"].to_numpy(), _matrix(drawn["v"].combine_chunks())
    chosen, far = [0], _distances(drawn, drawn[:1])[:, 0]  # each next pivot lies farthest from those before
    while len(chosen) < min(pivots, len(drawn)) and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, _distances(drawn, drawn[chosen[-1:]])[:, 0])
    centres = drawn[chosen]

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            band, own = batch.column(0).to_numpy(), _matrix(batch.column(2))
            nearest, distance = np.zeros(len(own), np.int32), np.zeros(len(own))
            for b in np.unique(band):
                on = np.flatnonzero(band == b)
                away = _distances(own[on], centres, _level(_squares(own[on]), lengths[b]), _level(_squares(centres), lengths[b]))
                nearest[on], distance[on] = away.argmin(1), away.min(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nearest), pa.array(distance), *batch.columns[1:]],
                                             ["band", "pivot", "distance", "id", "v"])

    id_type = ints.schema["id"].dataType.simpleString()
    keyed = ints.select("band", "id", "v").mapInArrow(key, f"band int, pivot int, distance double, id {id_type}, v array<long>")
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ids take part in the ranges, so that a vector which many rows repeat is spread over tasks.
    place = ["band", "pivot", "distance", "id"]
    ordered = keyed.repartitionByRange(parts, *place).sortWithinPartitions(*place)
    return materialize(ordered, "vector-index"), centres, lengths, (names, drawn)


def _first_bounds(sample: tuple[np.ndarray, np.ndarray], k: int, rows: int = 1024):
    """Add to each query the k-th best score it has in the sample, or the least there is."""
    names, drawn = sample

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                bound = np.full(part.num_rows, LEAST)
                if len(names) >= k:
                    scores = inner_products(_matrix(part.column(1)), drawn)
                    scores[part.column(0).to_numpy()[:, None] == names[None]] = LEAST
                    bound = np.partition(scores, len(names) - k, axis=1)[:, len(names) - k]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(bound)], ["id", "v", "bound"])

    return bounds


def _search(queries: pa.Table, centres: np.ndarray, lengths: dict[int, float], k: int, ring: int):
    ids, bound = queries["id"].to_numpy(), queries["bound"].to_numpy()
    asked = _matrix(queries["v"].combine_chunks())
    # Queries have no share in the levelling component, which leaves inner products as they were.
    squares, centre_squares = _squares(asked), _squares(centres)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_score = np.repeat(bound[:, None], k, 1)
        best_id = np.full((len(ids), k), GREATEST)
        for batch in batches:
            if not batch.num_rows:
                continue
            band, pivot, away = (batch.column(i).to_numpy() for i in range(3))
            own, vectors = batch.column(3).to_numpy(), _matrix(batch.column(4))
            cuts = np.flatnonzero((np.diff(pivot) != 0) | (np.diff(band) != 0)) + 1
            edges = np.unique(np.concatenate([np.arange(0, len(pivot), ring), cuts, [len(pivot)]]))
            first, last = edges[:-1], edges[1:] - 1
            most = np.zeros((len(ids), len(first)))
            for b in np.unique(band):
                on = np.flatnonzero(band[first] == b)
                d = _distances(asked, centres, 0.0, _level(centre_squares, lengths[b]))[:, pivot[first[on]]]
                gap = np.maximum(away[first[on]] - d, d - away[last[on]])
                # The allowance covers what rounding can do to distances of vectors this long.
                scale = squares[:, None] + max(lengths[b], centre_squares.max())
                gap = np.maximum(gap - np.sqrt(scale * len(vectors[0]) * 1e-14), 0)
                most[:, on] = (squares[:, None] + lengths[b] - gap * gap) / 2 + scale * 1e-12
            order = np.argsort(-most, axis=1)
            for step in range(len(first)):
                ring_of = order[:, step]
                going = np.flatnonzero(most[np.arange(len(ids)), ring_of] >= best_score[:, -1])
                if not len(going):
                    break
                going = going[np.argsort(ring_of[going], kind="stable")]
                for group in np.split(going, np.flatnonzero(np.diff(ring_of[going])) + 1):
                    part = slice(first[ring_of[group[0]]], last[ring_of[group[0]]] + 1)
                    score = inner_products(asked[group], vectors[part])
                    fits = (score >= best_score[group, -1:]) & (ids[group][:, None] != own[part][None])
                    hit = np.flatnonzero(fits.any(1))
                    group, score, fits = group[hit], score[hit], fits[hit]
                    scores = np.hstack([best_score[group], np.where(fits, score, LEAST)])
                    names = np.hstack([best_id[group], np.where(fits, own[part][None], GREATEST)])
                    top = np.lexsort((names, ~scores), axis=1)[:, :k]
                    best_score[group] = np.take_along_axis(scores, top, 1)
                    best_id[group] = np.take_along_axis(names, top, 1)
        row, place = np.nonzero(best_id != GREATEST)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[row]), pa.array(best_id[row, place]), pa.array(best_score[row, place])], ["query_id", "id", "score"])

    return search


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                       column: str = "embedding", scale: int = 256, pivots: int = 64, sample: int = 4096,
                       ring: int = 512, block: int = 16_384) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query vector, exactly.

    Components count as ``floor(scale * x)``. Queries are the rows that ``is_query`` selects; their own row
    is no answer. Returns ``query_id``, ``rank`` (from 1), the answer's id and ``score``; ties go to the
    smaller id, and there are fewer rows where fewer vectors exist. Rows take no part whose id or vector is
    null, or whose vector is empty or has a null or non-finite component. Scaled components beyond 2^52 count
    as that, and scores beyond a long as its greatest or least value. All vectors need the same length; ids
    are integers below the greatest long, and rows that repeat an id never answer each other.

    Queries are taken in blocks of about ``block`` by the hash of their ids: each block is small enough for
    every task, and goes over the index where it lies. The driver holds one block at a time.
    """
    spark = vectors.sparkSession
    index, centres, lengths, drawn = build_index(vectors, id_column, column, scale, pivots, sample)
    asked = index.withColumnRenamed("id", id_column).where(is_query).withColumnRenamed(id_column, "id").select("id", "v")
    id_type = asked.schema["id"].dataType.simpleString()
    asked = materialize(asked.dropDuplicates(["id"]).mapInArrow(
        _first_bounds(drawn, k), f"id {id_type}, v array<long>, bound long"), "vector-queries")
    blocks = max(1, -(-asked.count() // block))
    answers, columns = new_folder(spark, "vector-answers"), "query_id long, id long, score long"
    spark.createDataFrame([], columns).write.parquet(answers)
    for number in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow()
        if some.num_rows:
            index.mapInArrow(_search(some, centres, lengths, k, ring), columns).write.mode("append").parquet(answers)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (spark.read.schema(columns).parquet(answers).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score"))
