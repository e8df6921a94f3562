"""Near-duplicate embeddings by product quantisation.

Unit vectors fall into cells around coarse centroids.  Within a cell each vector is
kept as codes: the nearest of a few centroids for each part of what remains after
its cell's centroid is taken off.  A query sums table look-ups over the codes to get
its distance to every vector of a cell, and exact cosines decide among those that
are close enough.

No link is lost on the way.  A vector within reach of the query can only lie in a
cell whose border is within reach, so exactly those cells are probed; and each code
carries its own error, which widens the reach for that vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.components import Forest, components
from scorebook.llm.staging import saved, table

SAMPLE = 20_000  # vectors that the centroids are fitted on
CELLS = 64
PARTS = 8
CODES = 64  # for each part
BLOCK = 2_000  # queries to a cell that one task compares with as many of its vectors
TOGETHER = 128  # queries looked up at a time


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def _centres(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """``k`` centroids of ``x`` by Lloyd's iteration from evenly spaced rows."""
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(x, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        n = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(n > 0, sums / np.maximum(n, 1), centres)
    return centres


@dataclass
class Quantizer:
    """Coarse centroids, and codes for each part of the residuals."""

    cells: np.ndarray
    codes: list[np.ndarray]

    @staticmethod
    def fit(vectors: np.ndarray) -> Quantizer:
        cells = _centres(vectors, CELLS)
        rest = vectors - cells[_nearest(vectors, cells)]
        return Quantizer(cells, [_centres(part, CODES) for part in np.array_split(rest, PARTS, axis=1)])

    def encode(self, x: np.ndarray, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of ``x`` in its cells, and the distance to what they stand for."""
        parts = np.array_split(x - self.cells[cell], PARTS, axis=1)
        codes = np.stack([_nearest(p, c) for p, c in zip(parts, self.codes)], axis=1)
        error = sum(((p - c[k]) ** 2).sum(axis=1) for p, c, k in zip(parts, self.codes, codes.T))
        return codes.astype(np.uint8), np.sqrt(error)

    def probes(self, x: np.ndarray, cell: np.ndarray, reach: float) -> np.ndarray:
        """Whether anything within ``reach`` of each row of ``x`` can lie in each cell."""
        gap = ((x[:, None, :] - self.cells) ** 2).sum(axis=2)
        apart = np.sqrt(((self.cells[cell][:, None, :] - self.cells) ** 2).sum(axis=2))
        return gap - gap[np.arange(len(x)), cell][:, None] <= 2 * apart * reach + 1e-9

    def distances(self, queries: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Distance from each of ``queries`` to what each row of ``codes`` stands for, by table look-up."""
        total = np.zeros((len(queries), len(codes)))
        for part, centres, k in zip(np.array_split(queries - self.cells[cell], PARTS, axis=1), self.codes, codes.T):
            total += ((part[:, None, :] - centres) ** 2).sum(axis=2)[:, k]
        return np.sqrt(total)


def unit_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of unit length, padded to ``width``, and which of them are usable.

    A NULL, an empty or zero vector, and one with a NULL or non-finite component are not.
    """
    lengths = _lengths(column)
    rows = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(column), width))
    out[rows, place] = pc.fill_null(column.flatten(), float("nan")).to_numpy(zero_copy_only=False)
    top = np.abs(out).max(axis=1)
    usable = np.isfinite(top) & (top > 0)
    out[~usable] = 0
    out[usable] /= top[usable, None]
    out[usable] /= np.sqrt(np.einsum("ij,ij->i", out[usable], out[usable]))[:, None]
    return out, usable


def _lengths(column: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)


def _placer(model: Quantizer, width: int, reach: float) -> Callable:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, usable = unit_vectors(batch["embedding"], width)
            rows, x = np.nonzero(usable)[0], x[usable]
            cell = _nearest(x, model.cells)
            at, probed = np.nonzero(model.probes(x, cell, reach))
            taken = batch.take(pa.array(rows[at]))
            yield pa.RecordBatch.from_arrays([taken["vec_id"], taken["label"], taken["embedding"], pa.array(probed), pa.array(cell[at] == probed)],
                                             ["vec_id", "label", "embedding", "cell", "home"])

    return place


def _linker(model: Quantizer, width: int, least: float, reach: float) -> Callable:
    def link(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, cell = group["vec_id"].to_numpy(), group["cell"][0].as_py()
        x, _ = unit_vectors(group["embedding"].combine_chunks(), width)
        size = _lengths(group["embedding"].combine_chunks())
        asks = group["asks"].to_numpy()
        queries, held = np.nonzero(asks)[0], np.nonzero(~asks)[0]
        codes, error = model.encode(x[held], np.full(len(held), cell))
        found, forest = np.zeros(len(ids), np.int64), Forest(len(ids))
        for some in np.array_split(queries, -(-len(queries) // TOGETHER)):
            asking, near = np.nonzero(model.distances(x[some], cell, codes) <= reach + error + 1e-9)
            asking, near = some[asking], held[near]
            linked = (np.einsum("ij,ij->i", x[asking], x[near]) >= least) & (ids[asking] != ids[near]) & (size[asking] == size[near])
            asking, near = asking[linked], near[linked]
            linking, first = np.unique(asking, return_index=True)
            for q, others in zip(linking, np.split(near, first[1:])):
                found[q] = len(others)
                forest.join(q, others)
        return pa.table({"vec_id": ids, "n": found, "other": ids[forest.roots()]}).filter(pa.array((found > 0) | (forest.roots() != np.arange(len(ids)))))

    return link


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Links and groups of ``vectors`` (``vec_id``, ``label``, ``embedding``).

    Vectors with equal labels are linked when their cosine is ``least`` or more.  Returns, for
    each row, ``vec_id``, ``n_links`` (how many others it is linked to), ``component_id`` (the
    smallest ``vec_id`` that links reach) and ``kept``, true for that vector.

    A row without ``vec_id`` or ``label``, or whose vector is NULL, empty, zero or has a NULL or
    non-finite component, links with nothing; vectors of different lengths do not link.
    Rows that are equal in all three columns count once.  Other columns are ignored.
    """
    rows = saved(vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>")).distinct(), "vectors")
    usable = rows.where("vec_id is not null and label is not null and size(embedding) > 0")
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = usable.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow()["embedding"].combine_chunks()
    fitted, good = unit_vectors(sample, width)
    model = Quantizer.fit(fitted[good] if good.any() else np.zeros((1, width)))
    reach = float(np.sqrt(2 - 2 * least))

    placed = saved(usable.mapInArrow(_placer(model, width, reach), "vec_id long, label string, embedding array<double>, cell long, home boolean"), "placed")
    # A crowded cell is cut into blocks of queries and blocks of its own vectors; each pair of blocks is one group.
    # Most cells have many queries from around them and few vectors, so these are counted apart.
    blocks = placed.groupBy("label", "cell").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("rows"), F.ceil(F.count_if("home") / BLOCK).cast("int").alias("columns")).where("columns > 0")
    sized = placed.join(saved(blocks, "blocks"), ["label", "cell"])

    def own(of: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), of).cast("int")

    def each(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    columns = ["label", "cell", "vec_id", "embedding"]
    meeting = (sized.select(*columns, own("rows").alias("i"), each("columns").alias("j"), F.lit(True).alias("asks"))
               .unionByName(sized.where("home").select(*columns, each("rows").alias("i"), own("columns").alias("j"), F.lit(False).alias("asks"))))
    found = saved(meeting.groupBy("label", "cell", "i", "j").applyInArrow(
        _linker(model, width, least, reach), "vec_id long, n long, other long"), "found")

    groups = components(found.select("vec_id", "other"))
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return (rows.select("vec_id").join(links, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.98."""
    return near_vectors(table(spark, root, "embeddings"))
