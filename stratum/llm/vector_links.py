"""Near-duplicate vectors by cosine similarity, through navigable small-world graphs.

Vectors are dealt into shards.  Each shard builds a hierarchy of graphs: every
vector links to near ones and to a few further off, and each level holds a small
part of the one below.  All vectors then query the shards, each two shards once:
from the top level down, a beam of the best vectors so far is followed to their
neighbours.

A query whose beam is full of vectors above the threshold gets a wider one, and
is then compared with the whole shard, so that groups of any size are found.  A
fixed part of the queries is compared with every vector of the shard, and all
beams start wider until these queries find enough of their links on average.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.operators.components import connected_components
from stratum.session import fresh_location

#: Vectors of a shard.
SHARD = 32_768
#: Diverse neighbours that a vector is given; others may link to it as well.
DEGREE = 8
#: Vectors of the level above, as a share.
THINNING = 16
#: Width of beams to begin with.
BEAM = 24
#: Every so many queries, one is audited.
AUDIT = 50
#: Share of its links that an audited query must find on average.
RECALL = 0.98
#: Where wider beams than this are needed, queries are compared with the whole shard.
WIDEST = 384
#: Queries handled at a time.
QUERIES = 2048


class SmallWorld:
    """Graphs over unit vectors, built level by level from the top."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        sizes = [len(vectors)]
        while sizes[-1] > 4 * THINNING:
            sizes.append(sizes[-1] // THINNING)
        # Rows are in random order, so the first ones serve as the upper levels.
        self.graphs: list[np.ndarray] = []
        for size in reversed(sizes):
            self.graphs.append(self._level(size))

    def _level(self, size: int) -> np.ndarray:
        """Neighbours of the first ``size`` vectors; -1 where there is none."""
        graph = np.full((size, 2 * DEGREE), -1, np.int32)
        done = len(self.graphs[-1]) if self.graphs else min(size, 4 * DEGREE)
        self._connect(graph, np.arange(done), *self._exact(np.arange(done), done))
        while done < size:  # in growing batches, each found through the graph so far
            batch = np.arange(done, min(size, 2 * done, done + QUERIES))
            near, scores = self._walk(self.vectors[batch], graph, done, 2 * DEGREE, self._entries(self.vectors[batch]))
            inner = self.vectors[batch] @ self.vectors[batch].T  # and among themselves
            np.fill_diagonal(inner, -2)
            k = min(2 * DEGREE, len(batch))
            own = np.argpartition(-inner, k - 1, axis=1)[:, :k]
            near = np.concatenate([near, batch[own]], 1)
            scores = np.concatenate([scores, np.take_along_axis(inner, own, 1)], 1)
            self._connect(graph, batch, near, scores)
            done = int(batch[-1]) + 1
        return graph

    def _exact(self, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        scores = self.vectors[rows] @ self.vectors[:size].T
        scores[np.arange(len(rows)), rows] = -2
        near = np.argsort(-scores, axis=1)[:, : 2 * DEGREE]
        return near, np.take_along_axis(scores, near, 1)

    def _connect(self, graph: np.ndarray, rows: np.ndarray, near: np.ndarray, scores: np.ndarray) -> None:
        """Link rows to diverse ones of their near vectors, and these back."""
        order = np.argsort(-scores, axis=1)[:, : 2 * DEGREE]
        near, scores = np.take_along_axis(near, order, 1), np.take_along_axis(scores, order, 1)
        found = self.vectors[np.maximum(near, 0)]
        between = np.einsum("nid,njd->nij", found, found)
        chosen = np.zeros(near.shape, bool)
        for k in range(near.shape[1]):  # none that is nearer to a chosen one than to the row
            covered = (chosen & (between[:, k] > scores[:, k, None])).any(1)
            chosen[:, k] = ~covered & (near[:, k] >= 0) & (scores[:, k] > -1.5) & (chosen.sum(1) < DEGREE)
        chosen[:, :4] |= (near[:, :4] >= 0) & (scores[:, :4] > -1.5)  # the nearest always
        at, k = np.nonzero(chosen)
        start, end = rows[at], near[at, k].astype(np.int64)
        self._append(graph, np.concatenate([start, end]), np.concatenate([end, start]))

    def _append(self, graph: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Add links; a full row keeps its nearest half and the latest others."""
        order = np.lexsort((end, start))
        start, end = start[order], end[order]
        new = np.ones(len(start), bool)
        new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
        start, end = start[new], end[new]
        rows, first, counts = np.unique(start, return_index=True, return_counts=True)
        width = int(counts.max())
        added = np.full((len(rows), width), -1, np.int64)
        added[np.repeat(np.arange(len(rows)), counts), np.arange(len(start)) - np.repeat(first, counts)] = end
        every = np.concatenate([graph[rows], added], 1)
        every.sort(axis=1)
        every[:, 1:][every[:, 1:] == every[:, :-1]] = -1
        scores = np.where(every >= 0, np.einsum("nkd,nd->nk", self.vectors[np.maximum(every, 0)], self.vectors[rows]), -3)
        best = np.argsort(-scores, axis=1)
        every = np.take_along_axis(every, best, 1)
        far = every[:, DEGREE:].copy()
        lottery = np.where(far >= 0, (far * 2654435761 + rows[:, None] * 40503) % 65537, 1 << 20)
        every[:, DEGREE:] = np.take_along_axis(far, np.argsort(lottery, axis=1), 1)
        graph[rows] = every[:, : graph.shape[1]]

    def _entries(self, queries: np.ndarray) -> np.ndarray:
        """Where to enter the next level: the best vectors of the levels above."""
        if not self.graphs:
            return np.zeros((len(queries), 1), np.int64)
        top = self.graphs[0]
        scores = queries @ self.vectors[: len(top)].T
        near = np.argpartition(-scores, min(3, len(top) - 1), axis=1)[:, :4].astype(np.int64)
        for graph in self.graphs[1:]:
            near = self._walk(queries, graph, len(graph), 8, near)[0][:, :4]
        return near

    def _walk(self, queries: np.ndarray, graph: np.ndarray, size: int, beam: int, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each query's best vectors of one level and their similarities, found with a beam of this width."""
        n = len(queries)
        held = np.full((n, beam), -1, np.int64)
        scores = np.full((n, beam), -3.0, np.float32)
        k = min(entries.shape[1], beam)
        held[:, :k] = entries[:, :k]
        scores[:, :k] = np.einsum("nkd,nd->nk", self.vectors[held[:, :k]], queries)
        opened = held < 0
        seen = np.zeros((n, size), bool)
        seen[np.arange(n)[:, None], held[:, :k]] = True
        active = np.arange(n)
        while len(active):
            waiting = np.where(opened[active], -9, scores[active])
            step = min(4, beam)  # the best few that weren't followed yet
            at = np.argpartition(-waiting, step - 1, axis=1)[:, :step]
            live = np.take_along_axis(waiting, at, 1) > -2.5
            going = live.any(1)
            active, at, live = active[going], at[going], live[going]
            if not len(active):
                break
            opened[active[:, None], at] = True
            near = np.where(live[:, :, None], graph[held[active[:, None], at]], -1).reshape(len(active), -1).astype(np.int64)
            fresh = (near >= 0) & (near < size) & ~seen[active[:, None], np.maximum(near, 0)]
            near = np.where(fresh, near, -1)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            row, column = np.nonzero(near >= 0)
            found = near[row, column]
            seen[active[row], found] = True
            new = np.full(near.shape, -3.0, np.float32)
            new[row, column] = np.einsum("nd,nd->n", self.vectors[found], queries[active[row]])
            every = np.concatenate([scores[active], new], 1)
            best = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
            scores[active] = np.take_along_axis(every, best, 1)
            held[active] = np.take_along_axis(np.concatenate([held[active], near], 1), best, 1)
            opened[active] = np.take_along_axis(np.concatenate([opened[active], near < 0], 1), best, 1)
        order = np.argsort(-scores, axis=1)
        return np.take_along_axis(held, order, 1), np.take_along_axis(scores, order, 1)

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Query and vector of each pair found at ``least`` similarity or more.

        Beams full of such vectors widen once; where that isn't enough, the query
        is compared with every vector.
        """
        rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        waiting = np.arange(len(queries))
        for width in (beam, 4 * beam) if beam <= WIDEST else ():
            full = [np.zeros(0, np.int64)]
            for at in range(0, len(waiting), QUERIES):
                part = waiting[at : at + QUERIES]
                near, scores = self._walk(queries[part], self.graphs[-1], len(self.vectors), width, self._entries(queries[part]))
                wider = scores[:, -1] >= least
                row, column = np.nonzero((scores >= least) & (near >= 0) & ~wider[:, None])
                rows.append(part[row])
                found.append(near[row, column])
                full.append(part[wider])
            waiting = np.concatenate(full)
        for at in range(0, len(waiting), QUERIES // 4):
            part = waiting[at : at + QUERIES // 4]
            row, column = np.nonzero(queries[part] @ self.vectors.T >= least)
            rows.append(part[row])
            found.append(column)
        return np.concatenate(rows), np.concatenate(found)


def linked_pairs(shard: np.ndarray, queries: np.ndarray, least: float, shard_ids: np.ndarray, query_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and shard row whose cosine reaches ``least``, for unit vectors in double precision.

    The audit takes the average over queries that have a link to another id, so
    neither a vector's match with itself nor a large group hides missed pairs.
    """
    world = SmallWorld(shard.astype(np.float32))
    rough = queries.astype(np.float32)
    audited = np.arange(0, len(queries), AUDIT)
    truth = [np.zeros(0, np.int64)]
    for at in range(0, len(audited), QUERIES):
        row, found = np.nonzero(queries[audited[at : at + QUERIES]] @ shard.T >= least)
        other = query_ids[audited[at + row]] != shard_ids[found]
        truth.append((at + row[other]) * len(shard) + found[other])
    links = np.concatenate(truth)
    wanted = np.bincount(links // len(shard), minlength=len(audited))
    beam = BEAM
    while wanted.any() and beam <= WIDEST:
        row, found = world.within(rough[audited], least - 1e-5, beam)
        hit = np.bincount(links[np.isin(links, row * len(shard) + found)] // len(shard), minlength=len(audited))
        if (hit[wanted > 0] / wanted[wanted > 0]).mean() >= RECALL:
            break
        beam *= 2
    row, found = world.within(rough, least - 1e-5, beam)
    exact = np.concatenate([np.einsum("nd,nd->n", queries[row[i : i + 65536]], shard[found[i : i + 65536]]) for i in range(0, max(1, len(row)), 65536)])
    return row[exact >= least], found[exact >= least]


def shard_blocks(stored: DataFrame, shards: int) -> DataFrame:
    """Deal vectors ``id`` and ``v`` into shards, and give every shard its queries in blocks.

    A block of a shard's queries is another shard, or itself, and the shard's own
    vectors (``held``) are repeated for each.  So every two shards meet once, and
    no group of ``shard``, ``length`` and ``block`` is larger than two shards.
    """
    own = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    length = F.size("v").alias("length")
    held = stored.select(own.alias("shard"), F.explode(F.sequence(own, F.lit(shards - 1))).alias("block"), length, "id", "v", F.lit(True).alias("held"))
    asking = stored.select(F.explode(F.sequence(F.lit(0), own)).alias("shard"), own.alias("block"), length, "id", "v", F.lit(False).alias("held"))
    return held.unionByName(asking)


def vector_links(vectors: DataFrame, least: float = 0.9, shard_size: int = SHARD, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Pairs ``a``, ``b`` of different ids whose cosine is ``least`` or more; a pair may come both ways.

    Vectors that are null or zero, or hold null or non-finite components, and
    those with a null id, are left out.  Vectors of different lengths link with
    nothing of another length.  A shard has about ``shard_size`` vectors and is
    asked by as many at a time.
    """
    value = F.transform(vector_column, lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    whole = F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), value.alias("v")).where(F.col("id").isNotNull() & F.col("v").isNotNull() & whole & (norm > 0))
    path = fresh_location(vectors.sparkSession, "vectors")
    usable.write.parquet(path)
    stored = vectors.sparkSession.read.parquet(path)
    shards = max(1, -(-stored.count() // shard_size))

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        flat = table["v"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        flat = flat / np.abs(flat).max(1, keepdims=True)
        flat = flat / np.sqrt((flat * flat).sum(1, keepdims=True))
        ids, inside = table["id"].to_numpy(), table["held"].to_numpy()
        order = np.argsort(ids[inside] * np.int64(0x5851F42D4C957F2D), kind="stable")
        shard, shard_ids = flat[inside][order], ids[inside][order]
        if not len(shard):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        row, found = linked_pairs(shard, flat[~inside], least, shard_ids, ids[~inside])
        a, b = ids[~inside][row], shard_ids[found]
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return shard_blocks(stored, shards).groupBy("shard", "length", "block").applyInArrow(search, "a long, b long")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Every vector with its number of links, the smallest id reachable by links, and whether that is its own.

    Rows that repeat an id count as one vector's and get the same answer; a null
    id has no links and no component, and is kept.
    """
    path = fresh_location(vectors.sparkSession, "vector-links")
    vector_links(vectors, least, id_column=id_column, vector_column=vector_column).write.parquet(path)
    links = vectors.sparkSession.read.parquet(path)
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    counts = both.groupBy("a").agg(F.count(F.lit(1)).alias("n_links"))
    component = F.coalesce("component", "id")
    return (
        vectors.select(F.col(id_column).cast("long").alias("id"))
        .join(counts.withColumnRenamed("a", "id"), "id", "left")
        .join(connected_components(links), "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
