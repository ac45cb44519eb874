"""Near-duplicate embeddings through a neighbour graph refined by NN-descent."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.llm.graphs import connected_components, paired_blocks
from playpulse.llm.ngram_join import count_links
from playpulse.llm.storage import stored

#: Rows of a block in a large group of linked vectors.
BLOCK = 1024

#: By how much the rounded components of ``small`` vectors may lower a similarity near 1.
ROUNDING = 0.003

#: Vectors that the audit compares with a batch of rows at a time.
SAMPLE = 256


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Distinct vectors of each label: ``head`` (smallest id), ``copies``, ``label``, ``embedding``, and

    - ``kind``: a hash of the label and the vector's length; only vectors of one kind are compared
    - ``unit``: the vector at length 1, filled up with zeros to the longest one of the table
    - ``small``: the same in steps of 1/127 of its largest component, an eighth of the size
    """
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    rows = embeddings.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    heads = rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("head"), F.count("*").alias("copies"))
    heads = heads.withColumn("norm", F.expr("sqrt(aggregate(embedding, 0D, (s, x) -> s + double(x) * double(x)))"))
    unit = F.expr(f"concat(transform(embedding, x -> double(x) / norm), array_repeat(0D, {longest} - size(embedding)))")
    heads = heads.withColumn("unit", unit).withColumn("top", F.expr("array_max(transform(unit, x -> abs(x)))"))
    small = F.expr("transform(unit, x -> cast(round(127 * x / top) as tinyint))")
    return heads.select("head", "copies", "label", "embedding", F.xxhash64("label", F.size("embedding")).alias("kind"), "unit", small.alias("small"))


def matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def with_groups(vectors: DataFrame, links: DataFrame | None) -> DataFrame:
    """``vectors`` with ``component``, the linked group found so far; a vector without links is its own."""
    if links is None:
        return vectors.withColumn("component", F.col("head"))
    joined = vectors.join(links.withColumnRenamed("node", "head"), "head", "left")
    return joined.withColumn("component", F.coalesce("component", "head"))


def first_neighbours(vectors: DataFrame, tables: range, near: int, cell: int = 64) -> DataFrame:
    """Pairs ``a``, ``b`` of vectors of different groups that lie close together in some random ordering.

    Each ordering, numbered by ``tables``, splits a label by the signs of random
    projections into cells of about ``cell`` vectors and sorts every cell by one
    more projection; each vector is paired with the ``near`` next ones.  The
    number of signs follows from the label's own size, so other labels don't
    change its pairs.  In every other ordering a cell holds one vector of each
    group (``component``), drawn anew each time: members of a large group lie
    next to one another and would hide the groups beside it.
    """
    signs = F.greatest(F.lit(0), F.ceil(F.log2(F.count("*") / cell))).cast("int")
    sizes = vectors.groupBy("kind").agg(signs.alias("signs"))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, signs = matrix(batch.column("unit"), batch.num_rows), batch.column("signs").to_numpy()
            bits = np.arange(signs.max(), dtype=np.int64)
            for table in tables:
                planes = np.random.default_rng(table).standard_normal((len(bits) + 1, unit.shape[1]))
                side = unit @ planes.T
                code = ((side[:, 1:] > 0) & (bits < signs[:, None])) @ (1 << bits)
                columns = [pa.array(np.full(len(unit), table, np.int32)), batch.column("kind"), pa.array(code.astype(np.int64)), pa.array(side[:, 0])]
                columns += [batch.column("head"), batch.column("component")]
                yield pa.RecordBatch.from_arrays(columns, ["table", "kind", "code", "side", "a", "component"])

    rows = vectors.join(sizes, "kind").select("kind", "signs", "head", "component", "unit")
    rows = rows.mapInArrow(project, "table int, kind long, code long, side double, a long, component long")
    drawn = F.struct(F.xxhash64("a", "table"), "side", "a", "component")
    one_each = rows.where("table % 2 = 1").groupBy("table", "kind", "code", "component").agg(F.min(drawn).alias("drawn"))
    rows = rows.where("table % 2 = 0").unionByName(one_each.select("table", "kind", "code", "drawn.side", "drawn.a", "component"))
    order = Window.partitionBy("table", "kind", "code").orderBy("side", "a")
    next_ones = F.array(*(F.lead(F.struct(F.col("a").alias("b"), F.col("component").alias("of_b")), i + 1).over(order) for i in range(near)))
    pairs = rows.select("a", "component", next_ones.alias("next")).select("a", "component", F.inline("next"))
    return pairs.where("component <> of_b").select("a", "b").distinct()


def nearest(candidates: DataFrame, size: int) -> DataFrame:
    """For every ``a`` its ``size`` most similar ``b`` of its own group (``inside``) and as many of others, as the array ``near``."""

    def best(among: Column) -> Column:
        return F.slice(F.sort_array(F.collect_set(F.when(among, F.struct("similarity", "b"))), asc=False), 1, size)

    return candidates.groupBy("a").agg(F.concat(best(F.col("inside")), best(~F.col("inside"))).alias("near"))


def with_inside(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``pairs`` with ``inside``, whether both vectors are of one group by now."""
    of_a = vectors.select(F.col("head").alias("a"), F.col("component").alias("of_a"))
    of_b = vectors.select(F.col("head").alias("b"), F.col("component").alias("of_b"))
    return pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "similarity", F.expr("of_a = of_b").alias("inside"))


def join_neighbours(vectors: DataFrame, lists: DataFrame, partners: int) -> DataFrame:
    """Candidate pairs among each vector and its neighbours: the neighbours of neighbours.

    ``lists`` has ``a`` and the array ``near`` of ids.  Of all pairs in a list
    each member passes on its ``partners`` most similar ones of other groups, in
    both directions; members of one group (``component``) are linked already.
    Similarities are those of the ``small`` vectors, so that lists stay short.
    """
    members = lists.select("a", F.explode(F.array_append("near", F.col("a"))).alias("head"))
    members = members.join(vectors.select("head", "component", "small"), "head")
    gathered = members.groupBy("a").agg(F.collect_list(F.struct("head", "component", "small")).alias("list"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0)
            sizes, flat = np.diff(rows.offsets.to_numpy()), rows.flatten()
            ids, group, small = flat.field(0).to_numpy(), flat.field(1).to_numpy(), matrix(flat.field(2), len(flat)).astype(np.float32)
            norm = np.linalg.norm(small, axis=1)
            starts, found = np.cumsum(sizes) - sizes, []
            for size in np.unique(sizes[sizes > 1]):
                at = starts[sizes == size][:, None] + np.arange(size)
                similarity = small[at] @ small[at].transpose(0, 2, 1) / (norm[at][:, :, None] * norm[at][:, None])
                similarity[group[at][:, :, None] == group[at][:, None]] = -2
                take = min(partners, size - 1)
                best = np.argpartition(-similarity, take - 1, axis=2)[:, :, :take]
                score = np.take_along_axis(similarity, best, 2).ravel()
                one = np.repeat(ids[at].ravel(), take)
                other = np.take_along_axis(np.broadcast_to(ids[at][:, None], similarity.shape), best, 2).ravel()
                one, other, score = (x[score > -2] for x in (one, other, score))
                found.append((np.r_[one, other], np.r_[other, one], np.r_[score, score]))
            if found:
                a, b, score = (np.concatenate(x) for x in zip(*found))
                keep = np.unique(np.stack([a, b]), axis=1, return_index=True)[1]
                yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (a, b, score)], ["a", "b", "similarity"])

    return gathered.select("list").mapInArrow(compare, "a long, b long, similarity float")


def links_of(vectors: DataFrame, asked: pa.Table, similarity: float) -> pa.Table:
    """One true link ``a``, ``b``, drawn at random, of each vector ``a`` in ``asked`` that has any."""
    ids, kind, unit = asked["head"].to_numpy(), asked["kind"].to_numpy(), matrix(asked["unit"], len(asked))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            other, of, rows = batch.column("head").to_numpy(), batch.column("kind").to_numpy(), matrix(batch.column("unit"), batch.num_rows)
            for at in range(0, len(ids), SAMPLE):
                part = slice(at, at + SAMPLE)
                row, column = np.nonzero(rows @ unit[part].T >= similarity)
                one, two = ids[part][column], other[row]
                true = (kind[part][column] == of[row]) & (one != two)
                one, two = one[true], two[true]
                draw = ((one * 0x9E3779B1) ^ two) * 0x5851F42D4C957F2D
                draw ^= draw >> 29
                order = np.lexsort((draw, one))
                first = order[np.unique(one[order], return_index=True)[1]]
                yield pa.RecordBatch.from_arrays([pa.array(x[first]) for x in (one, two, draw)], ["a", "b", "draw"])

    found = vectors.select("head", "kind", "unit").mapInArrow(scan, "a long, b long, draw long")
    return found.groupBy("a").agg(F.min_by("b", "draw").alias("b")).toArrow()


def sampled_links(vectors: DataFrame, similarity: float, wanted: int = 500, most: int = 64) -> DataFrame:
    """True links ``a``, ``b`` of sampled vectors, found by comparing them with all rows.

    The sample grows until ``wanted`` of its vectors have links, the table ends
    or it holds ``most`` times ``SAMPLE`` vectors.
    """
    parts = max(1, -(-vectors.count() // SAMPLE))
    part, done, found = F.pmod(F.xxhash64("head"), F.lit(parts)), 0, []
    while done < min(parts, most) and sum(map(len, found)) < wanted:
        until = min(max(1, 4 * done), most)
        asked = vectors.where((part >= done) & (part < until)).select("head", "kind", "unit").toArrow()
        found += [links_of(vectors, asked, similarity)] if len(asked) else []
        done = until
    rows = [(a, b) for table in found for a, b in zip(*(table[x].to_pylist() for x in "ab"))]
    return vectors.sparkSession.createDataFrame(rows, "a long, b long")


def joined_share(true: DataFrame, links: DataFrame) -> float:
    """Share of the ``true`` links whose ends are in one component of ``links``; 1 when there are none."""
    one = links.select(F.col("node").alias("a"), F.col("component").alias("of_a"))
    other = links.select(F.col("node").alias("b"), F.col("component").alias("of_b"))
    joined = true.join(one, "a", "left").join(other, "b", "left")
    return joined.agg(F.coalesce(F.avg(F.coalesce(F.expr("of_a = of_b"), F.lit(False)).cast("double")), F.lit(1.0))).first()[0]


def similar_embeddings(
    embeddings: DataFrame, similarity: float = 0.98, neighbours: int = 10, tables: int = 8, recall: float = 0.99, rounds: int = 20
) -> DataFrame:
    """Vectors of the same label whose cosine is ``similarity`` or more.

    A neighbour graph starts from random orderings and is refined by joining
    each vector's neighbours with one another (NN-descent).  After each round
    the links found are audited against true links of sampled vectors, which are
    compared with all rows.  The audit only measures: rounds go on until no
    sampled link is missing and a round joins nothing more.  When ``rounds`` of
    them leave the share of links found below ``recall``, an error is raised.  A
    neighbour list that holds nothing but links is saturated and may miss some.
    So lists are enlarged by ``neighbours`` places for vectors outside the linked
    group found so far, and each round takes new orderings.  In the end the
    members of each group are compared block by block in double precision, and
    only links of ``similarity`` or more stay.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable by links) and ``kept`` for
    every row.  Vectors that are null, zero or hold null or non-finite
    components, and rows with a null label or id, link with nothing.  Vectors of
    different lengths are never linked.  Other columns are ignored.
    """
    rows = embeddings.select("vec_id", "label", "embedding")
    vectors = stored(usable_vectors(rows), "vectors")
    true = sampled_links(vectors, similarity)
    known, links, before = None, None, 0
    for turn in range(rounds):
        grouped = with_groups(vectors, links)
        pairs = first_neighbours(grouped, range(turn * tables, (turn + 1) * tables), near=4)
        pairs = pairs if known is None else pairs.unionByName(known.select("a", "b"))
        found = join_neighbours(grouped, pairs.groupBy("a").agg(F.collect_set("b").alias("near")), partners=4)
        found = found.withColumn("inside", F.lit(False))
        found = found if known is None else found.unionByName(with_inside(known, grouped))
        known = stored(nearest(found, neighbours).select("a", F.inline("near")).select("a", "b", "similarity"), "neighbours")
        close = known.where(F.col("similarity") >= similarity - ROUNDING).select("a", "b")
        links = connected_components(close if links is None else close.unionByName(links.toDF("a", "b")))
        share, joins = joined_share(true, links), links.where("node <> component").count()
        if share == 1 and joins == before:
            break
        before = joins
    if share < recall:
        raise RuntimeError(f"{rounds} rounds found {share:.1%} of the sampled links, fewer than {recall:.1%}")

    members = vectors.select("head", "copies", "unit").join(links.withColumnRenamed("node", "head"), "head")

    def compare(table: pa.Table) -> pa.Table:
        unit = matrix(table["unit"], len(table))
        return count_links(unit @ unit.T >= similarity, table, "head", "copies")

    dealt = paired_blocks(members, ["component"], "head", BLOCK).groupBy("component", "left", "right")
    found = stored(dealt.applyInArrow(compare, "node long, links long, reaches long"), "compared")
    joined = connected_components(found.select(F.col("node").alias("a"), F.col("reaches").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    heads = vectors.select("head", "copies", "label", "embedding").join(counts, F.col("head") == counts.node, "left").drop("node")
    heads = heads.join(joined, F.col("head") == joined.node, "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "head").alias("group")
    )
    component = F.coalesce("group", "vec_id")
    return rows.join(heads, ["label", "embedding"], "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
