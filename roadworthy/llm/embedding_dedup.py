"""Near-duplicate embedding detection using product quantisation and exact cosine verification.

Each distinct vector is a member of one inverted list and a query in the few lists that it
probes. Table-lookup distances to the members' codes select candidate pairs, which are verified
by exact cosine similarity. Probing and candidate selection use the triangle inequality, so they
introduce no false negatives.

The members nearest to a list's centroid, its *core*, are guaranteed to link with each other and
are counted without comparison, so a dense cluster of near-duplicates has linear cost. The rest
of a large list is split into tiles of bounded size. Instead of pairs, a tile emits a link count
and a hub (the local component's representative) for each of its vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadworthy.llm.arrays import iter_blocks, sizes_to_offsets
from roadworthy.llm.groups import (
    to_star_edges,
    with_component_id,
    with_connected_components,
)
from roadworthy.llm.product_quantizer import (
    DISTANCE_TOLERANCE,
    SUBSPACE_WIDTH,
    ProductQuantizer,
    normalize_and_resize,
)
from roadworthy.llm.training import sample_by_hash
from roadworthy.toolkit.frames import union_by_name
from roadworthy.toolkit.joins import lookup_join
from roadworthy.toolkit.scratch import ScratchDir, checkpoint, scratch_space

MIN_TILE_ROWS = 128

_LIST_KEYS = ["label", "width", "list"]
_TILE_KEYS = [*_LIST_KEYS, "member_block", "query_block"]
_LINKS_SCHEMA = "node long, hub long, n_links long"


@dataclass(frozen=True)
class IndexSettings:
    """Performance settings for the search. They do not affect the result.

    The quantiser is fitted on a sample of at most ``sample_components`` vector components. It has
    ``lists`` inverted lists, by default the square root of the largest label's size. A tile holds
    up to about ``tile_rows`` members and as many queries, or fewer if the average task is smaller.
    """

    sample_components: int = 1_000_000
    lists: int | None = None
    tile_rows: int = 1024


def find_near_duplicate_vectors(
    rows: DataFrame,
    min_cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label: str = "label",
    index: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Group near-duplicates and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if their labels are equal and their double-precision cosine similarity is at
    least ``min_cosine``. Each connected component is identified by its minimum id, and that id is
    kept. Other columns are ignored.

    A row has no links if its label is null, or its vector is null, empty, zero, or contains a null
    or non-finite value. Vectors of different lengths are never linked. Duplicate rows each produce
    an output row and link with each other. A row with a null id can be linked but is never kept.
    Empty input returns no rows.
    """
    input_df = rows.select(id_col, label, vector_col).toDF("id", "label", "vector")
    is_valid = F.col("label").isNotNull() & _is_finite_nonzero("vector")
    with scratch_space(rows.sparkSession) as scratch:
        distinct_df = (
            input_df.where(is_valid)
            .groupBy("label", "vector")
            .agg(F.count("*").alias("copies"))
        )
        node_columns = {
            "node": F.monotonically_increasing_id(),
            "width": F.size("vector"),
        }
        nodes_df = scratch.stage(distinct_df.withColumns(node_columns))
        links_df = scratch.stage(_find_links(nodes_df, min_cosine, index, scratch))

        link_counts_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        nodes_df = with_connected_components(nodes_df, links_df.select("node", "hub"))
        nodes_df = lookup_join(
            nodes_df, scratch.stage(link_counts_df), ["node"], "left", measure=True
        )
        n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
        members_df = lookup_join(
            input_df.where(is_valid), nodes_df, ["label", "vector"]
        )
        members_df = members_df.select("id", "group", n_links.alias("n_links"))
        components_df = with_component_id(members_df, scratch).select(
            "id", "n_links", "component_id"
        )
        result_df = checkpoint(components_df).union(
            input_df.where(~is_valid).select("id", F.lit(0), "id")
        )
    is_kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(False))
    return result_df.withColumn("kept", is_kept).withColumnRenamed("id", id_col)


def _is_finite_nonzero(vector_col: str) -> Column:
    is_finite = F.forall(vector_col, lambda x: F.abs(x) < math.inf)
    return F.coalesce(is_finite & F.exists(vector_col, lambda x: x != 0), F.lit(False))


def _find_links(
    nodes_df: DataFrame, min_cosine: float, index: IndexSettings, scratch: ScratchDir
) -> DataFrame:
    """Return each linked node with its hub and linked row count, per tile and per core."""
    largest_group = (
        nodes_df.groupBy("label", "width")
        .count()
        .orderBy(F.desc("count"), "width")
        .first()
    )
    if largest_group is None:
        return nodes_df.sparkSession.createDataFrame([], _LINKS_SCHEMA)
    quantizer = _fit_quantizer(
        nodes_df,
        largest_group["width"],
        index.lists or math.isqrt(largest_group["count"]),
        index,
    )
    radius = math.sqrt(max(2 - 2 * min_cosine, 0))
    indexed_df = scratch.stage(_encode_nodes(nodes_df, quantizer, radius))

    def find_tile_links(tile: pa.Table) -> pa.Table:
        is_member = tile["code"].is_valid()
        sides = tile.filter(is_member), tile.filter(pc.invert(is_member))
        return _link_tile(*sides, quantizer, radius, min_cosine)

    tiles = _partition_into_tiles(indexed_df, index.tile_rows, scratch).groupBy(
        *_TILE_KEYS
    )
    return tiles.applyInArrow(find_tile_links, _LINKS_SCHEMA).union(
        _link_cores(indexed_df, scratch)
    )


def _link_cores(indexed_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    members_df = indexed_df.where("central").withColumnRenamed("home", "list")
    aggregations = F.min("node").alias("hub"), F.sum("copies").alias("rows")
    cores_df = scratch.stage(members_df.groupBy(*_LIST_KEYS).agg(*aggregations))
    n_links = F.col("rows") - F.col("copies")
    return lookup_join(members_df, cores_df, _LIST_KEYS, measure=True).select(
        "node", "hub", n_links
    )


def _partition_into_tiles(
    indexed_df: DataFrame, tile_rows: int, scratch: ScratchDir
) -> DataFrame:
    """Pair every member block with every query block of the same inverted list.

    Core blocks are numbered last on both sides and are never paired with each other.
    """
    members_df = indexed_df.withColumn("list", F.col("home"))
    queries_df = indexed_df.withColumn("list", F.explode("probes")).drop(
        "probes", "code", "error"
    )
    num_partitions = int(
        indexed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tile_rows = min(tile_rows, max(queries_df.count() // num_partitions, MIN_TILE_ROWS))

    in_assigned_list = F.col("home") == F.col("list")
    in_core = in_assigned_list & F.col("central")
    conditions = {
        "member": in_assigned_list & ~in_core,
        "query": ~in_core,
        "core": in_core,
    }
    block_counts_df = scratch.stage(
        queries_df.groupBy(*_LIST_KEYS)
        .agg(
            *(
                F.ceil(F.count_if(condition) / tile_rows).alias(name)
                for name, condition in conditions.items()
            )
        )
        .where((F.col("query") > 1) | (F.col("core") > 0))
    )

    def assign_blocks(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        num_blocks, num_other_blocks = (
            F.greatest(name, F.lit(1)) for name in (side, other_side)
        )
        salt = F.xxhash64("node")
        num_core_blocks = F.zeroifnull("core")
        block = F.when(in_core, num_blocks + F.pmod(salt, num_core_blocks)).otherwise(
            F.pmod(salt, num_blocks)
        )
        num_replicas = F.when(in_core, num_other_blocks).otherwise(
            num_other_blocks + num_core_blocks
        )
        return (
            lookup_join(rows, block_counts_df, _LIST_KEYS, "left", measure=True)
            .withColumn(f"{side}_block", block)
            .withColumn(
                f"{other_side}_block", F.explode(F.sequence(F.lit(0), num_replicas - 1))
            )
            .drop(*conditions, "central")
        )

    return union_by_name(
        [
            assign_blocks(members_df, "member", "query"),
            assign_blocks(queries_df, "query", "member"),
        ]
    )


def _fit_quantizer(
    nodes_df: DataFrame, width: int, lists: int, index: IndexSettings
) -> ProductQuantizer:
    vectors_df = nodes_df.where(F.col("width") == width).select("node", "vector")
    sample_df = sample_by_hash(
        vectors_df, index.sample_components // width or 1, vectors_df.count(), "node"
    )
    points = normalize_and_resize(
        _to_matrix(sample_df.toArrow()["vector"]), width + -width % SUBSPACE_WIDTH
    )
    return ProductQuantizer.fit(points, min(lists, len(points)))


def _encode_nodes(
    nodes_df: DataFrame, quantizer: ProductQuantizer, radius: float
) -> DataFrame:
    """Add ``home`` (assigned list), ``central`` (core flag), ``probes``, ``code`` and ``error``."""

    def encode_block(rows: pa.RecordBatch) -> pa.RecordBatch:
        vectors = _to_matrix(rows["vector"])
        points = normalize_and_resize(vectors, quantizer.centroids.shape[1])
        list_ids, probe_mask = quantizer.assign(points, radius)
        codes, errors = quantizer.encode(points, list_ids)
        is_untruncated = vectors.shape[1] <= points.shape[1]
        index_columns = {
            "home": list_ids,
            "central": quantizer.is_central(points, list_ids, radius) & is_untruncated,
            "probes": _to_list_array(probe_mask.sum(axis=1), probe_mask.nonzero()[1]),
            "code": _to_list_array([codes.shape[1]] * len(codes), codes.ravel()),
            "error": errors,
        }
        return pa.record_batch(
            dict(zip(rows.column_names, rows.columns)) | index_columns
        )

    def encode_by_width(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["width"].to_numpy()
            for width in np.unique(widths):
                yield from map(
                    encode_block, iter_blocks(batch.filter(widths == width), 1024)
                )

    input_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in nodes_df.dtypes
    )
    index_schema = (
        "home long, central boolean, probes array<long>, code array<byte>, error double"
    )
    return nodes_df.mapInArrow(encode_by_width, f"{input_schema}, {index_schema}")


def _link_tile(
    members: pa.Table,
    queries: pa.Table,
    quantizer: ProductQuantizer,
    radius: float,
    min_cosine: float,
) -> pa.Table:
    if not len(members) or not len(queries):
        return pa.table(
            dict.fromkeys(["node", "hub", "n_links"], np.zeros(0, np.int64))
        )
    points = normalize_and_resize(
        _to_matrix(queries["vector"]), quantizer.centroids.shape[1]
    )
    codes = _to_matrix(members["code"], np.intp)
    approx_distances = quantizer.distances(points, members["list"][0].as_py(), codes)
    is_candidate = (
        approx_distances
        <= radius + members["error"].to_numpy()[:, None] + DISTANCE_TOLERANCE
    )
    is_candidate &= _is_canonical_pair(members, queries)

    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    cosines = _cosines(
        _to_matrix(members["vector"])[rows], _to_matrix(queries["vector"])[columns]
    )
    left, right = np.nonzero(
        is_candidate[np.ix_(rows, columns)] & (cosines >= min_cosine)
    )
    left, right = (
        table.select(["node", "copies"]).take(indices)
        for table, indices in ((members, rows[left]), (queries, columns[right]))
    )

    nodes, hubs = to_star_edges(left["node"].to_numpy(), right["node"].to_numpy())
    n_links = np.zeros(len(nodes), np.int64)
    for src, dst in ((left, right), (right, left)):
        indices = np.searchsorted(nodes, src["node"].to_numpy())
        np.add.at(n_links, indices, dst["copies"].to_numpy())
    return pa.table({"node": nodes, "hub": hubs, "n_links": n_links})


def _is_canonical_pair(members: pa.Table, queries: pa.Table) -> np.ndarray:
    """Return a mask that deduplicates member-query pairs.

    Nodes that probe each other's lists are paired twice. Keep the pair with the smaller query id.
    """
    probes = members["probes"].combine_chunks()
    probed_list_ids = probes.flatten().to_numpy()
    query_list_ids = queries["home"].to_numpy()
    probe_mask = np.zeros(
        (len(members), max(probed_list_ids.max(), query_list_ids.max()) + 1), bool
    )
    probe_mask[probes.value_parent_indices().to_numpy(), probed_list_ids] = True
    return ~probe_mask[:, query_list_ids] | (
        queries["node"].to_numpy() < members["node"].to_numpy()[:, None]
    )


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # Scale by a power of two to prevent overflow without losing precision.
    left, right = (
        np.ldexp(x, -np.frexp(np.abs(x).max(axis=1))[1][:, None]) for x in (left, right)
    )
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
    )


def _to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(column).to_numpy().astype(dtype).reshape(len(column), -1)


def _to_list_array(sizes: np.ndarray | list[int], values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)
