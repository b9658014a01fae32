"""DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillflow.llm import arrays
from tillflow.llm.cluster import Materializer

GroupKernel = Callable[[pa.Table, Sequence[slice]], Iterable[pa.RecordBatch]]

TILE_KEY_COLUMNS = ("pool", "block", "other_block")


def text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Build a document join key that tolerates null or duplicate ids."""
    return struct(doc_id(), xxhash64("text").alias("version"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column."""
    temp_col = unique_column_name(df, "_record")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_by_row_key(docs: DataFrame, results: DataFrame, output_col: str) -> DataFrame:
    """Left-join the (``row_key``, value) pairs in ``results`` onto ``docs`` as ``output_col``.

    Uses a shuffle hash join to avoid sorting the texts. The results are never broadcast, since
    they grow with the corpus and are far larger in memory than their file sizes suggest.
    """
    join_key = unique_column_name(docs, f"{output_col}_key")
    keyed_docs = docs.withColumn(join_key, row_key())
    return keyed_docs.join(
        results.toDF(join_key, output_col).hint("shuffle_hash"), join_key, "left"
    ).drop(join_key)


def batch_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``kernel`` on each batch with one array per argument."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        result = kernel(*columns)
        # Otherwise Arrow's memory pool retains the kernel's buffers and numpy cannot reuse them.
        pa.default_memory_pool().release_unused()
        return result

    return arrow_udf(process_batch, return_type)


def map_groups(
    df: DataFrame, keys: Sequence[str], kernel: GroupKernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to Arrow tables of complete groups, passing each group's row slice.

    Intended for many small groups, where ``applyInArrow`` would be dominated by one Python round
    trip per group. Keys must be numeric, and the caller must bound the group size. Rows within a
    group are sorted by ``node``, so task retries are deterministic.
    """

    def apply_kernel(table: pa.Table) -> Iterable[pa.RecordBatch]:
        offsets = arrays.run_offsets(*(table[key].to_numpy() for key in keys)).tolist()
        return (
            kernel(table, list(map(slice, offsets, offsets[1:]))) if len(table) else ()
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*pending, batch]).combine_chunks()
            last_group_start = arrays.run_offsets(
                *(table[key].to_numpy() for key in keys)
            )[-2]
            yield from apply_kernel(table.slice(0, last_group_start))
            pending = table.slice(last_group_start).to_batches()
        if pending:
            yield from apply_kernel(pa.Table.from_batches(pending))

    partitioned = df.repartition(*keys).sortWithinPartitions(
        *dict.fromkeys([*keys, "node"])
    )
    return partitioned.mapInArrow(process_partition, schema)


def bounded_sample(df: DataFrame, sample_hash: Column, max_rows: int) -> DataFrame:
    """Sample approximately ``max_rows`` rows by ``sample_hash``, never exceeding that limit."""
    row_count = df.count()
    if row_count <= max_rows:
        return df
    return (
        df.filter(pmod(sample_hash, lit(row_count)) < max_rows)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def with_group_aggregates(
    df: DataFrame, key: str, materialize: Materializer, **agg_exprs: Column
) -> DataFrame:
    """Add per-``key`` aggregates to every row of ``df``, supporting groups of any size.

    A window would process a hot key in a single task, as would a direct join to the aggregation.
    Materializing the aggregates first lets Spark split skewed partitions in the join.
    """
    aggregates = (expr.alias(name) for name, expr in agg_exprs.items())
    return df.join(materialize(df.groupBy(key).agg(*aggregates)), key)


def tile_outlier_pairs(
    members: DataFrame,
    is_outlier: Column,
    count_blocks: Callable[[Column], Column],
    materialize: Materializer,
) -> DataFrame:
    """Replicate each ``node`` into tiles that pair a ``pool``'s outliers with all of its members.

    Outliers and other members are hashed into separate blocks; ``count_blocks`` returns an
    aggregate for the number of blocks needed by members matching a condition. A tile, keyed by
    ``TILE_KEY_COLUMNS``, is either two blocks, at least one containing outliers, or a single
    outlier block. ``own_block`` identifies the block a member belongs to.
    """
    members = with_group_aggregates(
        members,
        "pool",
        materialize,
        strays=count_blocks(is_outlier),
        others=count_blocks(~is_outlier),
    )
    outlier_blocks = col("strays")
    inlier_blocks = col("others")
    node_hash = xxhash64("node")
    own_block = when(is_outlier, pmod(node_hash, outlier_blocks)).otherwise(
        outlier_blocks + pmod(node_hash, inlier_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(is_outlier, outlier_blocks + inlier_blocks).otherwise(outlier_blocks) - 1,
    )
    replicated = members.filter(outlier_blocks > 0).withColumn(
        "met", explode(paired_blocks)
    )
    return replicated.withColumns(
        {
            "own_block": own_block,
            "block": least(own_block, "met"),
            "other_block": greatest(own_block, "met"),
        }
    )


def tile_cross_pairs(
    members: DataFrame,
    is_left: Column,
    count_blocks: Callable[[Column], Column],
    materialize: Materializer,
) -> DataFrame:
    """Tile the cross join of each ``pool``'s left and right sides. See ``tile_outlier_pairs``."""
    members = with_group_aggregates(
        members,
        "pool",
        materialize,
        lefts=count_blocks(is_left),
        rights=count_blocks(~is_left),
    )
    left_blocks = col("lefts")
    right_blocks = col("rights")
    node_hash = xxhash64("node")
    own_block = when(is_left, pmod(node_hash, left_blocks)).otherwise(
        left_blocks + pmod(node_hash, right_blocks)
    )
    start_block = when(is_left, left_blocks).otherwise(0)
    paired_blocks = sequence(
        start_block,
        start_block + when(is_left, right_blocks).otherwise(left_blocks) - 1,
    )
    replicated = members.filter((left_blocks > 0) & (right_blocks > 0)).withColumn(
        "met", explode(paired_blocks)
    )
    return replicated.withColumns(
        {
            "own_block": own_block,
            "block": least(own_block, "met"),
            "other_block": greatest(own_block, "met"),
        }
    )
