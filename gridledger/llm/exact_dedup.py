"""Exact duplicates: a Bloom filter finds texts that may be repeated, and only their rows shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.shared import attach_groups

RESULT = ("keep_id", "group_size", "kept", "text_sha256")
FILTER_BLOCKS = 4096
BLOCK_BITS = 32768


def cells_of(value: Column, blocks: int) -> Column:
    """The two filter cells of a value, both within the block that its hash selects."""
    h = F.xxhash64(value)
    first = F.pmod(h, F.lit(blocks)) * BLOCK_BITS
    return F.array(first + F.pmod(F.shiftrightunsigned(h, 13), F.lit(BLOCK_BITS)),
                   first + F.pmod(F.shiftrightunsigned(h, 39), F.lit(BLOCK_BITS)))


def filter_of(cells: DataFrame) -> DataFrame:
    """A Bloom filter with the cells of column ``cell`` set: one row of 32,768 bits for each block in use."""
    return (cells.groupBy(F.floor(F.col("cell") / BLOCK_BITS).alias("__block"))
            .agg(F.bitmap_construct_agg(F.pmod("cell", F.lit(BLOCK_BITS))).alias("__bits")))


def mark_members(rows: DataFrame, value: Column, bloom: DataFrame, name: str, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """Add whether a value may be in the filter (false is certain).

    The broadcast filter has at most ``blocks`` x 4 KB, whatever the input.
    """
    def is_set(cell: Column) -> Column:
        at = F.pmod(cell, F.lit(BLOCK_BITS)).cast("int")
        byte = F.conv(F.hex(F.substring("__bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, at % 8) == 1

    cells = F.col("__cells")
    return (rows.withColumn("__cells", cells_of(value, blocks))
            .join(F.broadcast(bloom), F.floor(cells[0] / BLOCK_BITS) == F.col("__block"), "left")
            .withColumn(name, F.coalesce(is_set(cells[0]) & is_set(cells[1]), F.lit(False)))
            .drop("__cells", "__block", "__bits"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     normalise: Callable[[Column], Column] = lambda text: text,
                     blocks: int = FILTER_BLOCKS) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts that it belongs to.

    Adds ``keep_id`` (the largest id in the group, the document that stays),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text; columns
    of ``docs`` with these names are replaced.

    The first pass counts texts per filter cell, combined within each task, and
    sets the cells that occur more than once in a Bloom filter.  The second pass
    tests every row against it.  A row outside the filter has a text of its own
    and passes straight through; the others are grouped by hash.  A larger
    ``blocks`` lets fewer unrepeated rows shuffle, with the same result.

    A null text counts as empty.  A null id never stays while its group has
    another one.  Rows that repeat both id and text are copies of one document:
    they count in ``group_size`` and share its ``kept``.
    """
    rows = docs.drop(*RESULT).withColumn("__text", F.coalesce(normalise(F.coalesce(F.col(text_col), F.lit(""))), F.lit("")))
    columns = [F.col(f"`{c}`") for c in rows.columns if c != "__text"]
    repeated = (rows.select(F.explode(cells_of(F.col("__text"), blocks)).alias("cell"))
                .groupBy("cell").count().filter("count > 1"))
    marked = mark_members(rows, F.col("__text"), filter_of(repeated), "__maybe", blocks)
    digest = F.sha2("__text", 256).alias("text_sha256")
    alone = marked.filter(~F.col("__maybe")).select(
        *columns, F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), digest)
    again = marked.filter("__maybe").select(*columns, digest)
    groups = again.groupBy("text_sha256").agg(F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    found = attach_groups(again, groups, "text_sha256", "group_size")
    return alone.unionByName(found.withColumn("kept", F.col("keep_id").eqNullSafe(F.col(id_col))))


def drop_listed(docs: DataFrame, listed: DataFrame, id_col: str = "doc_id", blocks: int = FILTER_BLOCKS) -> DataFrame:
    """The rows of ``docs`` whose id is not in ``listed``.

    Rows that a Bloom filter of the listed ids rules out pass straight through,
    so the texts of documents that stay do not shuffle.
    """
    ids = listed.select(F.col(id_col).alias("__listed"))
    bloom = filter_of(ids.select(F.explode(cells_of(F.col("__listed"), blocks)).alias("cell")))
    marked = mark_members(docs, F.col(id_col), bloom, "__maybe", blocks)
    tested = marked.filter("__maybe").join(ids, F.col(id_col) == F.col("__listed"), "left_anti")
    return marked.filter(~F.col("__maybe")).unionByName(tested).drop("__maybe")


def flag_listed(docs: DataFrame, listed: DataFrame, name: str, id_col: str = "doc_id", blocks: int = FILTER_BLOCKS) -> DataFrame:
    """``docs`` with a column ``name`` that tells whether the id is in ``listed``; only texts that may be listed shuffle."""
    ids = listed.select(F.col(id_col).alias("__listed")).distinct()
    bloom = filter_of(ids.select(F.explode(cells_of(F.col("__listed"), blocks)).alias("cell")))
    marked = mark_members(docs, F.col(id_col), bloom, "__maybe", blocks)
    tested = marked.filter("__maybe").join(ids, F.col(id_col) == F.col("__listed"), "left")
    return (marked.filter(~F.col("__maybe")).withColumn(name, F.lit(False))
            .unionByName(tested.withColumn(name, F.col("__listed").isNotNull()).drop("__listed")).drop("__maybe"))
