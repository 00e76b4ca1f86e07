"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

The ring has ``2**16`` cells.  Every shard owns many small arcs of it
(virtual nodes).  A document's cell follows from its text, so equal texts
meet in one shard.  No shard may grow beyond its share of all bytes plus a
small headroom: a cell that does not fit into the shard that owns it
continues clockwise to the next shard with room.  Balance is guaranteed, and
a changed corpus or shard count moves only what owners and limits require.

A text with very many copies would overfill its cell.  Such a group is cut
into pieces by document id, which lie in consecutive cells; only the groups
in overfull cells are counted for it.  The tables that describe the ring
have at most one row per cell, whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinstar.sources.scratch import stored

CELLS = 1 << 16
POINTS_PER_SHARD = 128
HEADROOM = 0.0005
_PIECES_PER_SHARD = 16


def ring_points(shards: int, points: int = POINTS_PER_SHARD) -> list[tuple[int, int]]:
    """(cell, shard) of all virtual nodes, clockwise."""
    found = []
    for shard in range(shards):
        for point in range(points):
            digest = hashlib.sha256(f"{shard}:{point}".encode()).digest()
            found.append((int.from_bytes(digest[:4], "big") % CELLS, shard))
    return sorted(found)


def place_cells(sizes: dict[int, int], shards: int, headroom: float = HEADROOM) -> dict[int, int]:
    """Shard of every cell in ``sizes`` so that no shard exceeds its bound if that is possible.

    Heavier cells choose first.  A cell that fits nowhere, because it is
    heavier than what any shard has left, goes to the emptiest shard.
    """
    points = ring_points(shards)
    cells = [cell for cell, _ in points]
    clockwise: dict[int, list[int]] = {}
    bound = sum(sizes.values()) / shards * (1 + headroom)
    loads = [0] * shards
    placed = {}
    for cell, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        start = bisect_left(cells, cell) % len(points)
        if start not in clockwise:
            clockwise[start] = list(dict.fromkeys(s for _, s in points[start:] + points[:start]))
        shard = next((s for s in clockwise[start] if loads[s] + size <= bound), None)
        if shard is None:
            shard = min(range(shards), key=lambda s: (loads[s], s))
        loads[shard] += size
        placed[cell] = shard
    return placed


def _pieces(keyed: DataFrame, shards: int) -> DataFrame:
    """(text_hash, pieces) of the texts whose copies are too many for one cell.

    A piece holds at most a small part of one shard's rows and bytes, so
    there are at most ``2 * shards * _PIECES_PER_SHARD`` such texts.
    """
    rows, size = keyed.agg(F.count(F.lit(1)), F.sum("size")).first()
    most_rows = max(1.0, rows / (shards * _PIECES_PER_SHARD))
    most_bytes = max(1.0, (size or 0) / (shards * _PIECES_PER_SHARD))
    heavy = (F.col("rows") > most_rows) | (F.col("bytes") > most_bytes)
    totals = (F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"))
    full = keyed.groupBy("cell").agg(*totals).where(heavy).select("cell")
    return (keyed.join(F.broadcast(full), "cell").groupBy("text_hash").agg(*totals)
            .where(heavy & (F.col("rows") > 1))
            .select("text_hash",
                    F.greatest(F.ceil(F.col("rows") / most_rows),
                               F.ceil(F.col("bytes") / most_bytes)).alias("pieces")))


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id",
                  text_column: str = "text", overhead: int = 16,
                  headroom: float = HEADROOM) -> DataFrame:
    """Per row of ``docs`` its ``shard`` and its ``slot`` there, without gaps from 0.

    Also returns ``id_column``, ``size`` (bytes of the text in UTF-8 plus
    ``overhead``) and ``text_crc32``.  A null text counts as empty.  Sizes
    per shard are equal up to the headroom and the largest document.  Rows
    that repeat an id are rows of their own with slots of their own.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    keyed = stored(
        docs.select(F.col(id_column).alias("id"), text.alias("text"))
        .select("id", (F.length("text") + overhead).cast("long").alias("size"),
                F.crc32("text").alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
        .withColumn("cell", F.pmod("text_hash", F.lit(CELLS)).cast("int")), "sized-texts")
    # Bounded by the number of shards, see _pieces.
    pieces = F.broadcast(stored(_pieces(keyed, shards), "pieces"))
    piece = F.coalesce(F.pmod(F.xxhash64("id", "text_hash"), F.col("pieces")), F.lit(0))
    keyed = stored(keyed.join(pieces, "text_hash", "left")
                   .withColumn("cell", F.pmod(F.col("cell") + piece, F.lit(CELLS)).cast("int"))
                   .select("id", "size", "text_crc32", "cell"), "ring-cells")
    # One row per cell of the ring.
    loads = keyed.groupBy("cell").agg(F.sum("size"), F.count(F.lit(1))).collect()
    placed = place_cells({cell: size for cell, size, _ in loads}, shards, headroom)
    next_slot, ring = [0] * shards, []
    for cell, _, rows in sorted(loads):
        ring.append((cell, placed[cell], next_slot[placed[cell]]))
        next_slot[placed[cell]] += rows
    table = docs.sparkSession.createDataFrame(ring, "cell int, shard int, first_slot long")
    in_cell = Window.partitionBy("cell").orderBy("id", "text_crc32")
    return (keyed.withColumn("place", F.row_number().over(in_cell) - 1)
            .join(F.broadcast(table), "cell")
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard",
                    (F.col("first_slot") + F.col("place")).alias("slot")))
