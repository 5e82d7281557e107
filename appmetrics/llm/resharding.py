"""Resharding of a stored corpus that moves as few bytes as possible.

Documents lie in old shards and go to shards 0 to n-1 of nearly equal size. Each
old shard is cut into blocks by a hash of its documents; blocks are what moves. Only the
blocks' sizes reach the driver, at most ``MAX_BLOCKS`` rows whatever the corpus
holds. There the transfers are solved as a minimum-cost flow and the blocks are
given to the shards, and the documents follow their blocks in one join with that small table.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appmetrics.llm.storage import new_folder

#: Blocks of all old shards together; bounds what the driver holds and what is broadcast.
MAX_BLOCKS = 1 << 16


def cheapest_transfers(sizes: dict, homes: dict, capacities: list[float]) -> dict:
    """The flow {(old shard, new shard): bytes} that moves the fewest bytes.

    ``homes`` names the new shard that takes an old one's place. A byte costs nothing on the arc
    to its home and 1 on every other arc. As all moves cost the same, an optimal flow fills the
    free arcs first and then joins what is left over to what is still free, in any pairing. So one
    pass over the shards solves it, however many there are.
    """
    room = list(capacities)
    flow, surplus = defaultdict(float), []
    for old, size in sizes.items():
        home = homes.get(old)
        stays = min(size, room[home]) if home is not None else 0
        if stays:
            flow[old, home] += stays
            room[home] -= stays
        if size > stays:
            surplus.append((old, size - stays))
    free = [(k, r) for k, r in enumerate(room) if r > 0]
    for old, size in surplus:
        while size > 1e-6 and free:
            new, r = free.pop()
            sent = min(size, r)
            flow[old, new] += sent
            size -= sent
            if r - sent > 1e-6:
                free.append((new, r - sent))
    return dict(flow)


def place_blocks(blocks: list[tuple], shards: int) -> list[tuple]:
    """(old shard, block, new shard, rows before it there) for (old shard, block, rows, bytes).

    The flow says how many bytes of an old shard go where. Its blocks, large ones first, go to
    the shard with the most of that share open. Then the smallest blocks fill the shards that
    rounding left short: a shard over the mean gives a block to one below it as long as this brings both closer.
    """
    sizes = defaultdict(int)
    for old, _, _, size in blocks:
        sizes[old] += size
    largest = sorted(sizes, key=lambda old: (-sizes[old], str(old)))
    homes = {old: k for k, old in enumerate(largest[:shards])}
    mean = sum(sizes.values()) / shards
    share = defaultdict(list)
    for (old, new), size in cheapest_transfers(sizes, homes, [mean] * shards).items():
        heapq.heappush(share[old], (-size, new))
    held, filled = [[] for _ in range(shards)], [0] * shards
    for old, block, rows, size in sorted(blocks, key=lambda b: (-b[3], str(b[0]), b[1])):
        open_, new = share[old][0] if share[old] else (0, min(range(shards), key=filled.__getitem__))
        if share[old]:
            heapq.heapreplace(share[old], (open_ + size, new))
        held[new].append((size, str(old), block, rows, old))
        filled[new] += size
    for h in held:
        h.sort(key=lambda b: b[:3], reverse=True)
    for _ in range(len(blocks)):
        high, low = max(range(shards), key=filled.__getitem__), min(range(shards), key=filled.__getitem__)
        gap = filled[high] - filled[low]
        fits = [b for b in held[high] if 0 < b[0] < gap]
        if not fits:
            break
        moved = min(fits, key=lambda b: (abs(gap / 2 - b[0]), b[:3]))
        held[high].remove(moved)
        held[low].append(moved)
        filled[high] -= moved[0]
        filled[low] += moved[0]
    out = []
    for new, mine in enumerate(held):
        before = 0
        for _, _, block, rows, old in sorted(mine, key=lambda b: b[1:3]):
            out.append((old, block, new, before))
            before += rows
    return out


def reshard(documents: DataFrame, old_shard: str, shards: int, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """``documents`` with ``size``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length of ``text`` (null: 0) plus 8 bytes of framing. The shards' sizes are as equal
    as whole blocks allow. ``slot`` counts the rows of a shard from 0 without gaps. Rows with a
    null ``old_shard`` are an old shard of their own. Equal rows are kept and get a slot each. An empty
    table gives an empty result. Columns named like a new one are replaced.
    """
    spark = documents.sparkSession
    documents = documents.withColumn("_old", F.col(old_shard).cast("string")).drop("size", "shard", "slot")
    olds = documents.select("_old").distinct().count()
    per_shard = max(1, max_blocks // max(1, olds))
    ids = [c for c in ("doc_id", "text") if c in documents.columns]
    sized = documents.withColumns({
        "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8,
        "_block": F.pmod(F.xxhash64(*ids), F.lit(per_shard)).cast("int")})
    blocks = sized.groupBy("_old", "_block").agg(F.count(F.lit(1)), F.sum("size")).collect()
    placed = spark.createDataFrame(place_blocks([tuple(b) for b in blocks], shards),
                                   "_to string, _part int, shard int, _before long")
    within = Window.partitionBy("_old", "_block").orderBy(*ids)
    return (sized.withColumn("_row", F.row_number().over(within))
            .join(F.broadcast(placed), F.col("_old").eqNullSafe(F.col("_to")) & (F.col("_block") == F.col("_part")))
            .withColumn("slot", F.col("_before") + F.col("_row") - 1)
            .drop("_old", "_block", "_to", "_part", "_before", "_row"))


def rewrite(resharded: DataFrame) -> DataFrame:
    """Write the shards as folders ``shard=0``, ``shard=1``, ... below a new shared folder, and read them back."""
    spark = resharded.sparkSession
    folder = new_folder(spark, "shards")
    resharded.write.partitionBy("shard").parquet(folder)
    return spark.read.schema(resharded.schema).parquet(folder)


def shard_digests(documents: DataFrame, old_shard: str = "source", shards: int = 24) -> DataFrame:
    """Where each document lies after ``reshard``, with its size and checksum, as read from the new files."""
    plain = documents.select("doc_id", "text", F.col(old_shard).alias("_from"))
    stored = rewrite(reshard(plain, "_from", shards).drop("_from"))
    return stored.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
