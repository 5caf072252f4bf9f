"""Resharding with the fewest moved bytes, as a minimum-cost flow from old to new shards."""

from __future__ import annotations

from heapq import heappop, heappush
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.staging import staged

#: Blocks of an old shard; only their sizes are gathered to place rows within the shard.
BLOCKS = 256


def cheapest_transfers(supply: list[int], capacity: list[int]) -> list[tuple[int, int, int]]:
    """Flows (from, to, bytes) that empty ``supply`` into ``capacity`` and move the fewest bytes.

    Bytes that stay in a shard of the same number cost nothing, others one unit each. Flow is sent
    along the cheapest augmenting path until all is placed; the capacities must suffice.
    """
    n, m = len(supply), len(capacity)
    source, sink = n + m, n + m + 1
    left: dict[int, dict[int, int]] = {node: {} for node in range(n + m + 2)}
    cost: dict[tuple[int, int], int] = {}

    def arc(a: int, b: int, most: int, each: int) -> None:
        left[a][b], left[b][a] = most, 0
        cost[a, b], cost[b, a] = each, -each

    for i in range(n):
        arc(source, i, supply[i], 0)
        for j in range(m):
            arc(i, n + j, supply[i], int(i != j))
    for j in range(m):
        arc(n + j, sink, capacity[j], 0)
    height = dict.fromkeys(left, 0)
    for _ in count():
        best, came, heap = {source: 0}, {}, [(0, source)]
        while heap:
            far, a = heappop(heap)
            if far > best[a]:
                continue
            for b, room in left[a].items():
                step = far + cost[a, b] + height[a] - height[b]
                if room and step < best.get(b, step + 1):
                    best[b], came[b] = step, a
                    heappush(heap, (step, b))
        if sink not in best:
            break
        furthest = max(best.values())
        for a in left:
            height[a] += best.get(a, furthest)
        path, b = [], sink
        while b != source:
            path.append((came[b], b))
            b = came[b]
        sent = min(left[a][b] for a, b in path)
        for a, b in path:
            left[a][b] -= sent
            left[b][a] += sent
    return [(i, j, left[n + j][i]) for i in range(n) for j in range(m) if left[n + j][i]]


def resharded(rows: DataFrame, shards: int) -> DataFrame:
    """Give rows of old shards a place in ``shards`` new ones of nearly equal bytes.

    ``rows`` has ``old_shard`` (from 0, a bounded number of them), ``size`` in bytes and ``order``,
    a long that spreads the rows of a shard. Returns them with ``shard`` and ``slot``, their place in it from 0.
    Bytes are counted through each old shard, first over its blocks, then within them, and the
    flow's transfers are cut out of this count. A row goes where it starts, so a shard misses its
    capacity by less than one row for each transfer.
    """
    rows = rows.withColumn("block", F.pmod(F.xxhash64("order", "size"), F.lit(BLOCKS)).cast("int"))
    blocks = rows.groupBy("old_shard", "block").agg(F.sum("size").alias("bytes"))
    earlier = Window.partitionBy("old_shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = staged(blocks.withColumn("before", F.coalesce(F.sum("bytes").over(earlier), F.lit(0))), "block-sizes")
    sizes = {r.old_shard: r.bytes for r in blocks.groupBy("old_shard").agg(F.sum("bytes").alias("bytes")).collect()}
    supply = [sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)]
    total = sum(supply)
    capacity = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    cuts, used = [], [0] * len(supply)
    for i, j, sent in cheapest_transfers(supply, capacity):
        cuts.append((i, used[i], used[i] + sent, j))
        used[i] += sent
    plan = rows.sparkSession.createDataFrame(cuts, "old_shard int, start long, stop long, shard int")

    running = Window.partitionBy("old_shard", "block").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("within", F.sum("size").over(running) - F.col("size")).join(blocks.drop("bytes"), ["old_shard", "block"])
    placed = placed.withColumn("at", F.col("before") + F.col("within"))
    # The plan has at most one row for each pair of shards.
    placed = placed.join(F.broadcast(plan), "old_shard").filter((F.col("at") >= F.col("start")) & (F.col("at") < F.col("stop")))
    placed = staged(placed.drop("start", "stop", "within", "before"), "placed-rows")
    part = ["shard", "old_shard", "block"]
    counts = placed.groupBy(*part).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("old_shard", "block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("first_slot", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    number = F.row_number().over(Window.partitionBy(*part).orderBy("at")) - 1
    return placed.withColumn("number", number).join(counts, part).withColumn("slot", F.col("first_slot") + F.col("number")).drop("number", "first_slot", "at", "block")


def _row_key() -> Column:
    """A hash of a document's id and text; rows that share it can trade places."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.crc32(_text_bytes()))


def _text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def document_shards(docs: DataFrame, old_shards: int = 12, shards: int = 16) -> DataFrame:
    """Places for a corpus of ``old_shards`` files, dealt by a hash of doc_id, in ``shards`` equal ones.

    A document's size is the UTF-8 length of its text and 1; null texts have none. Returns doc_id,
    size, text_crc32, law, old_shard, shard, slot and grown_shard, which is null under the law
    ``bytes``. Repeated rows have places of their own; rows without doc_id lie in one old shard.
    """
    text = _text_bytes()
    rows = docs.select(F.col("doc_id").cast("long"), (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = rows.withColumn("old_shard", F.pmod(F.xxhash64("doc_id"), F.lit(old_shards)).cast("int"))
    rows = rows.withColumn("order", F.xxhash64("doc_id", "text_crc32"))
    moved = resharded(rows, shards)
    return moved.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "old_shard", "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def write_changed_shards(docs: DataFrame, places: DataFrame, path: str) -> DataFrame:
    """Write those shards anew that gain or lose documents, and return them as written.

    ``places`` is the result of ``document_shards`` for ``docs``. A shard whose rows all stay and that
    sends none away keeps its old file and is not written. The new folder ``path`` gets a folder
    ``shard=N`` for each of the others, whose files hold whole documents with their ``slot``, in its order.
    Every row is written once, whether its id is missing, repeated or neither.
    """
    changed = places.filter("shard != old_shard").select(F.explode(F.array("shard", "old_shard")).alias("shard")).distinct()
    free = places.groupBy(F.xxhash64("doc_id", "text_crc32").alias("_key")).agg(F.collect_list(F.struct("shard", "slot")).alias("_places"))
    copy = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    # Texts are shuffled once: the copies of a row are numbered where the join has brought them.
    placed = docs.withColumn("_key", _row_key()).join(free.hint("merge"), "_key").withColumn("_place", F.element_at("_places", copy))
    placed = placed.select(*docs.columns, "_place.*").join(F.broadcast(changed), "shard", "left_semi")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def reshard_documents(docs: DataFrame, path: str, old_shards: int = 12, shards: int = 16) -> DataFrame:
    """Move a corpus to ``shards`` equal shards: place its documents, then write the changed shards to ``path``."""
    places = staged(document_shards(docs, old_shards, shards), "document-places")
    write_changed_shards(docs, places, path)
    return places
