"""Shards of equal size that keep linked documents together.

Groups of rows that must not part are laid out first. Only the sizes of the groups matter for where they
find room, so the layout is worked out from the number of groups of each size, and every row then finds
its place by its rank in order of group.

Looser links, such as a shared passage, then pull documents to their neighbours' shards by balanced label
propagation. In each pass a link goes by the shard that holds most of its rows, and a group moves to
where most of its links lie, if there is room or if as large a group moves the other way.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.components import materialized

#: Most passes of label propagation. Each one cuts fewer links than the last, and one that moves nothing ends them.
PASSES = 6
#: Moves between two shards that one task admits.
LANE_ROWS = 1 << 20


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rank`` from 0, without gaps, over all rows: sorted ranges, then each range's first rank."""
    at = F.monotonically_increasing_id()
    sorted_rows = materialized(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", at))
    part = F.shiftright("at", 33)
    counts = sorted_rows.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return sorted_rows.withColumn("part", part).join(before, "part").withColumn("rank", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)).drop("at", "part", "before")


def _layout(rows: dict[int, int], size: list[int]) -> list[tuple[int, int, int, int]]:
    """First rank, end, shard and first slot of each stretch of rows that lie together.

    ``rows`` says how many rows are in groups of each size; ranks go by size, then by group. Large
    groups come first, each on the first shard with room for all of it. If there is none, the
    emptiest shard is filled and the rest of the group is placed like a smaller one. That fills a
    shard each time, so there are fewer cuts than shards.
    """
    room, stretches, waiting, first = list(size), [], [], 0
    for copies, n in sorted(rows.items()):
        waiting.append((-copies, first, n // copies))
        first += n

    def put(shard: int, first: int, n: int) -> None:
        stretches.append((first, first + n, shard, size[shard] - room[shard]))
        room[shard] -= n

    heapify(waiting)
    while waiting:
        copies, first, groups = heappop(waiting)
        copies = -copies
        for shard, free in enumerate(room):
            if whole := min(groups, free // copies):
                put(shard, first, whole * copies)
                first, groups = first + whole * copies, groups - whole
        if groups:
            shard = max(range(len(room)), key=room.__getitem__)
            part = room[shard]
            put(shard, first, part)
            heappush(waiting, (part - copies, first + part, 1))
            if groups > 1:
                heappush(waiting, (-copies, first + copies, groups - 1))
    return stretches


def passage_keys(text: Column, words: int = 5) -> Column:
    """The smallest and the largest hash of the text's runs of ``words`` words; none for shorter texts.

    Two texts share one with about the probability that they share a run, so near copies mostly do."""
    split = F.array_remove(F.split(F.lower(text), r"\s+"), "")
    runs = lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - words + 1), lambda k: F.xxhash64(F.slice(w, k, words)))
    # as the item of an array, the split text is worked out once
    hashes = F.transform(F.array(split), lambda w: F.when(F.size(w) >= words, runs(w)))[0]
    ends = F.transform(F.array(hashes), lambda h: F.array(F.array_min(h), F.array_max(h)))[0]
    return F.filter(ends, lambda h: h.isNotNull())


def _placed(ranked: DataFrame, stretches: list[tuple[int, int, int, int]], width: int) -> DataFrame:
    """Add ``shard`` and ``slot`` by rank. A row looks only at the stretches that touch its block of ranks."""
    touched = [(block, *stretch) for stretch in stretches for block in range(stretch[0] // width, (stretch[1] - 1) // width + 1)]
    places = ranked.sparkSession.createDataFrame(touched, "block long, first long, end long, shard int, first_slot long")
    found = ranked.withColumn("block", F.floor(F.col("rank") / width)).join(F.broadcast(places), "block").where("rank >= first and rank < end")
    return found.withColumn("slot", F.col("first_slot") + F.col("rank") - F.col("first")).drop("block", "first", "end", "first_slot")


def _wishes(links: DataFrame) -> DataFrame:
    """Columns ``unit, n, shard, target, gain``: units with more links to another shard than to their own."""
    # ties go by a hash, so that links of few rows don't all ask for the same shard
    held = links.groupBy("key", "shard").agg(F.sum("n").alias("held"))
    home = held.groupBy("key").agg(F.max(F.struct("held", F.xxhash64("key", "shard"), "shard")).alias("top")).select("key", F.col("top.shard").alias("target"))
    pulls = links.join(home, "key").groupBy("unit", "n", "shard", "target").agg(F.count("*").alias("pull"))
    own = F.coalesce(F.max(F.when(F.col("target") == F.col("shard"), F.col("pull"))), F.lit(0))
    best = F.max(F.when(F.col("target") != F.col("shard"), F.struct("pull", F.xxhash64("unit", "target"), "target")))
    wishes = pulls.groupBy("unit", "n", "shard").agg(best.alias("best"), own.alias("own")).where("best.pull > own")
    return wishes.select("unit", "n", "shard", F.col("best.target").alias("target"), (F.col("best.pull") - F.col("own")).alias("gain"))


def _admitted(wishes: DataFrame, room: list[int], lanes: int) -> DataFrame:
    """The moves that leave no shard with more rows than it has room for.

    Two shards exchange as many units of each size as want to go both ways. Further units fill free
    room, the small ones first. Each lane, a share of the units by their hash, has its part of the room.
    """
    wishes = wishes.withColumn("lane", F.pmod(F.xxhash64("unit"), F.lit(lanes)))
    order = [F.desc("gain"), F.col("unit")]
    back = wishes.groupBy(F.col("target").alias("shard"), F.col("shard").alias("target"), "n", "lane").agg(F.count("*").alias("back"))
    turn = F.row_number().over(Window.partitionBy("shard", "target", "n", "lane").orderBy(*order))
    turns = wishes.withColumn("turn", turn).join(back, ["shard", "target", "n", "lane"], "left")
    turns = turns.withColumn("swapped", F.col("turn") <= F.coalesce("back", F.lit(0)))
    filled = F.sum("n").over(Window.partitionBy("target", "lane", "swapped").orderBy("n", *order).rowsBetween(Window.unboundedPreceding, 0))
    free = F.element_at(F.array(*(F.lit(r // lanes) for r in room)), F.col("target") + 1)
    return turns.withColumn("filled", filled).where(F.col("swapped") | (F.col("filled") <= free)).select("unit", "n", "shard", "target")


def _drawn_together(placed: DataFrame, sizes: list[int], order: str, passes: int) -> DataFrame:
    """Move rows towards the shards of those they share a key of ``near`` with; same columns, all shards as full as before."""
    total, shards = sum(sizes), len(sizes)
    # what moves as one: the part of a group that lies on one shard, or a single row
    unit = F.struct("link", F.col("shard").alias("start"), F.when(F.col("link").isNull(), F.col("rank")).alias("row"))
    placed = placed.withColumn("unit", unit)
    size = placed.groupBy("unit").agg(F.count("*").alias("n"))
    keys = placed.select("unit", "shard", F.explode("near").alias("key")).where("key is not null").distinct()
    shared = keys.groupBy("key").agg(F.count("*").alias("units")).where("units > 1").select("key")
    links = materialized(keys.join(shared, "key").join(size, "unit"))

    # rows without any link are not bound to a shard; they fill what room the others leave
    linked = links.select("unit", "n", "shard").distinct()
    alone = placed.where("link is not null").groupBy("unit", "shard").agg(F.count("*").alias("n")).join(linked.select("unit"), "unit", "left_anti")
    load = [0] * shards
    for r in linked.select("shard", "n").unionByName(alone.select("shard", "n")).groupBy("shard").agg(F.sum("n").alias("n")).collect():
        load[r.shard] = r.n
    for _ in range(passes):
        moves = materialized(_admitted(_wishes(links), [s - l for s, l in zip(sizes, load)], total // (shards * LANE_ROWS) + 1))
        moved = moves.groupBy("shard", "target").agg(F.sum("n").alias("n")).collect()
        if not moved:
            break
        for r in moved:
            load[r.shard] -= r.n
            load[r.target] += r.n
        links = materialized(links.join(moves.select("unit", "target"), "unit", "left").withColumn("shard", F.coalesce("target", "shard")).drop("target"))

    now = links.select("unit", F.col("shard").alias("now")).distinct()
    bound = F.coalesce("now", F.when(F.col("link").isNotNull(), F.col("shard")))
    rows = placed.join(now, "unit", "left").withColumn("bound", bound).drop("unit", "now", "shard", "slot", "rank")
    stretches, first, end = [], 0, total - sum(load)
    for shard in range(shards):
        for start, n, slot in ((first, sizes[shard] - load[shard], load[shard]), (end, load[shard], 0)):
            if n:
                stretches.append((start, start + n, shard, slot))
        first, end = first + sizes[shard] - load[shard], end + load[shard]
    # those that are not bound come first
    return _placed(_ranked(rows, "bound", "link", order), stretches, total // shards + 1)


def balanced_shards(docs: DataFrame, link: Column, shards: int, order: str, near: Column | None = None, passes: int = PASSES) -> DataFrame:
    """All rows and columns of ``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place in
    the shard, from 0 without gaps. Shards differ by one row at most. Columns of these names are replaced.

    Rows with equal ``link`` (not null) form a group and lie side by side on one shard. A group is cut
    only if no shard has room for all of it when its turn comes, the largest first. ``near`` is an array
    of keys, and rows that share one are drawn to the same shard as far as the sizes allow. Rows
    without any link fill what room is left. ``order`` is an integer column that settles ties; null comes
    first, and rows that repeat it are told apart arbitrarily but once. An empty table gives an empty table.
    """
    keys = F.array().cast("array<long>") if near is None else near
    rows = materialized(docs.select(F.struct("*").alias("doc"), link.alias("link"), F.col(order).alias("order"), keys.alias("near")))
    groups = rows.where("link is not null").groupBy("link").agg(F.count("*").alias("copies")).where("copies > 1")
    known = rows.join(groups, "link", "left").withColumns({"link": F.when(F.col("copies").isNotNull(), F.col("link")), "copies": F.coalesce("copies", F.lit(1))})
    ranked = _ranked(known, "copies", "link", "order")
    count = {r.copies: r.n for r in ranked.groupBy("copies").agg(F.count("*").alias("n")).collect()}
    total = sum(count.values())
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    placed = _placed(ranked, _layout(count, sizes), total // shards + 1)
    if near is not None and total:
        placed = _drawn_together(placed, sizes, "order", passes)
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*kept, "shard", "slot")
