"""Uniform random shards of exact size through a communication matrix.

Rows lie in blocks.  How many rows each block sends to each shard is drawn
first, from the distribution that a uniform shuffle of all rows would give: a
multivariate hypergeometric draw per block out of the places still free.  Each
block then permutes its rows and deals them out by these counts, and each shard
permutes what it gets.  Shards are filled exactly, and no step sorts all rows.

Everything is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.spread import total_before
from tillsight.session import settled

# One hypergeometric draw by inversion.  n: rows to place, good: free places in this shard, rest: free places in the later
# ones, u: uniform in (0, 1).  Only counts within ten deviations (and ten) of the mode can carry any weight in a double.
# The first pass sums the relative weights, the second finds where u falls.
_DRAW = """
element_at(transform(array(named_struct(
    'low', greatest(0L, {n} - {rest}), 'high', least({n}, {good}),
    'mode', cast(floor(({n} + 1D) * ({good} + 1D) / ({good} + {rest} + 2D)) as bigint),
    'wide', cast(10 + 10 * sqrt({n} * ({good} / greatest(1D, {good} + {rest})) * ({rest} / greatest(1D, {good} + {rest}))) as bigint))),
  r -> element_at(transform(array(sequence(greatest(r.low, least(r.high, r.mode - r.wide)), least(r.high, greatest(r.low, r.mode + r.wide)))),
    ks -> element_at(transform(array({u} * aggregate(ks, named_struct('w', 1e-200D, 's', 0D),
        (a, k) -> named_struct('w', a.w * {ratio}, 's', a.s + a.w), a -> a.s)),
      goal -> element_at(ks, 1) + aggregate(ks, named_struct('w', 1e-200D, 's', 0D, 'i', 0L),
        (a, k) -> named_struct('w', a.w * {ratio}, 's', a.s + a.w, 'i', a.i + if(a.s + a.w < goal and k < element_at(ks, -1), 1L, 0L)),
        a -> a.i)), 1)), 1)), 1)
"""
_RATIO = "(({good} - k) * ({n} - k) / ((k + 1D) * greatest(1D, {rest} - {n} + k + 1D)))"


def _draw(n: str, good: str, rest: str, u: str) -> str:
    return _DRAW.format(n=n, good=good, rest=rest, u=u, ratio=_RATIO.format(n=n, good=good, rest=rest))


def communication_matrix(counts: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """From ``counts`` (block, n) to one row (block, bounds) per block: the
    block's rows at positions below bounds[s] and not below bounds[s - 1] go to
    shard s.  Shard sizes differ by one at most.  The matrix has as many cells
    as blocks times shards, whatever the number of rows."""
    draw = _draw("s.n", "free", "(s.rest - free)", f"((shiftrightunsigned(xxhash64({seed}L, b.block, size(s.row)), 11) + 0.5D) * {2.0**-53!r}D)")
    one_block = f"""
      aggregate(m.free, named_struct('n', b.n, 'rest', aggregate(m.free, 0L, (x, y) -> x + y), 'row', cast(array() as array<bigint>)),
        (s, free) -> element_at(transform(array({draw}),
          k -> named_struct('n', s.n - k, 'rest', s.rest - free, 'row', concat(s.row, array(k)))), 1), s -> s.row)"""
    blocks = counts.agg(F.sort_array(F.collect_list(F.struct("block", F.col("n").cast("long").alias("n")))).alias("blocks"))
    sized = blocks.selectExpr(
        "blocks",
        f"transform(sequence(0, {shards - 1}), s -> aggregate(blocks, 0L, (t, b) -> t + b.n) div {shards}"
        f" + if(s < aggregate(blocks, 0L, (t, b) -> t + b.n) % {shards}, 1L, 0L)) as free",
    )
    filled = sized.selectExpr(
        f"""aggregate(blocks, named_struct('free', free, 'rows', cast(array() as array<struct<block:int,sent:array<bigint>>>)),
          (m, b) -> element_at(transform(array({one_block}), sent -> named_struct(
              'free', zip_with(m.free, sent, (x, y) -> x - y),
              'rows', concat(m.rows, array(named_struct('block', b.block, 'sent', sent))))), 1), m -> m.rows) as rows"""
    )
    running = "transform(sent, (x, i) -> aggregate(slice(sent, 1, i + 1), 0L, (t, y) -> t + y)) as bounds"
    return filled.selectExpr("inline(rows)").selectExpr("block", running)


def shard_rows(rows: DataFrame, shards: int, key: Column, ties: list[str], blocks: int = 256, seed: int = 0) -> DataFrame:
    """Append shard (0 to shards - 1) and slot (gapless from 0 in each shard):
    a uniform random deal, the same for the same keys and seed.  ``key``
    identifies a row; rows with equal keys share a block and are told apart by
    ``ties``.  ``rows`` is read several times, so hand in a stored table."""
    keyed = rows.withColumn("_block", F.pmod(F.xxhash64(F.lit(seed), key), F.lit(blocks)).cast("int"))
    keyed = keyed.withColumn("_first", F.xxhash64(F.lit(seed + 1), key)).withColumn("_second", F.xxhash64(F.lit(seed + 2), key))
    matrix = settled(communication_matrix(keyed.groupBy(F.col("_block").alias("block")).agg(F.count(F.lit(1)).alias("n")), shards, seed))
    permuted = total_before(keyed, "_block", "_first", F.lit(1), "_place", ties)
    dealt = permuted.join(matrix, F.col("_block") == F.col("block")).withColumn(
        "shard", F.size(F.filter("bounds", lambda b: b <= F.col("_place"))).cast("int")
    )
    dealt = settled(dealt.drop("_block", "_first", "_place", "block", "bounds"))
    return total_before(dealt, "shard", "_second", F.lit(1), "slot", ties).drop("_second")
