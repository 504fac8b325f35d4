"""Ordered running aggregates (prefix scans) without a single-task window.

``Window.orderBy(x)`` with no partition sends every row to one task. Here the
order is cut into blocks: a window runs inside each (group, block), the small
table of per-block totals is scanned on its own, and each block's carry (the
total of all earlier blocks) is joined back. Rows per window partition are
bounded by the block size. The table of block totals is scanned the same
way, one level up, as many times as ``levels`` asks: with fine blocks (one
second of event time, say) the totals table can be long, and each level
divides it by ``fanout`` before the last level orders what is left in one
window. AQE broadcasts a carries table when its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COMBINE = {"sum": lambda a, b: a + b, "max": F.greatest, "min": F.least}
_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def running(df: DataFrame, group_cols: list[str], block: Column, order_cols: list[Column | str],
            specs: dict[str, tuple[str, Column]], inclusive: bool = True,
            range_order: str | None = None, levels: int = 0, fanout: int = 4096) -> DataFrame:
    """Add running aggregates in the order ``group_cols`` + ``order_cols``.

    ``block`` must be non-decreasing in that order within a group (for example
    ``offset div 2^20`` or an event-time bucket). ``specs`` maps an output
    column to ``(kind, value)`` with kind ``sum``, ``max`` or ``min``.
    ``inclusive`` counts the current row; otherwise only rows strictly before
    it. With ``range_order`` naming a single integral order column, the frame
    goes by its value: inclusive takes every row whose value is at most the
    current one (ties included), exclusive every row with a smaller value
    (ties excluded), so tied rows always see the same total.
    ``levels`` > 0 scans the block totals with this same function, grouping
    ``fanout`` consecutive blocks (an integral ``block`` is needed then).
    """
    blk = f"_scan_block{levels}"
    d = df.withColumn(blk, block)
    for name, (_, value) in specs.items():
        d = d.withColumn(f"_v_{name}", value)
    # The in-block window and the block totals both read the input; where it
    # is expensive to compute (parsed JSON), callers pass rows written once
    # (session.materialize). The totals aggregate runs on this partitioning.
    d = d.repartition(*group_cols, blk)

    within = Window.partitionBy(*group_cols, blk)
    if range_order is not None:
        w1 = within.orderBy(range_order).rangeBetween(
            Window.unboundedPreceding, 0 if inclusive else -1)
    else:
        w1 = within.orderBy(*order_cols).rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1)
    for name, (kind, _) in specs.items():
        d = d.withColumn(f"_in_{name}", _AGG[kind](f"_v_{name}").over(w1))

    totals = d.groupBy(*group_cols, blk).agg(
        *[_AGG[kind](f"_v_{name}").alias(f"_t_{name}") for name, (kind, _) in specs.items()])
    if levels > 0:
        # Carry of a block = exclusive running total over earlier blocks,
        # itself a block scan over groups of ``fanout`` consecutive blocks.
        upper = running(totals, group_cols, F.floor(F.col(blk) / fanout), [F.col(blk)],
                        {f"_c_{name}": (kind, F.col(f"_t_{name}")) for name, (kind, _) in specs.items()},
                        inclusive=False, levels=levels - 1, fanout=fanout)
        carries = upper.select(*group_cols, blk, *[f"_c_{name}" for name in specs])
    else:
        w2 = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()).orderBy(blk) \
            .rowsBetween(Window.unboundedPreceding, -1)
        carries = totals.select(*group_cols, blk, *[
            _AGG[kind](f"_t_{name}").over(w2).alias(f"_c_{name}") for name, (kind, _) in specs.items()])

    out = d.join(carries, on=[*group_cols, blk], how="left")
    for name, (kind, _) in specs.items():
        inner, carry = F.col(f"_in_{name}"), F.col(f"_c_{name}")
        if kind == "sum":
            # As SQL's sum: null while every value so far is null.
            val = F.when(carry.isNull() & inner.isNull(), F.lit(None)) \
                .otherwise(F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0)))
        else:
            val = F.coalesce(_COMBINE[kind](carry, inner), carry, inner)
        out = out.withColumn(name, val)
    drop = [blk] + [c for n in specs for c in (f"_v_{n}", f"_in_{n}", f"_c_{n}")]
    return out.drop(*drop)
