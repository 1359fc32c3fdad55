"""Running sums, minima and maxima that avoid sorting all rows of a key in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_first

from tillwatch.functions.arithmetic import floor_div
from tillwatch.functions.columns import Aggregate


def running(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    block_size: int,
    *,
    inclusive: bool = True,
    keep_place: bool = False,
    **aggregates: tuple[Aggregate, Column],
) -> DataFrame:
    """Add running aggregates per key, ordered by ``position``.

    ``position`` is a non-null bigint; negate it to look ahead instead. Each aggregate is
    ``name=(aggregate, value)`` with ``F.sum``, ``F.min`` or ``F.max``. Rows at the same position
    are included if ``inclusive``. A running maximum over a union of two tables is an as-of join.

    Each key is partitioned into blocks of ``block_size`` positions, sorted independently. Each block
    gets a carry-over row aggregating the preceding blocks, so the per-key window processes only one
    row per block. ``rows`` is scanned twice. ``keep_place`` retains the ``_block`` and
    ``_position`` columns; a window over the keys and these needs no further shuffle or sort.
    """
    values = {name: value for name, (_, value) in aggregates.items()}
    agg_exprs = {name: aggregate(name) for name, (aggregate, _) in aggregates.items()}
    with_blocks = rows.withColumns(
        {"_position": position, "_block": floor_div(position, block_size), **values}
    )

    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        with_blocks.groupBy(*keys, "_block")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(preceding_blocks) for name, expr in agg_exprs.items()}
        )
    )

    # The carry-over row has a null position, so it sorts first in its block.
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(asc_nulls_first("_position"))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    result = (
        with_blocks.unionByName(carry_over, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .where("_position IS NOT NULL")
    )
    return result if keep_place else result.drop("_position", "_block")
