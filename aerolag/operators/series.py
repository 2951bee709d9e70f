"""Forward fill and lags over time series of any length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aerolag.functions.times import DAY, period_start
from aerolag.operators.running import join_summaries, with_blocks


def lag_column_name(column: str, offset: int) -> str:
    """Return the name that ``fill_forward`` uses for ``column`` lagged by ``offset`` rows."""
    return f"{column}_lag{offset}"


def fill_forward(
    df: DataFrame,
    key: str,
    time: str,
    lag_cols: Sequence[str] = (),
    depth: int = 1,
    block: int = 7 * DAY,
) -> DataFrame:
    """Forward-fill nulls with the last non-null value in the same series, with no lookback limit.

    Also adds lags 1 to ``depth`` of the filled ``lag_cols``. The (``key``, ``time``) pair must be unique
    and contain no nulls. Each series is filled in time blocks; only the last ``depth`` rows of each
    block enter the series-wide window that computes the values carried into the next block.
    """
    value_cols = [name for name in df.columns if name not in (key, time)]
    offsets = range(1, depth + 1)
    lags = {
        lag_column_name(name, offset): (name, offset)
        for name in lag_cols
        for offset in offsets
    }
    block_window = f"PARTITION BY {key}, _block ORDER BY {time}"
    series_window = f"PARTITION BY {key} ORDER BY {time}"

    def fill_nulls(source_df: DataFrame, window: str, *extra_exprs: str) -> DataFrame:
        fill_exprs = [
            f"last({name}, true) OVER ({window} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name in value_cols
        ]
        return source_df.selectExpr(key, time, "_block", *fill_exprs, *extra_exprs)

    blocks = with_blocks(df, {"_block": period_start(time, block)})
    block_tails = fill_nulls(
        blocks, block_window, f"lead({time}, {depth}) OVER ({block_window}) AS _later"
    ).filter("_later IS NULL")
    lag_structs = ", ".join(
        f"lag(struct({', '.join(value_cols)}), {offset}) OVER ({series_window})"
        for offset in offsets
    )
    carryover = (
        fill_nulls(block_tails, series_window)
        .selectExpr(
            key,
            "_block",
            f"array({lag_structs}) AS _earlier",
            f"lag(_block) OVER ({series_window}) AS _previous",
        )
        .filter("_previous IS DISTINCT FROM _block")
    )
    filled_blocks = fill_nulls(
        blocks, block_window, f"row_number() OVER ({block_window}) AS _row"
    ).selectExpr(
        "*",
        *[
            f"lag({name}, {offset}) OVER ({block_window}) AS {target}"
            for target, (name, offset) in lags.items()
        ],
    )
    # Remaining nulls refer to rows before the block's first non-null value or in an earlier block.
    output_exprs = [
        f"coalesce({target}, _earlier[greatest({offset} - _row, 0)].{name}) AS {target}"
        for target, (name, offset) in (
            {name: (name, 0) for name in value_cols} | lags
        ).items()
    ]
    return join_summaries(filled_blocks, carryover, [key, "_block"]).selectExpr(
        key, time, *output_exprs
    )
