"""Read large CSV files with multiline values in parallel, block by block.

Spark's CSV reader must read such a file in a single task, because a task that starts mid-file cannot know whether it
is inside a quoted field. This module tracks the quote state of every block for both possible start states, then uses
each block's end state to resolve the start state of the next.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmill.operators.joins import lookup_join
from starmill.sources import csv_format
from starmill.storage.scratch import materialize

POSITION_COLUMNS = ("file", "block", "place")


def scan_position() -> list[Column]:
    """Return the ``POSITION_COLUMNS`` of a file scan, which restore row order however blocks are assigned to tasks.

    Files are identified by path hash. Only the low bits of the row ID, its row number within the task, are used.
    """
    exprs = (
        "xxhash64(_metadata.file_path)",
        "_metadata.file_block_start",
        f"monotonically_increasing_id() % {2**33}",
    )
    return [
        F.expr(expr).alias(name)
        for expr, name in zip(exprs, POSITION_COLUMNS, strict=True)
    ]


def to_records(lines: DataFrame) -> DataFrame:
    """Convert LF-delimited lines to records with ``POSITION_COLUMNS``, ``in_line`` and ``text``.

    ``in_line`` indexes the CR-delimited records within a line. A file that ends inside a quoted field yields a single
    row with null ``text``, and its lines are never merged.
    """
    text = F.col("text")
    records = F.when(text.contains("\r"), csv_format.split_records(text)).otherwise(
        F.array(text)
    )
    exploded_df = _merge_multiline_records(lines).select(
        *POSITION_COLUMNS, F.posexplode(records).alias("in_line", "text")
    )
    return exploded_df.filter("text IS DISTINCT FROM ''")


def _ends_inside_quotes(text: Column) -> Column:
    return text.contains('"') & ~csv_format.is_complete(text)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into one row, keeping the position of the first line."""
    line_states = materialize(_with_quote_state(lines), "lines")
    blocks = materialize(_block_start_states(line_states), "blocks")
    start_state = F.col("starts_inside")
    open_before = F.get("open_before", start_state)
    open_after = F.get("open_after", start_state)
    record_id = (
        F.col("records_before")
        + F.get("records_ended", start_state)
        + open_after.cast("int")
    )
    valid_lines = lookup_join(
        line_states, blocks.filter("NOT file_stays_open"), ["file", "block"], "inner"
    )
    fragments = F.sort_array(F.collect_list(F.struct("block", "place", "text"))).alias(
        "pieces"
    )
    multiline_df = (
        valid_lines.filter(open_before | open_after)
        .groupBy("file", record_id)
        .agg(fragments)
    )
    return (
        valid_lines.filter(~open_before & ~open_after)
        .select(*POSITION_COLUMNS, "text")
        .union(
            multiline_df.selectExpr(
                "file",
                "pieces[0].block",
                "pieces[0].place",
                "array_join(pieces.text, '\\n')",
            )
        )
        .union(
            blocks.filter("file_stays_open AND block = 0").selectExpr(
                "file", "block", "0", "NULL"
            )
        )
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add each line's quote state (``open_before``, ``open_after``) and a per-block running count, ``records_ended``.

    Each column holds two values: one assuming the block starts outside quotes, and one assuming it starts inside.
    """
    text = F.col("text")
    block_window = Window.partitionBy("file", "block").orderBy("place")
    opens_quote = _ends_inside_quotes(text)
    keeps_quote_open = ~text.contains('"') | _ends_inside_quotes(
        F.concat(F.lit('"'), text)
    )
    open_after = F.array(
        *(_is_quote_open(block_window, state) for state in (False, True))
    )
    records_ended = F.array(
        *(
            F.count_if(~F.get("open_after", state)).over(block_window)
            for state in (0, 1)
        )
    )
    open_before = F.coalesce(
        F.lag("open_after").over(block_window), F.lit([False, True])
    )
    return (
        lines.withColumns({"opens": opens_quote, "stays": keeps_quote_open})
        .withColumn("flipped", _is_quote_state_flipped(block_window))
        .withColumn("open_after", open_after)
        .select(
            *lines.columns,
            "open_after",
            open_before.alias("open_before"),
            records_ended.alias("records_ended"),
        )
    )


def _block_start_states(line_states: DataFrame) -> DataFrame:
    """Compute each block's initial quote state, its preceding record count and whether its file ends inside quotes.

    A whole block follows the same state transition rules as a single line.
    """
    file_window = Window.partitionBy("file").orderBy("block")
    end_states = line_states.groupBy("file", "block").agg(
        *(
            F.max_by(F.get("open_after", state), "place").alias(name)
            for state, name in enumerate(("opens", "stays"))
        ),
        F.array(*(F.max(F.get("records_ended", state)) for state in (0, 1))).alias(
            "ended"
        ),
    )
    records_ended = F.get("ended", "starts_inside")
    return (
        end_states.withColumn("flipped", _is_quote_state_flipped(file_window))
        .withColumn("is_open", _is_quote_open(file_window, False))
        .withColumn(
            "starts_inside",
            F.lag("is_open", default=False).over(file_window).cast("int"),
        )
        .withColumn(
            "records_before", F.sum(records_ended).over(file_window) - records_ended
        )
        .withColumn(
            "file_stays_open",
            F.max_by("is_open", "block").over(Window.partitionBy("file")),
        )
        .select("file", "block", "starts_inside", "records_before", "file_stays_open")
    )


def _is_quote_state_flipped(window: WindowSpec) -> Column:
    return F.count_if(F.expr("opens AND NOT stays")).over(window) % 2 == 1


def _is_quote_open(window: WindowSpec, initially_open: bool) -> Column:
    """Derive the quote state from the last reset and the flips since. Each row preserves, flips or resets the state."""
    last_reset = F.last(
        F.expr("if(opens = stays, opens != flipped, NULL)"), ignorenulls=True
    ).over(window)
    return F.coalesce(last_reset, F.lit(initially_open)) != F.col("flipped")
