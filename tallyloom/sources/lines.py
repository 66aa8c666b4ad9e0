"""Text files held as one row per line.

Loaders receive files as rows of (file, line number, line).  The helpers here
restore file semantics on that shape without moving whole files through one
task: redelivered files collapse by (file, line number), headers are the first
line of each file, and records that span lines are stitched by
following open quotes through chunks of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyloom.functions.csv import ends_inside_quotes


def one_delivery(lines: DataFrame, file_col: str, line_no_col: str) -> DataFrame:
    """Keep one copy of each (file, line number): a file delivered twice is one file.

    Only files with a repeated line number are shuffled.  They are found from
    one row for every 60 lines, which holds a bit for each line number seen.
    Missing file names or line numbers count as equal.
    """
    seen = F.expr(f"shiftleft(1L, int(pmod(`{line_no_col}`, 60)))")
    repeated = (lines.groupBy(F.col(file_col).alias("_file"), F.floor(F.col(line_no_col) / 60))
                .agg(F.bit_count(F.bit_or(seen)).alias("_distinct"), F.count(F.lit(1)).alias("_all"))
                .where(F.coalesce("_distinct", F.lit(0)) < F.col("_all")).select("_file").distinct())
    same_file = F.col(file_col).eqNullSafe(F.col("_file"))
    again = lines.join(repeated, same_file, "left_semi").dropDuplicates([file_col, line_no_col])
    return lines.join(repeated, same_file, "left_anti").unionAll(again)


def is_blank(line: Column) -> Column:
    return F.trim(line) == F.lit("")


def folder_date(path: Column) -> Column:
    """The ``yyyy-MM-dd`` folder that holds a file, as a date (NULL when absent)."""
    return F.regexp_extract(path, r"(?:^|/)(\d{4}-\d{2}-\d{2})/[^/]*$", 1).try_cast("date")


def parent_folder(path: Column, levels_up: int) -> Column:
    """Name of the folder ``levels_up`` above the file (1 is the file's own folder)."""
    parts = F.split(path, "/")
    return F.get(parts, F.size(parts) - 1 - levels_up)


def _with_quote_states(df: DataFrame, order: WindowSpec) -> DataFrame:
    """Add ``_in0`` and ``_in1``: whether a row is entered inside quotes (1) or not (0).

    ``_in0`` holds if the first row of ``order`` is entered outside quotes,
    ``_in1`` if inside.  ``_out0`` and ``_out1`` say likewise how each row is
    left.  A row that is left the same way in both cases fixes the state after
    it; all others keep or swap it, so counting swaps gives every state.
    """
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    swaps = F.when(F.col("_out0") > F.col("_out1"), 1).otherwise(0)
    df = df.withColumn("_swaps", F.coalesce(F.sum(swaps).over(before), F.lit(0)))
    fixed = F.when(F.col("_out0") == F.col("_out1"), (F.col("_out0") + F.col("_swaps")) % 2)
    df = df.withColumn("_fixed", F.last(fixed, ignorenulls=True).over(before))
    return df.withColumns({f"_in{entry}": (F.coalesce("_fixed", F.lit(entry)) + F.col("_swaps")) % 2
                           for entry in (0, 1)}).drop("_swaps", "_fixed")


def _by_state(state: Column, outside: str, inside: str) -> Column:
    return F.when(state == 0, F.col(outside)).otherwise(F.col(inside))


def stitch_records(lines: DataFrame, file_col: str, line_no_col: str, line_col: str,
                   chunk: int = 4096, delimiter: str = ",") -> DataFrame:
    """Group lines into CSV records whose quoted fields may span line breaks.

    A line starts a record unless a quoted field is open before it; a quote
    opens a field only at its start.  Lines are cut into chunks of ``chunk``
    line numbers; windows per (file, chunk) follow the quotes for both possible
    states at the chunk's entry.  A small window over the chunks then fixes
    each one's real entry state and the record still open when it begins, so
    these steps never hold more than one chunk of a file.  Returns one row per record
    with columns file, ``record_no`` (line number of its first line),
    ``record`` (its lines joined by ``\\n``) and ``n_lines``.
    """
    left = [F.coalesce(ends_inside_quotes(text, delimiter).cast("int"), F.lit(entry)).alias(f"_out{entry}")
            for entry, text in enumerate([F.col(line_col), F.concat(F.lit('"'), F.col(line_col))])]
    df = lines.select(file_col, line_no_col, line_col, *left, F.floor(F.col(line_no_col) / chunk).alias("_chunk"))
    in_chunk = Window.partitionBy(file_col, "_chunk").orderBy(line_no_col)
    df = _with_quote_states(df, in_chunk)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumns({f"_start{entry}": F.max(F.when(F.col(f"_in{entry}") == 0, F.col(line_no_col))).over(upto)
                         for entry in (0, 1)})
    chunks = df.groupBy(file_col, "_chunk").agg(
        *[F.max_by(_by_state(F.col(f"_in{entry}"), "_out0", "_out1"), line_no_col).alias(f"_out{entry}")
          for entry in (0, 1)], F.max("_start0").alias("_last0"), F.max("_start1").alias("_last1"))
    by_chunk = Window.partitionBy(file_col).orderBy("_chunk")
    chunks = _with_quote_states(chunks, by_chunk)
    last = _by_state(F.col("_in0"), "_last0", "_last1")
    chunks = chunks.withColumn("_last", last).select(
        file_col, "_chunk", F.col("_in0").alias("_entered"),
        F.max("_last").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    record_no = F.coalesce(_by_state(F.col("_entered"), "_start0", "_start1"), F.col("_carry"), F.col(line_no_col))
    grouped = (df.join(chunks, [file_col, "_chunk"]).groupBy(file_col, record_no.alias("record_no"))
               .agg(F.sort_array(F.collect_list(F.struct(F.col(line_no_col), F.col(line_col)))).alias("_parts")))
    return grouped.select(
        file_col, "record_no",
        F.array_join(F.transform("_parts", lambda p: p[line_col]), "\n").alias("record"),
        F.size("_parts").alias("n_lines"))
