"""Reader for a single retail chain's CSV exports, which may be of any size.

`<folder>/orders.csv` is either a single file or a folder of part files, each with its own header, in natural sort
order by name. Parts may be gzip-compressed, in which case each is read by a single task.

Spark's CSV reader supports quoted line breaks only by reading each file in a single task, and it does not preserve
them exactly. Exports are therefore read as plain text, which is splittable. Most lines are complete records. Lines
that can open or close a quoted field identify the multiline records, and only those are shuffled and reassembled.
"""

import logging
import zlib
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions import csv_text
from tillstar.operators.cleanse import parse_csv_records
from tillstar.operators.joins import MAX_BROADCAST_ROWS, size_aware_join
from tillstar.schemas import BRONZE, get_csv_columns, file_name
from tillstar.sources.filesystem import Folder
from tillstar.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from tillstar.tables import LazyTables, Table

log = logging.getLogger(__name__)

_SAMPLE_BYTES = 16 << 10
_LINES_PER_BLOCK = 256
_GZIP_MAGIC = b"\x1f\x8b\x08"


def read_exports(spark: SparkSession, location: str) -> LazyTables:
    """Read the five exports with their declared columns and normalised nulls. `row_id` is a record's starting line."""
    folder = Folder(spark, location)
    folder.require()
    return LazyTables(
        {
            name: partial(_read_export, spark, folder, table)
            for name, table in BRONZE.items()
        }
    )


def _read_export(spark: SparkSession, folder: Folder, table: Table) -> DataFrame:
    path = folder / file_name(table)
    if not folder.exists(file_name(table)):
        log.warning("%s is absent, so %s stays empty.", path, table.name)
        return table.empty(spark).select("row_id", *table.columns)

    line_sep = detect_line_separator(folder.opening(file_name(table), _SAMPLE_BYTES))
    lines = _assign_lines_to_records(
        _lines(spark, folder.pattern(file_name(table)), line_sep)
    )
    needs_reassembly = F.expr("first_line IS NOT NULL OR line_no = header_line")

    positions = csv_text.resolve_header_positions(
        csv_text.cells("record"), F.lit(get_csv_columns(table))
    )
    reassembled, header_counts = materialize_with_metrics(
        _reassemble_records(lines.where(needs_reassembly)).withColumn(
            "positions", F.when(F.col("is_header"), positions)
        ),
        found=F.count_if("is_header"),
        recognised=F.count(F.array_max("positions")),
    )
    if header_counts["recognised"] < header_counts["found"]:
        log.warning(
            "%s has a header with no recognised column; the records under it are left out.",
            path,
        )

    single_line = lines.where(~needs_reassembly & ~F.col("blank")).selectExpr(
        "part", "line_no AS row_id", "line AS record"
    )
    records = single_line.unionByName(
        reassembled.where("NOT is_header").select("part", "row_id", "record")
    )
    header_positions = reassembled.where("array_max(positions) IS NOT NULL").select(
        "part", "positions"
    )
    records_with_positions = size_aware_join(
        records, header_positions, ["part"], header_counts["recognised"]
    )
    return parse_csv_records(records_with_positions, table.columns).select(
        "row_id", *table.columns
    )


def detect_line_separator(sample: bytes) -> str:
    """Detect a file's line separator from its leading bytes.

    CR and LF yield the same records, but a task must buffer everything between two occurrences of the chosen one.
    """
    if sample.startswith(_GZIP_MAGIC):
        sample = zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(
            sample, _SAMPLE_BYTES
        )
    return "\r" if sample.count(b"\r") > 2 * sample.count(b"\n") else "\n"


def _assign_lines_to_records(raw_lines: DataFrame) -> DataFrame:
    """Number an export's lines and tag those in a multiline record with that record's `first_line`.

    The line ranges of multiline records are broadcast. If there are too many to broadcast, the lines are shuffled once.
    """
    # Input splits can differ between scans, so materialise the lines before numbering them.
    materialized, metrics = materialize_with_metrics(
        raw_lines, open_quotes=F.count_if("opens")
    )
    lines = _add_line_numbers(materialized)
    if not metrics["open_quotes"]:
        return lines.withColumn("first_line", F.lit(None).cast("bigint"))

    ranges = F.collect_list(F.struct("first_line", "last_line"))
    ranges_by_block = (
        _find_multiline_records(lines).groupBy("block").agg(ranges.alias("long"))
    )
    blocks, metrics = materialize_with_metrics(
        ranges_by_block, ranges=F.zeroifnull(F.sum(F.size("long")))
    )
    lines_with_block = lines.withColumn("block", _block_index("line_no"))
    lines_with_ranges = size_aware_join(
        lines_with_block, blocks, ["block"], metrics["ranges"], how="left"
    )
    matching_range = F.get(
        F.filter(
            "long",
            lambda span: F.col("line_no").between(span.first_line, span.last_line),
        ),
        0,
    )
    line_columns = ["part", "line_no", "header_line", "line", "line_end", "blank"]
    tagged_lines = lines_with_ranges.select(
        *line_columns, matching_range.first_line.alias("first_line")
    )
    return (
        tagged_lines
        if metrics["ranges"] <= MAX_BROADCAST_ROWS
        else materialize(tagged_lines)
    )


def _lines(spark: SparkSession, path: str, split_at: str) -> DataFrame:
    """Read each `line` with its original `line_end` and a `row` ID that is consecutive per `part` and `split`."""
    primary_sep, other_sep = (
        ("chr(10)", "chr(13)") if split_at == "\n" else ("chr(13)", "chr(10)")
    )
    chunks = spark.read.text(path, lineSep=split_at).selectExpr(
        "_metadata.file_name AS part",
        "_metadata.file_block_start AS split",
        f"split(value, {other_sep}) AS pieces",
    )
    # The other separator also ends a line, unless the primary separator immediately follows it.
    lines = chunks.selectExpr(
        "part",
        "split",
        "size(pieces) - 1 AS last",
        "size(pieces) > 1 AND element_at(pieces, -1) = '' AS paired",
        "posexplode(pieces) AS (piece, line)",
    ).where("piece < last OR NOT paired")
    return lines.select(
        "part",
        "split",
        F.monotonically_increasing_id().alias("row"),
        "line",
        F.expr(
            f"IF(piece < last, {other_sep}, '') || IF(piece = last - int(paired), {primary_sep}, '')"
        ).alias("line_end"),
        csv_text.is_blank("line").alias("blank"),
        csv_text.opens_quote("line").alias("opens"),
        csv_text.closes_quote("line").alias("closes"),
    )


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based `line_no`, the part's `header_line`, and `stretch`, the ID of a segment that starts outside quotes.

    A line that can close a quote but not open one ends outside quotes regardless of earlier lines. The first such
    line in each input split ends a segment, so segments are roughly split-sized and can be parsed independently.
    """
    row = F.col("row")
    split_stats = lines.groupBy("part", "split").agg(
        F.count("*").alias("lines"),
        F.min(row).alias("first_row"),
        F.min(F.when(~F.col("blank"), row)).alias("first_text"),
        F.min(F.when(F.col("closes") & ~F.col("opens"), row)).alias("stretch_end"),
    )
    # These windows process only one small row per input split, i.e. one per scan task.
    preceding = Window.orderBy(_natural_sort_key("part"), "part", "split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = (
        F.coalesce(F.sum("lines").over(preceding), F.lit(0)) + 1 - F.col("first_row")
    )
    split_offsets = split_stats.withColumns(
        {"shift": offset, "stretch": F.count("stretch_end").over(preceding)}
    )
    header_line = F.min(F.col("first_text") + F.col("shift")).over(
        Window.partitionBy("part")
    )
    split_metadata, split_count = materialize_with_count(
        split_offsets.withColumn("header_line", header_line)
    )

    return size_aware_join(
        lines, split_metadata, ["part", "split"], split_count
    ).withColumns(
        {
            "line_no": row + F.col("shift"),
            "stretch": F.expr("stretch + int((row > stretch_end) IS TRUE)"),
        }
    )


def _natural_sort_key(name: str) -> Column:
    """Zero-pad the numbers in column `name` so that `part-99999` sorts before `part-100000`."""
    return F.regexp_replace(
        F.regexp_replace(name, "[0-9]+", "0" * 20 + "$0"), "0*([0-9]{20,})", "$1"
    )


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return the `first_line` and `last_line` of each multiline record, once per `block` of lines that it overlaps."""
    window = Window.partitionBy("part", "stretch").orderBy("line_no")
    opens = F.col("opens")
    closes = F.col("closes")
    toggles = F.col("flips")
    # A line that can only open or only close a quote sets the quote state; one that can do both toggles it.
    quote_lines = lines.where(opens | closes).withColumn(
        "flips", F.count_if(opens & closes).over(window)
    )
    base_state = F.last(
        F.when(opens != closes, opens.cast("int") - toggles), ignorenulls=True
    ).over(window)
    states = quote_lines.withColumn(
        "quoted", F.pmod(F.coalesce(base_state, F.lit(0)) + toggles, F.lit(2)) == 1
    )

    transitions = states.withColumn(
        "was_quoted", F.lag("quoted", 1, False).over(window)
    ).where("quoted != was_quoted")
    spans = transitions.withColumns(
        {"first_line": F.col("line_no"), "last_line": F.lead("line_no").over(window)}
    )
    blocks = F.explode(
        F.sequence(_block_index("first_line"), _block_index("last_line"))
    )
    return spans.where("quoted").select(
        "first_line", "last_line", blocks.alias("block")
    )


def _block_index(line_no: str) -> Column:
    return F.expr(f"{line_no} DIV {_LINES_PER_BLOCK}")


def _reassemble_records(lines: DataFrame) -> DataFrame:
    """Reassemble headers and multiline records. Each aggregation group holds the lines of a single record."""
    fragment = F.struct("line_no", F.concat("line", "line_end").alias("text"))
    records = lines.groupBy(
        "part", "header_line", F.coalesce("first_line", "line_no").alias("row_id")
    ).agg(
        F.array_join(F.sort_array(F.collect_list(fragment))["text"], "").alias("text")
    )
    record = F.rtrim("text", F.lit("\r\n")).alias("record")
    return records.select(
        "part",
        "row_id",
        record,
        (F.col("row_id") == F.col("header_line")).alias("is_header"),
    )
