"""Export reports with fixed file names. Spark sorts and renders the lines, then a single task writes each file."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from daybook.folders import get_task_filesystem
from daybook.formats.xlsx import MAX_ROWS, TEXT_CELL, write_sheet
from daybook.functions import csv_text
from daybook.operators.ordered import assign_chunk_numbers
from daybook.operators.reshape import union_all

FileWriter = Callable[[BinaryIO, Iterable[bytes]], None]
_CONTROL_CHAR_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"


def export_csv(
    df: DataFrame, folder: str, order: Sequence[str], expected: Sequence[str] = ()
) -> None:
    """Write one CSV file with a header per `file_name`, containing the remaining columns.

    A file listed in `expected` that has no rows is written with only its header, as a nil report.
    """
    columns = df.drop("file_name").columns
    line = F.concat_ws(",", *map(csv_text.quote, columns))
    export_lines(df, line, folder, order, expected, header=f"{','.join(columns)}\n")


def export_lines(
    df: DataFrame,
    line: Column,
    folder: str,
    order: Sequence[str],
    expected: Sequence[str] = (),
    header: str = "",
) -> None:
    """Write one text file per `file_name`, with one `line` per row. `expected` files are written even without rows."""

    def write(stream: BinaryIO, lines: Iterable[bytes]) -> None:
        stream.writelines(chain([header.encode()], lines))

    blocks_df = render_line_blocks(df, F.concat(line, F.lit("\n")), order)
    _publish(
        blocks_df,
        F.col("lines"),
        ["part", "place"],
        expected,
        partial(_write_files, folder=folder, write=write),
    )


def render_line_blocks(df: DataFrame, line: Column, order: Sequence[str]) -> DataFrame:
    """Render each file as sorted blocks of lines, returning (file_name, part, place, lines).

    Range partitioning spreads the sorting and rendering of a large file across multiple tasks.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for index, (name, lines) in enumerate(_iter_file_chunks(batches)):
            yield pa.record_batch(
                {
                    "file_name": [name],
                    "part": [partition_id],
                    "place": [index],
                    "lines": [lines],
                }
            )

    sorted_df = df.repartitionByRange("file_name", *order).sortWithinPartitions(
        "file_name", *order
    )
    rendered_df = sorted_df.select("file_name", line.cast("binary").alias("line"))
    return rendered_df.mapInArrow(
        build_blocks, "file_name string, part long, place long, lines binary"
    )


def export_workbooks(
    df: DataFrame,
    folder: str,
    sheet_name: str,
    order: Sequence[str],
    expected: Sequence[str] = (),
    rows_per_sheet: int = MAX_ROWS - 1,
    stem_key: str = "file_stem",
) -> None:
    """Write one single-sheet workbook with a header row per `file_stem`, containing the remaining columns.

    Rows that do not fit in `<stem>.xlsx` overflow to `<stem>_part2.xlsx` and so on, which are written in parallel.
    `order` must be unique within a stem. A stem in `expected` that has no rows gets only the header. `stem_key` may
    name a column with one value per stem that is cheaper to read, such as the date the stem is derived from.
    """
    schema = df.drop("file_stem").schema
    file_name = F.expr("file_stem || IF(_part > 1, '_part' || _part, '') || '.xlsx'")
    write = partial(write_sheet, sheet_name=sheet_name, header=schema.names)
    _publish(
        _assign_part_numbers(df, stem_key, order, rows_per_sheet).withColumn(
            "file_name", file_name
        ),
        F.concat(F.lit("<row>"), *map(_render_cell_xml, schema), F.lit("</row>")),
        order,
        [f"{stem}.xlsx" for stem in expected],
        partial(_write_files, folder=folder, write=write),
    )


def _assign_part_numbers(
    df: DataFrame, stem_key: str, order: Sequence[str], rows_per_part: int
) -> DataFrame:
    """Add a 1-based `_part` number within each stem. Chunk boundaries are only computed if a stem needs splitting."""
    if df.groupBy(stem_key).count().where(F.col("count") > rows_per_part).isEmpty():
        return df.withColumn("_part", F.lit(1))
    return assign_chunk_numbers(df, [stem_key], order, rows_per_part, "_part")


def _render_cell_xml(field: StructField) -> Column:
    open_tags, close_tags = (
        ("<c><v>", "</v></c>") if isinstance(field.dataType, NumericType) else TEXT_CELL
    )
    text = F.col(field.name).cast("string")
    content = _escape_xml(text) if isinstance(field.dataType, StringType) else text
    return F.coalesce(
        F.concat(F.lit(open_tags), content, F.lit(close_tags)), F.lit("<c/>")
    )


def _escape_xml(text: Column) -> Column:
    """Escape cell text for XML. Control characters are not valid in XML, so they are encoded as `_xHHHH_`."""

    def escape_control_char(acc: Column, char: Column) -> Column:
        return F.replace(acc, char, F.format_string("_x%04X_", F.ascii(char)))

    control_chars = F.array_distinct(
        F.regexp_extract_all(text, F.lit(_CONTROL_CHAR_PATTERN), 0)
    )
    underscores_escaped = F.regexp_replace(
        text, f"_(?=x[0-9A-Fa-f]{{4}}(_|{_CONTROL_CHAR_PATTERN}))", "_x005F_"
    )
    escaped = F.aggregate(control_chars, underscores_escaped, escape_control_char)
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#13;")):
        escaped = F.replace(escaped, F.lit(char), F.lit(entity))
    return F.when(text.rlike(r"[\x00-\x1F\uFFFE\uFFFF&<>]|_x"), escaped).otherwise(text)


def _publish(
    df: DataFrame,
    line: Column,
    order: Sequence[str],
    expected: Sequence[str],
    write_fn: Callable,
) -> None:
    file_names = F.lit(list(expected)).cast("array<string>")
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(file_names).alias("file_name")
    )
    lines_df = (
        union_all(df.withColumn("_is_row", F.lit(True)), placeholders_df)
        .repartition("file_name")
        .sortWithinPartitions("file_name", *order)
        .select(
            "file_name",
            F.when(F.col("_is_row"), line).otherwise("").cast("binary").alias("line"),
        )
    )
    lines_df.mapInArrow(write_fn, "file_name string").write.format("noop").mode(
        "overwrite"
    ).save()


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, write: FileWriter
) -> Iterator[pa.RecordBatch]:
    """Write each file to a temporary path and rename it, so a failed or retried task leaves no partial report."""
    fs, root = get_task_filesystem(folder)
    for name, chunks in groupby(_iter_file_chunks(batches), key=itemgetter(0)):
        fs.create_dir(root)
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(temp_path) as stream:
            write(stream, map(itemgetter(1), chunks))
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"file_name": [name]})


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield (file name, concatenated lines) for each file in each batch. Rows must be sorted by file name."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file_name"])
        bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for name, (start, end) in zip(runs.values.to_pylist(), bounds, strict=True):
            yield name, b"".join(batch["line"][start:end].to_pylist())
