"""Text log folders: reading raw log files and writing canonical ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_text(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    r"""``file_name, value``: one row per line of the text files under ``path``.

    Files are split across tasks like any text input, so large files read in
    parallel but line numbers are not known; :func:`read_log_files` numbers
    the lines by reading each file whole. Lines end at ``\n`` only, so a
    carriage return stays part of its line.
    """
    reader = spark.readStream if streaming else spark.read
    lines = reader.text(path, lineSep="\n")
    return lines.select(F.col("_metadata.file_path").alias("file_name"), "value")


def read_log_files(spark: SparkSession, path: str, streaming: bool = False,
                   glob: str | None = None) -> DataFrame:
    """``file_name, line_no, value``: every line of the text log files under
    ``path``, numbered from 1 within its file, as the file-line table holds them.

    Each file is read whole by one task and split at ``\n`` only, so a
    carriage return stays part of its line; a final newline does not start an
    extra line, and an empty file has no lines. This suits rotated log files,
    whose size the rotation bounds; a single file must stay under 2 GB. With
    ``streaming=True`` each new file is taken once, when it appears.
    """
    reader = spark.readStream if streaming else spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), "value"
    )
    body = F.col("value")
    without_last_newline = F.when(
        body.endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")
    ).otherwise(body)
    lines = F.when(F.length(body) == 0, F.array().cast("array<string>")).otherwise(
        F.split(without_last_newline, "\n", -1)
    )
    return files.select("file_name", F.posexplode(lines).alias("pos", "value")).select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "value"
    )


def write_log_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Replace the folder ``path`` with UTF-8 text files, one newline-ended
    line per row of ``column``. Each task writes its own file."""
    lines.select(F.col(column).alias("value")).write.mode("overwrite").text(path)
