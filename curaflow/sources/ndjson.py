"""Readers for raw NDJSON files on the cluster's file system.

``read_bronze_json`` is the tolerant table read: the declared nested schema, malformed
lines as all-NULL rows.  ``read_ndjson_lines`` is the exact line read: one row per
physical line with its file and 1-based line number, for plain and gzip files alike, so
that a job can judge each line itself.  ``stream_ndjson_lines`` reads the same lines from
files as they arrive.

Most files of the feed are small. They are read whole and cut into lines in the same task, which
gives the line numbers at once. Larger plain files are split across tasks and numbered
from the line counts of their splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curaflow.sinks.fs import hadoop_path
from curaflow.sources.schemas import BRONZE_RECORD, LANDING_LINES

LINE_FILES_GLOB = "*.{jsonl,jsonl.gz}"
WHOLE_FILE_BYTES = 64 << 20
BYTE_ORDER_MARK = chr(0xFEFF)


def read_bronze_json(spark: SparkSession, paths: str | list[str], glob: str = LINE_FILES_GLOB) -> DataFrame:
    """Nested bronze records under ``paths`` (searched recursively), with ``source_file``."""
    reader = (spark.read.schema(BRONZE_RECORD).option("mode", "PERMISSIVE")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", glob))
    df = reader.json(paths)
    return df.select("*", F.col("_metadata.file_path").alias("source_file"))


def _path_below(spark: SparkSession, root: str) -> Column:
    """A file's path below ``root`` as it is named; Spark gives it with escapes."""
    _, path = hadoop_path(spark, root)
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    inside = F.regexp_replace(full, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.substring(inside, len(path.toUri().getPath().rstrip("/")) + 2, 1 << 30)


def _cut(files: DataFrame, source_file: Column) -> DataFrame:
    """The lines of whole files (``value``). LF, CR and CRLF end a line."""
    # One plain character is found much faster than a pattern, and a file is cut once, before its parts are looked at.
    text = F.replace(F.replace("value", F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
    cut = files.select(source_file.alias("source_file"), F.split(text, "\n").alias("parts"))
    # What follows the last line end is a line only if it holds something.
    lines = F.when(F.element_at("parts", -1) == "", F.slice("parts", 1, F.size("parts") - 1)).otherwise(F.col("parts"))
    return (cut.select("source_file", F.posexplode(lines).alias("line_no", "line"))
            .select("source_file", (F.col("line_no") + 1).cast("bigint").alias("line_no"), "line"))


def _starts_with_mark(spark: SparkSession, file: str) -> bool:
    """Whether a file's text starts with a byte-order mark."""
    fs, path = hadoop_path(spark, file)
    stream = fs.open(path)
    try:
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        codec = spark.sparkContext._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        text = codec.createInputStream(stream) if codec else stream
        return bytes(max(text.read(), 0) for _ in range(3)) == BYTE_ORDER_MARK.encode()
    finally:
        stream.close()


def _split_lines(spark: SparkSession, files: DataFrame, source_file: Column, marked: list[str]) -> DataFrame:
    """Lines of files that are read in splits.

    Each split is counted, the counts become starting offsets per file (one small row per
    split), and a line adds its place inside its split, taken from the scan-order row id.
    Spark's line reader drops a byte-order mark at the start of a file; it is put back
    for the files in ``marked``.
    """
    lines = files.select(
        source_file.alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("source_file", "block_start").agg(
        F.min("row_id").alias("first_row"), F.count("*").alias("n"))
    w = Window.partitionBy("source_file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("source_file", "block_start", "first_row",
                            F.coalesce(F.sum("n").over(w), F.lit(0)).alias("before"))
    line_no = (F.col("before") + F.col("row_id") - F.col("first_row") + 1).cast("bigint")
    numbered = lines.join(offsets, ["source_file", "block_start"]).select("source_file", line_no.alias("line_no"), "line")
    lost = (F.col("line_no") == 1) & F.col("source_file").isin(marked)
    return numbered.withColumn("line", F.when(lost, F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line")))


def read_ndjson_lines(spark: SparkSession, root: str, folders: list[str] | None = None, glob: str = LINE_FILES_GLOB,
                      whole_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """``(source_file, line_no, line)`` for every physical line of the files below ``root``.

    ``source_file`` is the path below ``root`` as it is named, and a line is its exact text without
    the line end; byte-order marks and blank lines stay.  With ``folders``, only these
    folders below ``root`` are listed and read.  Files larger than ``whole_bytes`` are split.
    """
    paths = [root] if folders is None else folders
    if not paths:
        return spark.createDataFrame([], LANDING_LINES)
    options = {"recursiveFileLookup": "true", "pathGlobFilter": glob}
    name, size = _path_below(spark, root), F.col("_metadata.file_size")
    small = spark.read.options(**options).text(paths, wholetext=True).where(size <= whole_bytes)
    found = _cut(small, name)
    # Only names and sizes are read here, and only large files reach the driver.
    large = (spark.read.options(**options).format("binaryFile").load(paths).where(F.col("length") > whole_bytes)
             .select("path", name.alias("name")).collect())
    if not large:
        return found
    marked = [row["name"] for row in large if _starts_with_mark(spark, row["path"])]
    return found.unionByName(_split_lines(spark, spark.read.options(**options).text(paths).where(size > whole_bytes), name, marked))


def stream_ndjson_lines(spark: SparkSession, root: str, max_files: int = 1000, glob: str = LINE_FILES_GLOB) -> DataFrame:
    """A stream of the lines of each new file below ``root``, as ``read_ndjson_lines`` gives them."""
    files = (spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).option("maxFilesPerTrigger", max_files).load(root))
    return _cut(files, _path_below(spark, root))
