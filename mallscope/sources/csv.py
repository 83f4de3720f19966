"""CSV scan and sink with the extracts' dialect.

Raw extracts are comma-separated, Latin-1 encoded, with a header row and
doubled quotes inside quoted fields.  Every field is read as text so that
missing tokens can be nulled before any cast; padding is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def lines_are_rows(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> bool:
    """Whether no quoted text of an extract spans lines, so that many tasks can read one file.

    A row that spans lines leaves an odd number of quotes on its first line.
    Lines of blanks count as well, since Spark would skip them.  This looks at
    every line, in as many tasks as the files allow.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    lines = spark.read.option("encoding", encoding).text(path)
    return lines.where((quotes % 2 == 1) | line.rlike(r"^[\x00-\x20]+$")).isEmpty()


def csv_scan(
    spark: SparkSession,
    path: str,
    encoding: str = "ISO-8859-1",
    multiline: bool = False,
) -> DataFrame:
    """Read a delimited extract as all-text columns.

    ``multiline`` allows quoted newlines but stops Spark from splitting a
    file across tasks, so it is off unless a feed needs it (see
    :func:`lines_are_rows`).  A row shorter than
    the header is padded with NULL; a wider one fails the read.
    """
    reader = (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    names = reader.csv(path).columns
    # One column more than the header shows which rows are too wide.
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names) + 1)])
    rows, more = reader.schema(schema).csv(path), F.col(f"c{len(names)}")
    wide = F.when(more.isNotNull(), F.raise_error(F.lit(f"a row of {path} is wider than its header")))
    return rows.select(*[F.coalesce(wide.cast("string"), F.col(f"c{i}")).alias(name) for i, name in enumerate(names)])


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV with a header, replacing earlier output.

    Missing values are written as empty fields and padding is preserved.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
