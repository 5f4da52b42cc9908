"""Scanning raw CSV exports that arrive as one row per text line.

Each file has its own header (column order differs between files, some
headers start with a byte-order mark, some lines end in a carriage return).
The scan splits every line on commas outside double quotes, maps fields to
sample columns by header name, and sets aside lines whose field count does
not match their file's header.  It is a projection plus one join of lines to
their file's header; no line is collected (only the header table's row
count and size, to choose the join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary import presets

# A comma and the field after it, up to the next comma outside quotes; an
# unclosed quote runs to the end of the line.
FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
BYTE_ORDER_MARK = "﻿"


def _clean_line(c: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(c, r"\r\z", "")  # $ would also match before a final line ending


def split_fields(c: Column) -> Column:
    """CSV fields: split outside quotes, enclosing quotes removed, doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(FIELD), 1)
    return F.transform(raw, lambda x: F.when(
        (F.length(x) >= 2) & x.startswith('"') & x.endswith('"'),
        F.regexp_replace(x.substr(F.lit(2), F.length(x) - 2), '""', '"'),
    ).otherwise(x))


def scan_exports(lines: DataFrame, headers: dict[str, tuple[str, ...]] = presets.EXPORT_HEADERS,
                 null_tokens: tuple[str, ...] = presets.CSV_NULL_TOKENS,
                 max_broadcast_bytes: int = 64 << 20) -> tuple[DataFrame, DataFrame]:
    """(sample rows as text, quarantined lines) from (file_id, line_no, line) rows.

    Rows hold file_id, line_no and one string column per sample column (null
    when the file lacks it or the field is a missing-value marker).
    Quarantined lines hold file_id, line_no, reason, n_fields and n_header.
    """
    return rows_and_quarantine(split_lines(lines, headers, max_broadcast_bytes), headers, null_tokens)


def split_lines(lines: DataFrame, headers: dict[str, tuple[str, ...]] = presets.EXPORT_HEADERS,
                max_broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Data lines split into fields, with their file's header size and the
    position of each sample column in that header."""
    text = lines.select("file_id", "line_no", _clean_line(F.col("line")).alias("text"))
    head = (
        text.where(F.col("line_no") == 1)
        .select("file_id", F.regexp_replace("text", "^" + BYTE_ORDER_MARK, "").alias("header_text"))
        .withColumn("header", split_fields(F.col("header_text")))
    )

    def position(names: tuple[str, ...]) -> Column:
        """1-based position of the first header name present, 0 when absent."""
        pos = F.lit(0)
        for name in reversed(names):
            found = F.array_position(F.col("header"), F.lit(name)).cast("int")
            pos = F.when(found > 0, found).otherwise(pos)
        return pos

    # Positions are resolved once per file, on the header side.
    head = head.select("file_id", "header_text", F.size("header").alias("n_header"),
                       *[position(names).alias(f"_pos_{col}") for col, names in headers.items()])
    body = text.where((F.col("line_no") > 1) & (F.col("text") != F.lit("")))
    # One header row per file.  Broadcast it when its measured size allows;
    # otherwise shuffle both sides on file_id (a big file is then split by
    # adaptive skew handling).
    n_files, header_bytes = head.agg(F.count(F.lit(1)), F.sum(F.length("header_text"))).first()
    est = (header_bytes or 0) + (n_files or 0) * (16 + 8 * len(headers))
    side = F.broadcast(head) if est <= max_broadcast_bytes else head.hint("shuffle_hash")
    joined = body.join(side, "file_id").where(F.col("text") != F.col("header_text"))
    fields = joined.select("file_id", "line_no", "n_header", *[f"_pos_{c}" for c in headers],
                           split_fields(F.col("text")).alias("fields"))
    return fields


def rows_and_quarantine(fields: DataFrame, headers: dict[str, tuple[str, ...]] = presets.EXPORT_HEADERS,
                        null_tokens: tuple[str, ...] = presets.CSV_NULL_TOKENS) -> tuple[DataFrame, DataFrame]:
    """Sample rows and quarantined lines from :func:`split_lines` output."""
    n_fields = F.size("fields")
    # Compared as a difference: an equality of one expression per side would
    # be planned as a join key and drag the line side into the join's build.
    surplus = n_fields - F.col("n_header")
    good = fields.where(surplus == 0)
    bad = fields.where(surplus != 0).select(
        "file_id", "line_no",
        F.when(surplus < 0, F.lit("too few fields")).otherwise(F.lit("too many fields")).alias("reason"),
        n_fields.alias("n_fields"), F.col("n_header"),
    )

    def field(col: str) -> Column:
        pos = F.col(f"_pos_{col}")
        value = F.when(pos > 0, F.element_at(F.col("fields"), pos))
        return F.when(value.isin(*null_tokens), F.lit(None).cast("string")).otherwise(value)

    rows = good.select("file_id", "line_no", *[field(col).alias(col) for col in headers])
    return rows, bad


def lines_from_files(spark, path: str) -> DataFrame:
    """(file_id, file_name, line_no, line) for every line of the CSV files under ``path``.

    Each file is read whole (exports are a few hundred lines) and split into
    numbered lines; ``file_id`` is a hash of the file's path.  Raises
    FileNotFoundError when ``path`` does not exist.
    """
    from tributary.sources.sinks import path_exists

    if not path_exists(spark, path):
        raise FileNotFoundError(f"export folder not found: {path}")
    files = (spark.read.option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.[cC][sS][vV]").text(path, wholetext=True)
             .select(F.input_file_name().alias("file_name"), F.col("value").alias("content")))
    body = F.regexp_replace(F.col("content"), "\n$", "")
    return files.select(
        F.xxhash64("file_name").alias("file_id"), "file_name",
        F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"),
    ).select("file_id", "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
