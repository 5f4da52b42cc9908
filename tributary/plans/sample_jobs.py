"""Jobs over the sample table: current versions, parsing, labels, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import presets
from tributary.functions.readings import reading, text_reading
from tributary.functions.rules import label_expression, rule_columns
from tributary.operators import cleaning, spellings, spells
from tributary.session import run_dir, table_dir
from tributary.sources import sinks
from tributary.sources.buckets import BucketedTable
from tributary.sources.tables import current_samples, merge_versions, read_table

# Rule tables are configuration: a few rows per rule set.  Refuse anything
# that is clearly not one rather than pull it into the driver.
MAX_RULE_ROWS = 10_000
from tributary.plans.sqlparts import (
    cleaned_cte, current_cte, is_number_sql, label_sql, reading_sql, rule_sql,
)


def cleaned_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current samples as the cleaned, labelled table (not imputed)."""
    cur = current_samples(spark, base_dir, cleaning.CLEANED_SOURCE_COLUMNS)
    return cleaning.clean_samples(cur)


def parse_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text reading of the current samples as a number."""
    cur = current_samples(spark, base_dir, presets.TEXT_READINGS)
    return cleaning.parse_readings(cur)


def label_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The water quality class of every current sample."""
    cur = current_samples(spark, base_dir, presets.LABEL_INPUTS)
    return cleaning.label_samples(cur)


def rule_pass_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each current sample meets the class A and the class C bounds."""
    cur = current_samples(spark, base_dir, presets.LABEL_INPUTS)
    return cleaning.rule_pass_flags(cur)


def validate_label_inputs(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantines current samples whose label inputs are missing or unreadable.

    The listed samples are written to a quarantine table, which is returned.
    """
    cur = current_samples(spark, base_dir, ["station_code", *presets.LABEL_INPUTS])
    problems = cleaning.label_input_problems(cur)
    path = output_dir or run_dir(spark, "quarantine_label_inputs")
    sinks.write_table(problems, path)
    return spark.read.parquet(path)


def label_input_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, the share of current samples missing each label input."""
    cur = current_samples(spark, base_dir, ["station_code", *presets.LABEL_INPUTS])
    return cleaning.label_input_coverage(cur)


def unsafe_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each station's water became unsafe, for how many samples, and when it recovered.

    Samples that cannot be labelled from their readings are passed over.
    """
    cur = current_samples(spark, base_dir, ["station_code", "sampled_at", *presets.LABEL_INPUTS])
    usable = cur.select("*", label_expression().alias(presets.LABEL_COLUMN), *(reading(c).alias(f"_{c}") for c in presets.LABEL_INPUTS))
    return spells.class_spells(usable.dropna(subset=[f"_{c}" for c in presets.LABEL_INPUTS]))


def merge_category_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One spelling for each water body type and state, so that reports do not split them."""
    return spellings.merge_spellings(current_samples(spark, base_dir, presets.CATEGORICAL_FEATURES))


def profile_text_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls, 'BDL' values and unreadable values per text reading, over all loaded rows."""
    raw = read_table(spark, base_dir, "water_samples", presets.TEXT_READINGS)
    return cleaning.profile_text_columns(raw)


def token_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-numeric tokens per text reading, over all loaded rows."""
    raw = read_table(spark, base_dir, "water_samples", presets.TEXT_READINGS)
    return cleaning.token_census(raw)


def clean_and_label_samples(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                            fmt: str = "parquet") -> DataFrame:
    """Writes the cleaned, labelled table of current samples and returns it.

    Stops with FileNotFoundError when the sample table is missing.  The new
    snapshot replaces any earlier one in ``output_dir``, by default one table
    per ``base_dir``.  ``fmt`` is ``parquet`` or ``csv`` (headed).
    """
    from tributary.sources.tables import read_cleaned

    cleaned = cleaned_current(spark, base_dir)
    table = output_dir or table_dir(spark, f"cleaned_samples_{fmt}", base_dir)
    return read_cleaned(spark, sinks.write_snapshot(spark, table, cleaned, fmt=fmt), fmt)


def label_by_rule_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of current samples under every rule set of the quality_rules table."""
    rule_df = read_table(spark, base_dir, "quality_rules")
    rows = rule_df.limit(MAX_RULE_ROWS + 1).collect()
    if len(rows) > MAX_RULE_ROWS:
        raise ValueError(f"quality_rules has more than {MAX_RULE_ROWS} rows; it is not a rule table")
    rule_sets = cleaning.compile_rule_sets([r.asDict() for r in rows])
    needed = sorted({c for rules in rule_sets.values() for c in rule_columns(rules)})
    cur = current_samples(spark, base_dir, needed)
    return cleaning.label_by_rule_sets(cur, rule_sets)


def upsert_current_samples(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merges the loaded sample versions into a table of current versions.

    A stored row is replaced only by a newer version (greater loaded_at,
    then batch_id); merging the same rows again changes nothing.  The table
    is in ``output_dir``, by default one table per ``base_dir``.
    """
    table = BucketedTable(spark, output_dir or table_dir(spark, "current_samples", base_dir), [presets.SAMPLE_KEY])
    merge_versions(table, read_table(spark, base_dir, "water_samples"))
    return table.read()


def class_changes_from_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples whose class differs between their first and current versions."""
    raw = read_table(spark, base_dir, "water_samples",
                     [presets.SAMPLE_KEY, *presets.VERSION_ORDER, *presets.LABEL_INPUTS])
    version = F.struct(*[F.col(c) for c in presets.VERSION_ORDER])
    labelled = raw.select(presets.SAMPLE_KEY, "batch_id", version.alias("v"),
                          label_expression().alias("q"))
    per_sample = labelled.groupBy(presets.SAMPLE_KEY).agg(
        F.min_by("q", "v").alias("first_class"),
        F.max_by("q", "v").alias("current_class"),
        F.count_distinct("batch_id").alias("n_versions"),
    )
    return per_sample.where(F.col("first_class") != F.col("current_class")).select(
        presets.SAMPLE_KEY, F.col("first_class").cast("int"), F.col("current_class").cast("int"),
        F.col("n_versions").cast("long"),
    )


# Reference SQL (DuckDB, views named after the tables) stating what the jobs
# above return.  Tests compare the jobs with these.

PARSED_READINGS_SQL = (
    f"WITH {current_cte()} SELECT sample_id, "
    + ", ".join(f"{reading_sql(c)} AS {c}" for c in presets.TEXT_READINGS)
    + " FROM cur"
)

SAMPLE_LABELS_SQL = f"WITH {current_cte()} SELECT sample_id, {label_sql()} AS water_quality FROM cur"

RULE_PASS_FLAGS_SQL = (
    f"WITH {current_cte()} SELECT sample_id, {rule_sql(presets.DRINKING_SOURCE_RULES[0])} AS meets_a, "
    f"{rule_sql(presets.DRINKING_SOURCE_RULES[1])} AS meets_c FROM cur"
)

LABEL_INPUT_PROBLEMS_SQL = (
    f"WITH {current_cte()}, p AS (SELECT sample_id, station_code, list_filter(["
    + ", ".join(f"CASE WHEN {reading_sql(c)} IS NULL THEN '{c}' END" for c in presets.LABEL_INPUTS)
    + "], lambda x: x IS NOT NULL) AS problems FROM cur) SELECT * FROM p WHERE len(problems) > 0"
)

UNSAFE_SPELLS_SQL = (
    f"WITH {current_cte()}, usable AS (SELECT station_code, sample_id, sampled_at, {label_sql()} AS q FROM cur WHERE "
    + " AND ".join(f"{reading_sql(c)} IS NOT NULL" for c in presets.LABEL_INPUTS)
    + "), placed AS (SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY sampled_at, sample_id) "
    "- row_number() OVER (PARTITION BY station_code, q ORDER BY sampled_at, sample_id) AS spell, "
    "lead(sampled_at) OVER (PARTITION BY station_code ORDER BY sampled_at, sample_id) AS next_at FROM usable) "
    "SELECT station_code, arg_min(sample_id, (sampled_at, sample_id)) AS first_sample_id, min(sampled_at) AS started_at, "
    "max(sampled_at) AS last_unsafe_at, count(*) AS n_samples, "
    "list(next_at ORDER BY sampled_at, sample_id)[-1] AS recovered_at FROM placed WHERE q = 0 GROUP BY station_code, spell"
)

TEXT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} = 'BDL') AS n_bdl, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> 'BDL' AND NOT {is_number_sql(c)}) AS n_unparsable "
    f"FROM water_samples"
    for c in presets.TEXT_READINGS
)

TOKEN_CENSUS_SQL = (
    "SELECT column_name, token, count(*) AS n_rows FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS token FROM water_samples "
        f"WHERE {c} IS NOT NULL AND NOT {is_number_sql(c)}"
        for c in presets.TEXT_READINGS)
    + ") GROUP BY ALL"
)

CLEANED_SAMPLES_SQL = f"WITH {current_cte()}, {cleaned_cte()} SELECT * FROM cleaned"

CURRENT_SAMPLES_SQL = f"WITH {current_cte()} SELECT * FROM cur"

CLASS_CHANGES_SQL = (
    f"WITH v AS (SELECT sample_id, batch_id, {label_sql()} AS q, "
    "row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at, batch_id) AS fwd, "
    "row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at DESC, batch_id DESC) AS bwd "
    "FROM water_samples) "
    "SELECT sample_id, max(q) FILTER (WHERE fwd = 1)::INTEGER AS first_class, "
    "max(q) FILTER (WHERE bwd = 1)::INTEGER AS current_class, count(DISTINCT batch_id) AS n_versions "
    "FROM v GROUP BY sample_id HAVING first_class <> current_class"
)


def scan_sample_exports(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw CSV export lines to text sample rows; malformed lines quarantined.

    Writes the rows and the quarantined lines (file_id, line_no, reason)
    under ``output_dir`` and returns the rows.  Stops with
    FileNotFoundError when the line table is missing.
    """
    from tributary.sources.exports import rows_and_quarantine, split_lines

    from pyspark import StorageLevel

    lines = read_table(spark, base_dir, "upload_lines", ["file_id", "line_no", "line"])
    # Both writes read the split lines; keep them so each line is split once
    # (lost blocks are recomputed from the line table).
    fields = split_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    rows, bad = rows_and_quarantine(fields)
    out = output_dir or run_dir(spark, "sample_exports")
    sinks.write_table(rows, f"{out}/rows")
    sinks.write_table(bad, f"{out}/quarantine")
    fields.unpersist()
    return spark.read.parquet(f"{out}/rows")


def ingest_sample_exports(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw CSV export lines to the cleaned, labelled table that models are trained on.

    Every load replaces what the same files gave before, so files may be loaded in any
    order and again.  Malformed lines are kept by file in a table of their own.  Both
    tables are in ``output_dir``, by default one folder per ``base_dir``.  Stops with
    FileNotFoundError when the line table is missing.
    """
    lines = read_table(spark, base_dir, "upload_lines", ["file_id", "line_no", "line"])
    return load_exports(lines, output_dir or table_dir(spark, "ingested_exports", base_dir))


def load_exports(lines: DataFrame, output_dir: str) -> DataFrame:
    """Loads whole files, given as (file_id, line_no, line), and returns the table of all files loaded so far.

    ``quarantined_lines`` reads the lines that were set aside.
    """
    from pyspark import StorageLevel

    from tributary.sources.exports import rows_and_quarantine, split_lines

    fields = split_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)  # both tables are made from them
    rows, bad = rows_and_quarantine(fields)
    files = lines.select("file_id").distinct()
    cleaned = cleaning.clean_samples(rows, keys=["file_id", "line_no"], value_of=text_reading)

    def replace(table: BucketedTable, new: DataFrame) -> None:
        table.merge(files, lambda stored: new if stored is None else stored.join(files, "file_id", "left_anti").unionByName(new))

    # The quarantine first: whoever sees a file's rows can also see which lines are missing.
    replace(_by_file(lines.sparkSession, f"{output_dir}/quarantine"), bad.select("file_id", "line_no", "reason"))
    table = _by_file(lines.sparkSession, f"{output_dir}/rows")
    replace(table, cleaned)
    fields.unpersist()
    return table.read()


def quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """(file_id, line_no, reason) of the malformed lines in the files loaded into ``output_dir``."""
    return _by_file(spark, f"{output_dir}/quarantine").read()


def _by_file(spark: SparkSession, path: str) -> BucketedTable:
    return BucketedTable(spark, path, ["file_id"])


LABEL_INPUT_COVERAGE_SQL = (
    f"WITH {current_cte()} SELECT station_code, count(*) AS n_rows, "
    + ", ".join(f"avg(CASE WHEN {reading_sql(c)} IS NULL THEN 1.0 ELSE 0.0 END) AS missing_{c}"
                for c in presets.LABEL_INPUTS)
    + ", avg(CASE WHEN " + " OR ".join(f"{reading_sql(c)} IS NULL" for c in presets.LABEL_INPUTS)
    + " THEN 1.0 ELSE 0.0 END) AS share_unlabellable FROM cur GROUP BY ALL"
)
