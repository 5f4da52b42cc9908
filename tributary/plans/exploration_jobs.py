"""Jobs behind the exploratory charts, over the current labelled samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import explore
from tributary.plans.sample_jobs import cleaned_current
from tributary.sources.tables import current_samples
from tributary.operators.cleaning import with_label
from tributary import presets
from tributary.plans.sqlparts import cleaned_cte, current_cte, label_sql


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current samples per class, in the order A, C, Other."""
    return explore.class_distribution(cleaned_current(spark, base_dir))


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers of maximum temperature per class."""
    return explore.box_stats(cleaned_current(spark, base_dir))


def approx_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch quartiles of maximum temperature per class, for very large inputs."""
    return explore.approx_box_stats(cleaned_current(spark, base_dir))


def class_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Water body type against class, zero cells filled."""
    return explore.class_crosstab(cleaned_current(spark, base_dir), "water_body_type")


def class_share_by_body_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class shares within each water body type, largest first."""
    return explore.class_share_by_category(cleaned_current(spark, base_dir), "water_body_type")


def class_share_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class shares within each state, largest first."""
    return explore.class_share_by_category(cleaned_current(spark, base_dir), "state_name")


def class_share_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class shares at each monitoring station, busiest first."""
    cur = current_samples(spark, base_dir, ["station_code", *presets.LABEL_INPUTS])
    return explore.class_share_by_key(with_label(cur), "station_code")


def group_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples per water body type and per state, ranked."""
    return explore.group_sizes(cleaned_current(spark, base_dir))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of the four key readings."""
    return explore.correlation_matrix(cleaned_current(spark, base_dir))


def pair_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class 20 x 20 grid counts for each pair of key readings."""
    return explore.pair_density(cleaned_current(spark, base_dir))


def class_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class kernel density of each key reading on a 200-point grid."""
    return explore.class_density(cleaned_current(spark, base_dir))


def scatter_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum dissolved oxygen against maximum temperature for complete samples."""
    return explore.scatter_points(cleaned_current(spark, base_dir))


def station_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly class shares per station and their change since the previous year."""
    cur = current_samples(spark, base_dir, ["station_code", "sampled_at", *presets.LABEL_INPUTS])
    return explore.station_trends(with_label(cur))


def sampled_scatter_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scatter points thinned to at most 2,000 seeded-random points per class."""
    return explore.sampled_points(explore.scatter_points(cleaned_current(spark, base_dir)))


# Reference SQL (DuckDB) stating what the jobs above return.

_BASE = f"WITH {current_cte()}, {cleaned_cte()}"

CLASS_DISTRIBUTION_SQL = (
    f"{_BASE}, k(water_quality, class_name, position) AS (VALUES (2, 'A', 1), (1, 'C', 2), (0, 'Other', 3)), "
    "n AS (SELECT water_quality, count(*) AS n_rows FROM cleaned GROUP BY ALL) "
    "SELECT k.water_quality, class_name, position, COALESCE(n_rows, 0)::BIGINT AS n_rows "
    "FROM k LEFT JOIN n USING (water_quality)"
)

BOX_STATS_SQL = (
    f"{_BASE}, v AS (SELECT water_quality, temp_max AS v FROM cleaned WHERE temp_max IS NOT NULL), "
    "q AS (SELECT water_quality, count(*) AS n_values, quantile_cont(v, 0.25) AS q1, "
    "quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY ALL), "
    "f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q) "
    "SELECT f.water_quality, n_values, q1, median, q3, min(v) FILTER (WHERE v >= lo) AS whisker_low, "
    "max(v) FILTER (WHERE v <= hi) AS whisker_high, count(*) FILTER (WHERE v < lo OR v > hi) AS n_outliers "
    "FROM f JOIN v USING (water_quality) GROUP BY ALL"
)


def _decoded_counts_sql(key: str) -> str:
    return (
        f"d AS (SELECT COALESCE({key}, (SELECT min({key}) FROM cleaned)) AS {key}, water_quality FROM cleaned), "
        f"c AS (SELECT {key}, count(*) FILTER (WHERE water_quality = 2) AS n_a, "
        "count(*) FILTER (WHERE water_quality = 1) AS n_c, count(*) FILTER (WHERE water_quality = 0) AS n_other, "
        f"count(*) AS n_rows FROM d GROUP BY ALL)"
    )


def _share_sql(key: str, decode: bool) -> str:
    counts = _decoded_counts_sql(key) if decode else (
        f"c AS (SELECT {key}, count(*) FILTER (WHERE water_quality = 2) AS n_a, "
        "count(*) FILTER (WHERE water_quality = 1) AS n_c, count(*) FILTER (WHERE water_quality = 0) AS n_other, "
        f"count(*) AS n_rows FROM cleaned GROUP BY ALL)"
    )
    return (
        f"{_BASE}, {counts} SELECT {key}, n_rows, n_a / n_rows AS share_a, n_c / n_rows AS share_c, "
        f"n_other / n_rows AS share_other, row_number() OVER (ORDER BY n_rows DESC, {key})::INTEGER AS rank FROM c"
    )


CLASS_CROSSTAB_SQL = f"{_BASE}, {_decoded_counts_sql('water_body_type')} SELECT * FROM c"
CLASS_SHARE_BY_BODY_TYPE_SQL = _share_sql("water_body_type", True)
CLASS_SHARE_BY_STATE_SQL = _share_sql("state_name", True)
CLASS_SHARE_BY_STATION_SQL = (
    f"WITH {current_cte()}, cleaned AS (SELECT station_code, {label_sql()} AS water_quality FROM cur), "
    "c AS (SELECT station_code, count(*) FILTER (WHERE water_quality = 2) AS n_a, "
    "count(*) FILTER (WHERE water_quality = 1) AS n_c, count(*) FILTER (WHERE water_quality = 0) AS n_other, "
    "count(*) AS n_rows FROM cleaned GROUP BY ALL) "
    "SELECT station_code, n_rows, n_a / n_rows AS share_a, n_c / n_rows AS share_c, n_other / n_rows AS share_other, "
    "row_number() OVER (ORDER BY n_rows DESC, station_code)::INTEGER AS rank FROM c"
)

GROUP_SIZES_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({_BASE}, {_decoded_counts_sql(k)} SELECT '{k}' AS group_column, {k} AS group_value, n_rows, "
    f"row_number() OVER (ORDER BY n_rows DESC, {k})::INTEGER AS rank FROM c)"
    for k in presets.CATEGORICAL_FEATURES
)


def _corr_pair_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    inf = f"(isinf({a}) OR isinf({b}))"
    return (
        f"SELECT '{a}' AS feature_x, '{b}' AS feature_y, count(*) FILTER (WHERE {both}) AS n_pairs, "
        f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND count(*) FILTER (WHERE {both} AND {inf}) = 0 "
        f"AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
        f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS corr FROM cleaned"
    )


CORRELATION_MATRIX_SQL = f"{_BASE} " + " UNION ALL ".join(
    _corr_pair_sql(a, b) for a in presets.KEY_READINGS for b in presets.KEY_READINGS
)


def _bin_sql(x: str, lo: str, hi: str, n: int) -> str:
    lo2 = f"(CASE WHEN {lo} = {hi} THEN {lo} - 0.5 ELSE {lo} END)"
    hi2 = f"(CASE WHEN {lo} = {hi} THEN {hi} + 0.5 ELSE {hi} END)"
    w = f"(({hi2} - {lo2}) / {float(n)})"
    g = f"least(greatest(floor(({x} - {lo2}) / {w})::INTEGER, 0), {n - 1})"
    down = f"(CASE WHEN {g} > 0 AND {x} < {lo2} + {g} * {w} THEN {g} - 1 ELSE {g} END)"
    return f"(CASE WHEN {down} < {n - 1} AND {x} >= {lo2} + ({down} + 1) * {w} THEN {down} + 1 ELSE {down} END)"


def _finite_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}) AND NOT isinf({c}))"


PAIR_DENSITY_SQL = (
    f"{_BASE}, r AS (SELECT "
    + ", ".join(f"min({f}) FILTER (WHERE {_finite_sql(f)}) AS {f}_lo, max({f}) FILTER (WHERE {_finite_sql(f)}) AS {f}_hi"
                for f in presets.KEY_READINGS)
    + " FROM cleaned), b AS (SELECT water_quality, "
    + ", ".join(f"CASE WHEN {_finite_sql(f)} THEN {_bin_sql(f, f + '_lo', f + '_hi', 20)} END AS {f}_bin"
                for f in presets.KEY_READINGS)
    + " FROM cleaned, r) "
    + " UNION ALL ".join(
        f"SELECT '{a}' AS feature_x, '{b}' AS feature_y, water_quality, {a}_bin AS bin_x, {b}_bin AS bin_y, "
        f"count(*) AS n_rows FROM b WHERE {a}_bin IS NOT NULL AND {b}_bin IS NOT NULL GROUP BY ALL"
        for i, a in enumerate(presets.KEY_READINGS) for b in presets.KEY_READINGS[i + 1:])
)

CLASS_DENSITY_SQL = (
    f"{_BASE}, l AS ("
    + " UNION ALL ".join(f"SELECT water_quality, '{f}' AS feature, {f} AS x FROM cleaned WHERE {_finite_sql(f)}"
                         for f in presets.KEY_READINGS)
    + "), tot AS (SELECT feature, count(*) AS big_m FROM l GROUP BY ALL), "
    "st AS (SELECT water_quality, feature, count(*) AS m, stddev_samp(x) AS s, min(x) AS lo, max(x) AS hi "
    "FROM l GROUP BY ALL), "
    "p AS (SELECT st.*, big_m, s * pow(m::DOUBLE, -0.2) AS h FROM st JOIN tot USING (feature) WHERE m >= 2 AND s > 0), "
    "g AS (SELECT p.*, i AS point, CASE WHEN i = 199 THEN (lo - 3 * h) + ((hi + 3 * h) - (lo - 3 * h)) / 199.0 * 199 "
    "ELSE (lo - 3 * h) + ((hi + 3 * h) - (lo - 3 * h)) / 199.0 * i END AS gx FROM p, range(200) t(i)) "
    "SELECT water_quality, feature, point, gx AS x, (m::DOUBLE / big_m) / sqrt(2 * pi()) / (m * h) * ks AS density "
    "FROM (SELECT g.water_quality, g.feature, point::INTEGER AS point, gx, m, h, big_m, "
    "sum(exp(-((gx - l.x) / h) * ((gx - l.x) / h) / 2)) AS ks "
    "FROM g JOIN l ON g.water_quality = l.water_quality AND g.feature = l.feature GROUP BY ALL)"
)

SCATTER_POINTS_SQL = (
    f"{_BASE} SELECT sample_id, do_min, temp_max, water_quality FROM cleaned "
    "WHERE do_min IS NOT NULL AND temp_max IS NOT NULL"
)

STATION_TRENDS_SQL = (
    f"WITH {current_cte()}, c AS (SELECT station_code, year(sampled_at)::INTEGER AS year, count(*) AS n_rows, "
    f"avg(CASE WHEN {label_sql()} = 2 THEN 1.0 ELSE 0.0 END) AS share_a, "
    f"avg(CASE WHEN {label_sql()} = 1 THEN 1.0 ELSE 0.0 END) AS share_c, "
    f"avg(CASE WHEN {label_sql()} = 0 THEN 1.0 ELSE 0.0 END) AS share_other FROM cur GROUP BY ALL) "
    "SELECT *, share_a - lag(share_a) OVER (PARTITION BY station_code ORDER BY year) AS change_share_a, "
    "share_other - lag(share_other) OVER (PARTITION BY station_code ORDER BY year) AS change_share_other FROM c"
)
