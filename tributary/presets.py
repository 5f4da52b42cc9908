"""Column names, reading rules and class rules of the surface-water study.

Everything here is a plain value so that jobs can be re-aimed at other
tables: pass different column lists or rules to the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

SAMPLE_KEY = "sample_id"

# A sample may be loaded several times; the current version has the greatest
# loaded_at, then the greatest batch_id.
VERSION_ORDER = ("loaded_at", "batch_id")

# Readings stored as doubles (NaN is treated as missing).
DOUBLE_READINGS = ("temp_min", "temp_max", "ph_min", "ph_max", "do_max")

# Readings stored as text, in the order reports list them.
TEXT_READINGS = (
    "do_min",
    "bod_min",
    "bod_max",
    "total_coliform_min",
    "total_coliform_max",
    "fecal_coliform_min",
    "fecal_coliform_max",
    "fecal_min",
    "fecal_max",
    "conductivity_min",
    "conductivity_max",
    "nitrate_min",
    "nitrate_max",
)

# Token that marks a reading below the detection limit.
BELOW_DETECTION_TOKEN = "BDL"

# Value substituted for an exact 'BDL': half the detection limit
# (dissolved oxygen limit 0.3 mg/L, BOD limit 1.0 mg/L).  Other columns get
# no substitution, so 'BDL' there is missing.
BELOW_DETECTION_VALUES = {"do_min": 0.3 / 2, "bod_max": 1.0 / 2}

# Model features: five numeric readings, then indicators of two categories.
NUMERIC_FEATURES = ("temp_min", "temp_max", "ph_min", "ph_max", "do_min")
CATEGORICAL_FEATURES = ("water_body_type", "state_name")

# The four readings the exploration charts compare.
KEY_READINGS = ("do_min", "temp_max", "ph_min", "ph_max")

# Inputs of the drinking-source rules, in the order problems are reported.
LABEL_INPUTS = ("ph_min", "ph_max", "do_min", "bod_max", "total_coliform_max")

LABEL_COLUMN = "water_quality"

# Class codes and display names, in report order (A, C, Other).
CLASS_ORDER = (2, 1, 0)
CLASS_NAMES = {2: "A", 1: "C", 0: "Other"}


@dataclass(frozen=True)
class Rule:
    """One class rule: every bound must hold (inclusive; None is open)."""

    class_code: int
    class_name: str
    bounds: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)


# Drinking-water source classes of India's Central Pollution Control Board:
# class A (drinkable without treatment), class C (drinkable after
# conventional treatment), everything else Other.  Rules are tried in order.
DRINKING_SOURCE_RULES = (
    Rule(2, "A", {
        "ph_min": (6.5, None),
        "ph_max": (None, 8.5),
        "do_min": (6.0, None),
        "bod_max": (None, 2.0),
        "total_coliform_max": (None, 50.0),
    }),
    Rule(1, "C", {
        "ph_min": (6.0, None),
        "ph_max": (None, 9.0),
        "do_min": (4.0, None),
        "bod_max": (None, 3.0),
        "total_coliform_max": (None, 5000.0),
    }),
    Rule(0, "Other", {}),
)

# Header names of the raw CSV export for each sample column.  The first name
# is the export's own spelling (with its mis-encoded micro sign); the
# conductivity columns also accept the correctly spelled header.
EXPORT_HEADERS = {
    "station_code": ("STN code",),
    "monitoring_location": ("Monitoring Location",),
    "year": ("Year",),
    "water_body_type": ("Type Water Body",),
    "state_name": ("State Name",),
    "temp_min": ("Temperature (C) - Min",),
    "temp_max": ("Temperature (C) - Max",),
    "ph_min": ("pH - Min",),
    "ph_max": ("pH - Max",),
    "conductivity_min": ("Conductivity (¬µmho/cm) - Min", "Conductivity (µmho/cm) - Min"),
    "conductivity_max": ("Conductivity (¬µmho/cm) - Max", "Conductivity (µmho/cm) - Max"),
    "bod_min": ("BOD (mg/L) - Min",),
    "bod_max": ("BOD (mg/L) - Max",),
    "nitrate_min": ("NitrateN (mg/L) - Min",),
    "nitrate_max": ("NitrateN (mg/L) - Max",),
    "fecal_coliform_min": ("Fecal Coliform (MPN/100ml) - Min",),
    "fecal_coliform_max": ("Fecal Coliform (MPN/100ml) - Max",),
    "total_coliform_min": ("Total Coliform (MPN/100ml) - Min",),
    "total_coliform_max": ("Total Coliform (MPN/100ml) - Max",),
    "fecal_min": ("Fecal - Min",),
    "fecal_max": ("Fecal - Max",),
    "do_min": ("Dissolved - Min",),
    "do_max": ("Dissolved - Max",),
}

# Field values a CSV export uses for a missing value (the default missing
# markers of the pandas CSV reader).
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Decision-tree settings of the study: Gini, depth <= 6, >= 5 rows per leaf,
# balanced class weights; 80/20 split and 5 folds, seed 42.
MAX_DEPTH = 6
MIN_SAMPLES_LEAF = 5
TEST_SIZE = 0.2
N_FOLDS = 5
SEED = 42

# Explanation-based pruning: keep features with mean |SHAP| above the
# threshold, topped up to at least this many by rank.
PRUNE_THRESHOLD = 0.0
PRUNE_MIN_FEATURES = 25

# Clip of probabilities inside log loss (machine epsilon of a double).
LOG_LOSS_EPS = 2.220446049250313e-16

MODEL_NAME = "decision_tree"
