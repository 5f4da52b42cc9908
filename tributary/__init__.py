"""Spark jobs for grading and modelling surface-water monitoring samples.

The package cleans raw readings, labels samples by ordered threshold rules,
builds features, makes reproducible stratified splits, trains and scores
class-weighted decision trees, explains them with Tree SHAP, grades model
runs and returns the numbers behind the exploratory charts.  Every step is a
DataFrame transformation that Spark partitions and shuffles; only small fitted
state (vocabularies, medians, class counts, chosen splits) reaches the driver.

Layout:

- ``functions``: column expressions (reading parsers, rule predicates, bins).
- ``sources``: table readers, the current-version view, CSV export scanning
  and table writers.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: end-to-end jobs that take ``(spark, base_dir)``.
- ``streaming``: Structured Streaming versions of the loading jobs.
"""

__version__ = "0.1.0"
