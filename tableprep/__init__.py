"""tableprep: DataFrame jobs for preparing and exploring survey, questionnaire, sensor,
listing and weather tables on Spark.

Subpackages:

- ``functions``: column expressions (missing-value spellings, recodes, parsing, p-values).
- ``sources``: declared schemas, readers and writers.
- ``operators``: reusable table operators (quantiles, profiles, outliers, imputation,
  series filling, density clustering, trend fits, tests, skew-safe joins, reconciliation).
- ``plans``: the jobs of each analysis, each a function of ``(spark, data_dir)``.
- ``streaming``: incremental versions of the sensor and weather jobs.
"""
