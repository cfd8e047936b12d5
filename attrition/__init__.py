"""attrition: monthly subscriber-churn cohorts, models and scores on Apache Spark.

The package turns a monthly KPI fact table and a daily account snapshot into
training, scoring and backtest cohorts, prepares features from a table of
column roles, trains and evaluates MLlib classifiers, and writes a predicted
class, confidence and satisfaction band for every scored line.

Subpackages:

* ``sources``   -- table readers, cohort/score/model writers and readers.
* ``functions`` -- Column expressions (month keys, sums, confidence, bands).
* ``operators`` -- DataFrame operators: filters, joins, sampling, aggregates,
  roles, feature preparation, model fitting and scoring.
* ``plans``     -- end-to-end flows (cohorts, training, scoring, backfills)
  and the parameterised jobs that run them over a folder of tables.
* ``streaming`` -- incremental scoring of KPI rows as they land.

Every job of :mod:`attrition.plans.jobs` also runs from a shell:
``python -m attrition <job> <folder of tables> [--month M] [--months ...]``.
"""

__version__ = "0.3.0"
