"""One month's whole run on warehouse tables: training extract, model, score table and totals.

    python -m attrition.plans.monthly_run --kpi-table T --snapshot-table T --roles FILE --month M --score-month M

The tables are read by their catalog names and the column roles from a CSV file.
The extract, the model and the score table are written under their months
in ``--work`` (by default a folder under the session's work root).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.config import LABEL, MONTH, cohort_columns
from attrition.functions.columns import percent, validate_month
from attrition.operators.roles import load_roles
from attrition.plans.cohorts import training_cohort
from attrition.plans.scoring import read_scores, score_months
from attrition.plans.training import Trainer
from attrition.sources.files import read_cohort, write_cohort
from attrition.sources.tables import Tables, read_roles_csv
from attrition.sources.work import stage, work_root


def run_month(spark: SparkSession, kpi_table: str, snapshot_table: str, roles_file: str, month: str, score_month: str, work: str | None = None) -> DataFrame:
    """Train on ``month``, score ``score_month`` and return the totals of both as one row.

    Fails if a table or the role file is missing or faulty, or if the training month
    gives no model. Everything is built anew, so a run can be repeated.
    """
    validate_month(month), validate_month(score_month)
    for table in (kpi_table, snapshot_table):
        if not spark.catalog.tableExists(table):
            raise ValueError(f"no table {table} in the catalog")
    tables = Tables(spark.table(kpi_table), spark.table(snapshot_table), read_roles_csv(spark, roles_file))
    roles = load_roles(tables.roles, "standard", True)
    work = work or f"{work_root(spark, f'{kpi_table}-{snapshot_table}')}/monthly-run"

    cohort = training_cohort(tables.kpi, tables.snapshot, [month], stage=stage)
    write_cohort(cohort, f"{work}/extract", files=10, months=[month])
    extract = read_cohort(spark, f"{work}/extract", cohort.schema).where(F.col(MONTH) == month).select(*cohort_columns(), MONTH)
    trainer = Trainer(spark, None, roles, f"{work}/forest", cohort=extract)
    trainer.train([month], resume=False)
    model = trainer.model(month)
    score_months(spark, tables, model, [score_month], f"{work}/scores", resume=False)

    trained = extract.agg(F.count_if(F.col(LABEL) == 1).alias("training_churners"), F.count(F.lit(1)).alias("training_rows"))
    scored = read_scores(spark, f"{work}/scores", [score_month]).agg(
        F.count(F.lit(1)).alias("scoring_rows"), F.count("CHURN_INDEX").alias("scored_rows"), F.count_if(F.col("CHURN_INDEX") == 1).alias("predicted_churners"))
    totals = {**trained.first().asDict(), **scored.first().asDict()}
    schema = "training_mo_key string, scoring_mo_key string, " + ", ".join(f"{name} long" for name in totals)
    row = spark.createDataFrame([(month, score_month, *totals.values())], schema)
    return row.withColumn("churn_pct", percent(F.col("predicted_churners"), F.col("scored_rows")))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m attrition.plans.monthly_run", description=__doc__.split("\n\n")[0], allow_abbrev=False)
    parser.add_argument("--kpi-table", required=True, help="catalog name of the monthly KPI fact")
    parser.add_argument("--snapshot-table", required=True, help="catalog name of the account snapshot")
    parser.add_argument("--roles", required=True, help="CSV file: column name, target, relevant and categorical flags")
    parser.add_argument("--month", required=True, help="training month, yyyyMM")
    parser.add_argument("--score-month", required=True, help="month to score, yyyyMM")
    parser.add_argument("--work", help="folder for the extract, the model and the scores")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("attrition-monthly-run").getOrCreate()
    totals = run_month(spark, args.kpi_table, args.snapshot_table, args.roles, args.month, args.score_month, args.work).first()
    for name, value in totals.asDict().items():
        print(f"{name}: {value}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
