"""Run one SQL statement from a file over a CSV exposed as a named view, or over a catalog table.

    spark-submit --py-files shopfloor.zip shopfloor/jobs/sql_job.py EVENTS_CSV STATEMENT.sql
    spark-submit --py-files shopfloor.zip shopfloor/jobs/sql_job.py --table analytics.fact_table STATEMENT.sql
    spark-submit --py-files shopfloor.zip shopfloor/jobs/sql_job.py --table plant_ops.maintenance_events

The CSV's column types are inferred from its values and the data is named ``maintenance_events``. A
notebook marker line such as ``%sql`` at the top of the file is ignored, as is a trailing semicolon.
With ``--table``, the statement reads that catalog table under the last part of its name; without a file, the
maintenance KPI statement runs. All result rows are printed in full,
tab-separated under a header line.
"""

from __future__ import annotations

import re
import sys

from pyspark.sql import DataFrame, SparkSession

from shopfloor.sources.csv import read_csv_inferred
from shopfloor.sql import statement

USAGE = ("Usage: spark-submit --py-files shopfloor.zip shopfloor/jobs/sql_job.py "
         "(<csv_path> <sql_file> | --table <name> [<sql_file>])")
VIEW = "maintenance_events"


def clean_statement(text: str) -> str:
    """Drop a leading notebook marker line (``%sql``) and trailing semicolons."""
    lines = text.lstrip("﻿").splitlines()
    while lines and not lines[0].strip():
        lines.pop(0)
    if lines and lines[0].strip().startswith("%"):
        lines.pop(0)
    return "\n".join(lines).strip().rstrip(";").strip()


def _run_over(spark: SparkSession, data: DataFrame, view: str, sql_file: str) -> DataFrame:
    data.createOrReplaceTempView(view)
    with open(sql_file, encoding="utf-8") as f:
        return spark.sql(clean_statement(f.read()))


def run_sql_file(spark: SparkSession, csv_path: str, sql_file: str, view: str = VIEW) -> DataFrame:
    return _run_over(spark, read_csv_inferred(spark, csv_path), view, sql_file)


def run_sql_file_over_table(spark: SparkSession, table: str, sql_file: str) -> DataFrame:
    """The statement's result; it names the catalog table by the last part of ``table``."""
    return _run_over(spark, spark.table(quote_table_name(table)), quote_table_name(_name_parts(table)[-1]), sql_file)


def _name_parts(name: str) -> list[str]:
    parts = [p.strip("`") for p in name.split(".")]
    if not all(parts):
        raise ValueError(f"bad table name {name!r}")
    return parts


def quote_table_name(name: str) -> str:
    """Quote each part of a possibly schema-qualified name, so unusual characters are accepted."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in _name_parts(name))


def kpi_statement(table: str) -> str:
    """The maintenance KPI statement reading from ``table`` (schema-qualified names accepted)."""
    return re.sub(r"\bFROM\s+maintenance_events\b", f"FROM {quote_table_name(table)}",
                  statement("maintenance_kpis"))


def run_catalog_kpis(spark: SparkSession, table: str) -> DataFrame:
    """The maintenance KPI report over a catalog table, e.g. ``plant_ops.maintenance_events``."""
    return spark.sql(kpi_statement(table))


def main(argv: list[str] | None = None) -> int:
    from shopfloor.jobs.session import build_session

    args = sys.argv[1:] if argv is None else argv
    over_table = args[:1] == ["--table"]
    if len(args) != 2 and not (over_table and len(args) == 3):
        raise SystemExit(USAGE)
    spark = build_session("shopfloor-sql-job")
    if not over_table:
        result = run_sql_file(spark, *args)
    elif len(args) == 3:
        result = run_sql_file_over_table(spark, *args[1:])
    else:
        result = run_catalog_kpis(spark, args[1])
    print(*result.columns, sep="\t")
    for row in result.toLocalIterator():  # one partition at a time, however long the result
        print(*row, sep="\t")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
