"""Run ad hoc SQL for a report date and export the results as delimited text.

A statement can reference every input table by name, the stored ``user_coverage`` and ``publishing`` tables if they
exist, the report date as ``:dt`` or ``${dt}``, and two functions:

* ``shift_day(dt, days)`` (alias ``dateOpts``) adds calendar days to a date key;
* ``is_workday(dt)`` (alias ``WorkDayFun``) returns 1 on a company workday and 0 otherwise.

Both are SQL functions, which Spark inlines and constant-folds, so a bound such as ``shift_day(:dt, -7)`` still allows
partition pruning. As in the reports, division by zero or casting a code such as ``x`` to a number returns null unless
the caller enables ANSI mode with ``strict``.
"""

import re
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, NullType, StructField, StructType

from inkledger.dates import checked_day
from inkledger.domain import REPORT_DATE
from inkledger.plans.reports.coverage import COVERAGE_TABLE, coverage_table
from inkledger.plans.reports.publishing import PUBLISHING_TABLE, publishing_table
from inkledger.plans.reports.views import read_stored_reports
from inkledger.sources import files
from inkledger.sources.delimited import export_delimited, read_delimited
from inkledger.sources.inputs import input_exists, read_input
from inkledger.sources.schemas import INPUT_SCHEMAS
from inkledger.sources.workspace import resolve_output_dir

WEEKLY_EARNINGS_STATEMENT = """
    SELECT user_id, dt, is_workday(dt) AS workday, amount
    FROM (
        SELECT user_id, dt, sum(amount) AS amount
        FROM earnings
        WHERE dt BETWEEN shift_day(:dt, -7) AND :dt
        GROUP BY user_id, dt
    )
"""

_STORED_REPORTS = {COVERAGE_TABLE: coverage_table, PUBLISHING_TABLE: publishing_table}

# Calendar dates are inlined into a SQL function body. This limit allows for every day of a century.
_MAX_CALENDAR_DAYS = 36_600

_PARSE_DATE_SQL = "try_cast(concat_ws('-', substr(day, 1, 4), substr(day, 5, 2), substr(day, 7, 2)) AS DATE)"

# Matches SQL comments, quoted literals and identifiers, and any placeholders outside them.
_SQL_TOKEN_PATTERN = re.compile(
    r"""(?P<comment>--[^\n]*|/\*.*?\*/)
      | (?P<quoted>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`)
      | (?P<placeholder>\$?\{[^{}]*\}|\$\{)""",
    re.VERBOSE | re.DOTALL,
)


def _load_all_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> dict[str, DataFrame]:
    """Load the input tables in ``data_dir`` and the report tables in ``out_dir``, keyed by name."""
    tables = {
        name: read_input(spark, data_dir, name)
        for name in INPUT_SCHEMAS
        if input_exists(spark, data_dir, name)
    }
    stored_names = [] if out_dir is None else files.list_names(spark, out_dir)
    return tables | {
        name: get_table(spark, out_dir).read()
        for name, get_table in _STORED_REPORTS.items()
        if name in stored_names
    }


def register_tables(
    tables: Mapping[str, DataFrame], aliases: Mapping[str, str] | None = None
) -> None:
    """Register the tables as temporary views. ``aliases`` maps additional view names to table names."""
    for view_name, table_name in (
        {name: name for name in tables} | dict(aliases or {})
    ).items():
        if table_name not in tables:
            raise ValueError(
                f"{view_name} is an alias of {table_name}, which is none of {', '.join(tables)}"
            )
        tables[table_name].createOrReplaceTempView(view_name)


def register_day_functions(
    spark: SparkSession, calendar_df: DataFrame | None = None
) -> None:
    """Register ``shift_day`` and ``is_workday`` in the session. Without a calendar, workdays are Monday to Friday."""
    calendar_overrides = (
        [] if calendar_df is None else calendar_df.head(_MAX_CALENDAR_DAYS + 1)
    )
    if len(calendar_overrides) > _MAX_CALENDAR_DAYS:
        raise ValueError(f"the work calendar lists more than {_MAX_CALENDAR_DAYS} days")

    def build_predicate(workday_flag: int) -> str:
        day_literals = [
            f"'{checked_day(row.dt)}'"
            for row in calendar_overrides
            if row.is_workday == workday_flag
        ]
        return f"day IN ({', '.join(day_literals)})" if day_literals else "false"

    shift_day_sql = f"replace(CAST(date_add({_PARSE_DATE_SQL}, days) AS STRING), '-')"
    is_workday_sql = f"CASE WHEN {build_predicate(1)} THEN 1 WHEN {build_predicate(0)} THEN 0 ELSE int(weekday({_PARSE_DATE_SQL}) < 5) END"
    for function_names, definition in (
        (
            ("shift_day", "dateOpts"),
            f"(day STRING, days INT) RETURNS STRING RETURN {shift_day_sql}",
        ),
        (
            ("is_workday", "WorkDayFun"),
            f"(day STRING) RETURNS INT RETURN {is_workday_sql}",
        ),
    ):
        for name in function_names:
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}")


def substitute_date_placeholder(statement: str, dt: str) -> str:
    """Replace ``${dt}`` with the parameter marker ``:dt``, or with the literal date inside quotes.

    Any other placeholder raises ``ValueError``, since Spark would silently replace it with an empty string.
    """

    def replace_token(match: re.Match) -> str:
        token = match.group()
        if match.lastgroup == "comment":
            return token
        if token == "${dt}":
            return ":dt"
        token = token.replace("${dt}", dt)
        if match.lastgroup == "placeholder" or "${" in token:
            raise ValueError(f"the statement has an unfilled placeholder: {token}")
        return token

    checked_day(dt)
    return _SQL_TOKEN_PATTERN.sub(replace_token, statement)


def _create_isolated_session(spark: SparkSession, strict: bool) -> SparkSession:
    """Create a session that inherits the caller's config and catalog but isolates temp views, functions and config."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | {"spark.sql.ansi.enabled": strict}).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return session


def query(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    dt: str,
    aliases: Mapping[str, str] | None = None,
    out_dir: str | None = None,
    strict: bool = False,
    as_stored: bool = False,
) -> DataFrame:
    """Run a SQL statement against the input tables for one report date.

    With ``as_stored``, only the reports in ``out_dir`` are registered, and non-query statements are syntax errors.
    """
    statement = substitute_date_placeholder(statement, dt)
    session = _create_isolated_session(spark, strict)
    if as_stored:
        # Only queries are valid inside parentheses, so Spark's parser rejects any statement that could write.
        statement = "({}\n)".format(statement.rstrip().removesuffix(";"))
        tables = read_stored_reports(session, resolve_output_dir(spark, out_dir))
    else:
        tables = _load_all_tables(session, data_dir, out_dir)
    register_tables(tables, aliases)
    register_day_functions(session, tables.get("work_calendar"))
    try:
        return session.sql(statement, {"dt": dt})
    except AnalysisException as error:
        if error.getCondition() == "UNBOUND_SQL_PARAMETER":
            raise ValueError(
                "the statement has an unfilled placeholder: only :dt is bound"
            ) from error
        raise


def _flatten_for_export(df: DataFrame) -> DataFrame:
    """Prepare a DataFrame for text export with unique column names, nested values as JSON and at least one column."""

    def flatten_field(field: StructField) -> Column:
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            return F.to_json(field.name)
        return F.col(field.name).cast(
            "string" if isinstance(field.dataType, NullType) else field.dataType
        )

    renamed_df = df.toDF(*(f"field_{index}" for index in range(len(df.columns))))
    return renamed_df.select(
        [flatten_field(field) for field in renamed_df.schema] or F.lit("")
    )


def run_report_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = WEEKLY_EARNINGS_STATEMENT,
    dt: str = REPORT_DATE,
    out_dir: str | None = None,
    aliases: Mapping[str, str] | None = None,
    strict: bool = False,
    delimiter: str = "\t",
    as_stored: bool = False,
) -> DataFrame:
    """Run a SQL statement for a report date, export the result as delimited text and return the lines.

    Statements with no result set, such as ``CREATE TABLE`` or ``INSERT OVERWRITE``, return no lines.
    With ``as_stored``, the statement is limited to read-only access to the stored reports.
    """
    result_df = query(
        spark, data_dir, statement, dt, aliases, out_dir, strict, as_stored
    )
    export_dir = f"{resolve_output_dir(spark, out_dir)}/statement_result"
    export_delimited(_flatten_for_export(result_df), export_dir, delimiter)
    return spark.read.text(export_dir, lineSep="\n").select(
        F.col("value").alias("line")
    )


def run_export_earnings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delimiter: str = "\t",
) -> DataFrame:
    """Export all earnings as headerless delimited files and return the rows read back from the export."""
    export_dir = f"{resolve_output_dir(spark, out_dir)}/earnings_export"
    earnings_df = read_input(spark, data_dir, "earnings").drop("loaded_at")
    export_delimited(earnings_df, export_dir, delimiter)
    return read_delimited(spark, export_dir, earnings_df.schema, delimiter)
