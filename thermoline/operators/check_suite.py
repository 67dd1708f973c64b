"""Run a suite of data quality checks as a single job."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.functions.text import sql_string
from thermoline.operators.checks import check_not_null, check_relationship, check_unique
from thermoline.operators.relational import Tables, union_all


@dataclass(frozen=True)
class Check:
    """A data quality check bound to a table.

    A column check is named 'unique', 'not_null', 'accepted_values' (with `allowed`) or 'relationship' (with the
    `parent` table, whose first column is its key). A custom check supplies a function that returns its `violations`.
    """

    name: str
    table: str
    column: str | None = None
    allowed: tuple[str, ...] = ()
    parent: str | None = None
    violations: Callable[[Tables], DataFrame] | None = None

    @property
    def suspect(self) -> str:
        """SQL predicate for rows that fail this column check, or may fail it when compared with other rows."""
        if self.name == "not_null":
            return f"{self.column} IS NULL"
        if self.name == "accepted_values":
            return f"{self.column} NOT IN ({', '.join(map(sql_string, self.allowed))})"
        return f"{self.column} IS NOT NULL"


def run_checks(
    checks: Sequence[Check],
    tables: Tables,
    equivalent_tables: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per check. `failures` counts values for 'unique' and 'accepted_values', and rows otherwise.

    Each table is scanned once for all of its column checks. The scan emits candidate violations, plus the keys of
    parent tables, so counting by check and value evaluates every check without a join. Map-side aggregation combines
    equal values before the shuffle, so hot keys do not cause skew.

    `equivalent_tables` maps a table to one with the same rows and additional columns. Its checks run against the wider
    table, and any resulting duplicate checks run only once.
    """
    labels_by_check = _deduplicate_checks(checks, equivalent_tables or {})
    checks = list(labels_by_check)
    value_counts = (
        _build_check_values(checks, tables)
        .groupBy("check_no", "value")
        .agg(F.expr("count(*) AS n_rows"), F.expr("bool_or(is_parent) AS has_parent"))
    )

    def is_check_type_sql(name: str) -> str:
        return f"check_no IN ({', '.join(str(check_no) for check_no, check in enumerate(checks) if check.name == name) or 'NULL'})"

    failures = value_counts.selectExpr(
        "check_no",
        f"""CASE
            WHEN has_parent THEN 0
            WHEN {is_check_type_sql("unique")} THEN IF(n_rows > 1, 1, 0)
            WHEN {is_check_type_sql("accepted_values")} THEN 1
            ELSE n_rows
        END AS failures""",
    ).filter("failures > 0")
    zero_counts = failures.sparkSession.range(len(checks), numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    return (
        failures.union(zero_counts)
        .groupBy("check_no")
        .agg(F.expr("sum(failures) AS failures"))
        .selectExpr(
            f"inline(array({', '.join(labels_by_check.values())})[check_no])",
            "failures",
            "failures = 0 AS passed",
        )
    )


def list_violations(
    checks: Sequence[Check],
    tables: Tables,
    equivalent_tables: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row for each failure that `run_checks` counts for 'unique', 'not_null' and 'relationship' checks.

    `row_id` is the row's first column or, for 'unique', the duplicated value, which occurs `n_rows` times.
    """

    def find_violations(check: Check) -> DataFrame:
        df = tables[check.table]
        value_expr = f"string({check.column}) AS bad_value"
        if check.name == "unique":
            return check_unique(df, check.column).selectExpr(
                f"string({check.column}) AS row_id", value_expr, "n_rows"
            )
        if check.name == "not_null":
            violations = check_not_null(df, check.column)
        else:
            violations = check_relationship(
                df, check.column, tables[check.parent], tables[check.parent].columns[0]
            )
        return violations.selectExpr(
            f"string({df.columns[0]}) AS row_id", value_expr, "1L AS n_rows"
        )

    labels_by_check = _deduplicate_checks(checks, equivalent_tables or {})
    return union_all(
        find_violations(check).selectExpr(f"inline({labels})", "*")
        for check, labels in labels_by_check.items()
    )


def _deduplicate_checks(
    checks: Sequence[Check], equivalent_tables: Mapping[str, str]
) -> dict[Check, str]:
    """Map each distinct check to a SQL array of the labels under which it is reported."""
    labels_by_check = defaultdict(list)
    for check in checks:
        labels_by_check[
            replace(check, table=equivalent_tables.get(check.table, check.table))
        ].append(
            f"named_struct('check_name', {sql_string(check.name)}, 'table_name', {sql_string(check.table)}, "
            f"'column_name', {sql_string(check.column)})"
        )
    return {
        check: f"array({', '.join(labels)})"
        for check, labels in labels_by_check.items()
    }


def _build_check_values(checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Return candidate violations and parent keys as rows of `check_no, value, is_parent`."""
    dfs, entries_by_table = [], defaultdict(list)
    for check_no, check in enumerate(checks):
        if check.violations:
            columns = (
                f"{check_no} AS check_no",
                "string(NULL) AS value",
                "false AS is_parent",
            )
            dfs.append(check.violations(tables).selectExpr(*columns))
            continue
        # Only nulls fail 'not_null', so avoid the cost of casting the other values to strings.
        value_expr = "NULL" if check.name == "not_null" else check.column
        entries_by_table[check.table].append(
            f"{check_no}, string({value_expr}), false, {check.suspect}"
        )
        if check.parent:
            entries_by_table[check.parent].append(
                f"{check_no}, string({tables[check.parent].columns[0]}), true, true"
            )
    for table, entries in entries_by_table.items():
        stack_expr = f"stack({len(entries)}, {', '.join(entries)}) AS (check_no, value, is_parent, is_needed)"
        dfs.append(
            tables[table].selectExpr(stack_expr).filter("is_needed").drop("is_needed")
        )
    return union_all(dfs)
