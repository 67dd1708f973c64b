"""Identification of the rows that must be quarantined for a table to pass its data quality checks."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.operators.check_suite import Check
from thermoline.operators.checks import check_relationship, check_unique
from thermoline.operators.ordered_groups import OrderedGroups
from thermoline.operators.relational import Tables
from thermoline.session import run_concurrently
from thermoline.sources.scratch import materialize


def with_quarantine_reason(
    rows: DataFrame, checks: Sequence[Check], valid_parents: Tables
) -> DataFrame:
    """Add a `reason` column with each row's first failure of `checks`, or null for valid rows.

    Among rows that share a key, the first when sorted by the remaining columns is validated and the rest are
    marked as duplicates.

    Duplicate keys and orphan foreign keys are computed from the key columns alone and materialized. This gives the
    planner their size, so `rows` is not shuffled when there are few violations.
    """
    fk_checks = [check for check in checks if check.parent]
    annotated_df, *orphan_key_dfs = run_concurrently(
        rows.sparkSession,
        partial(_number_duplicates, rows),
        *(
            partial(
                _find_orphan_keys, rows, fk_check.column, valid_parents[fk_check.parent]
            )
            for fk_check in fk_checks
        ),
    )
    is_duplicate = f"copy_no > 1 AND {rows.columns[0]} IS NOT NULL"
    for fk_check, orphan_keys in zip(fk_checks, orphan_key_dfs):
        # A duplicate's parent is irrelevant, so join duplicates on `copy_no` to avoid skew from heavily repeated rows.
        join_key = f"IF({is_duplicate}, string(copy_no), {fk_check.column})"
        annotated_df = annotated_df.join(
            orphan_keys, F.expr(f"{join_key} = lost_{fk_check.column}"), "left"
        )
    violations = {
        "repeated_key": [is_duplicate],
        "missing_value": [
            check.suspect for check in checks if check.name == "not_null"
        ],
        "stray_value": [
            check.suspect for check in checks if check.name == "accepted_values"
        ],
        "no_parent": [f"lost_{fk_check.column} IS NOT NULL" for fk_check in fk_checks],
    }
    cases = " ".join(
        f"WHEN {cond} THEN '{reason}'"
        for reason, conditions in violations.items()
        for cond in conditions
    )
    return annotated_df.selectExpr(*rows.columns, f"CASE {cases} END AS reason")


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Add `copy_no`, a 1-based row number within each non-null key, ordered by the remaining columns."""
    key, *other_cols = rows.columns
    # Hashes are smaller than keys. A unique row whose hash collides with a duplicate key is also sorted, and gets 1.
    duplicate_hashes = materialize(
        check_unique(rows, key).selectExpr(f"hash({key}) AS _repeated")
    )
    hash_matches = F.expr(f"hash({key}) = _repeated")
    candidates = OrderedGroups.of(
        materialize(rows.join(duplicate_hashes, hash_matches, "left_semi")),
        key,
        other_cols,
    )
    unique_df = rows.join(duplicate_hashes, hash_matches, "left_anti").selectExpr(
        "*", "1L AS copy_no"
    )
    return unique_df.unionByName(candidates.with_running(copy_no=("sum", "1")).rows())


def _find_orphan_keys(rows: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return the distinct non-null values of `column` with no matching key in `parent`, as `lost_<column>`."""
    orphan_keys = check_relationship(
        rows.select(column).distinct(), column, parent, parent.columns[0]
    )
    return materialize(orphan_keys.toDF(f"lost_{column}"))
