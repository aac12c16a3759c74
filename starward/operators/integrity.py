"""Database-style constraints as queries: uniqueness, not-null and referential integrity checks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starward.sources.frames import union_by_name


class IntegrityError(Exception):
    """Raised when rows violate a constraint of their target table."""


class RowsInUseError(IntegrityError):
    """Raised when rows can't be deleted because other rows reference them."""

    def __init__(self, count: int):
        super().__init__(f"the source has lost {count} rows that facts use")
        self.count = count


def any_null_sql(columns: Sequence[str]) -> str:
    """Return a SQL predicate that is true if any of the columns is null."""
    return " OR ".join(f"{name} IS NULL" for name in columns)


def disagrees(column: str) -> Column:
    """Return an aggregate that is true if `column` has multiple distinct values, counting null."""
    return expr(
        f"NOT min({column}) <=> max({column}) OR count({column}) NOT IN (0, count(*))"
    )


def _unpivot_ids(
    df: DataFrame, label_col: str, id_exprs: Mapping[str, str], *keep_cols: str
) -> DataFrame:
    """Unpivot named SQL expressions into `label_col` (name) and `id` (value), dropping null ids."""
    structs = ", ".join(
        f"struct('{name}' AS {label_col}, {sql} AS id)"
        for name, sql in id_exprs.items()
    )
    return df.selectExpr(*keep_cols, f"inline(array({structs}))").filter(
        "id IS NOT NULL"
    )


def count_rows_by_id(
    df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `row_count` per `column_name` and non-null `id` in a single scan."""
    ids_df = _unpivot_ids(df, "column_name", {name: name for name in columns}, "*")
    return ids_df.groupBy("column_name", "id").agg(
        expr("count(*) AS row_count"), *aggregates
    )


def find_orphaned_ids(df: DataFrame, references: Mapping[str, DataFrame]) -> DataFrame:
    """Find orphaned foreign keys in `df`; `references` maps each column to its parent table.

    Ids are aggregated before the join, so a hot key costs no more than any other.
    """
    return unknown_ids(count_rows_by_id(df, list(references)), references)


def unknown_ids(counts_df: DataFrame, references: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `count_rows_by_id` rows whose `id` is not in their column's parent table."""
    parent_ids_df = union_by_name(
        parent_df.selectExpr(f"'{name}' AS column_name", f"{name} AS id")
        for name, parent_df in references.items()
    )
    return counts_df.join(parent_ids_df, ["column_name", "id"], "left_anti")


@dataclass(frozen=True)
class Constraints:
    """A table's constraints, all validated in a single scan.

    Attributes:
        unique: Named integer SQL expressions whose non-null values must be unique.
        forbidden: Named SQL predicates that no row may satisfy.
        references: Foreign key columns, each mapped to a parent table with a column of that name.
    """

    unique: Mapping[str, str] = field(default_factory=dict)
    forbidden: Mapping[str, str] = field(default_factory=dict)
    references: Mapping[str, DataFrame] = field(default_factory=dict)

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each violated `rule`, with the number of violating rows as `offenders`."""
        rule_exprs = {f"a repeated {name}": sql for name, sql in self.unique.items()}
        rule_exprs |= {
            name: f"if({sql}, 0L, NULL)" for name, sql in self.forbidden.items()
        }
        rule_exprs |= {f"an unknown {name}": name for name in self.references}
        used_ids_df = _unpivot_ids(df, "rule", rule_exprs).selectExpr(
            "rule", "id", "1 AS used", "0 AS known"
        )
        parent_id_dfs = (
            parent_df.selectExpr(
                f"'an unknown {name}' AS rule", f"{name} AS id", "1 AS known"
            )
            for name, parent_df in self.references.items()
        )
        return (
            union_by_name([used_ids_df, *parent_id_dfs])
            .groupBy("rule", "id")
            .agg(expr("count(used) AS uses"), expr("max(known) AS known"))
            .filter("if(startswith(rule, 'a repeated '), uses > 1, known = 0)")
            .groupBy("rule")
            .agg(expr("sum(uses) AS offenders"))
        )

    def enforce(self, df: DataFrame) -> None:
        """Raise `IntegrityError` listing every constraint that `df` violates, if any."""
        if violations := sorted(self.violations(df).collect()):
            raise IntegrityError(
                ", ".join(f"{count} rows have {rule}" for rule, count in violations)
            )
