"""Star schema definitions: dimension and fact tables and their source mappings."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from starward.functions.dates import parse_clock
from starward.functions.money import MONEY_TYPE
from starward.functions.text import truncate_text, full_name
from starward.operators.integrity import Constraints, any_null_sql
from starward.plans.warehouse.calendar import DIM_DATES
from starward.sources.schemas import id_column, value_columns
from starward.sources.stored import TableSpec

# Schema of the quarantine entry for a rejected source row.
QUARANTINE_COLUMNS = {
    "run_date": "date",
    "source_id": "bigint",
    "reason": "string",
    "record": "string",
}

_SCD2_COLUMNS = {"start_date": "date", "end_date": "date", "is_current": "int"}


def source_record(source_table: str) -> Column:
    """Serialize a source row's value columns as JSON."""
    return expr(f"to_json(struct({', '.join(value_columns(source_table))}))")


def quarantine_entry(source_table: str, run_date: date) -> Column:
    """Build the `QUARANTINE_COLUMNS` struct from a row's source id, `reason` and `record`."""
    lineage_sql = (
        f"DATE '{run_date}' AS run_date, {id_column(source_table)} AS source_id"
    )
    return expr(f"struct({lineage_sql}, reason, record)")


@dataclass(frozen=True)
class Attribute:
    """A required dimension column, read from the source column of the same name unless derived."""

    name: str
    kind: str = "string"
    width: int | None = None
    derive: Callable[[], Column] | None = None

    def source_value(self) -> Column:
        """Return the source or derived value without truncation."""
        return self.derive() if self.derive else col(self.name)

    def stored_value(self) -> Column:
        """Return the value to store and compare, truncated to `width` if set."""
        return (
            truncate_text(self.source_value(), self.width)
            if self.width
            else self.source_value()
        )


@dataclass(frozen=True)
class Dimension:
    """A dimension loaded from one source table: SCD Type 2 if `keeps_history`, else Type 1."""

    member: str
    source: str
    attributes: tuple[Attribute, ...]
    keeps_history: bool = False

    @property
    def name(self) -> str:
        """The name of the table and of the step that syncs it."""
        return f"dim_{self.member}s"

    @property
    def id(self) -> str:
        """The source's id column (the natural key)."""
        return id_column(self.source)

    @property
    def key(self) -> str:
        """The surrogate key column."""
        return f"{self.member}_key"

    @property
    def attribute_names(self) -> list[str]:
        """The columns tracked for changes."""
        return [attribute.name for attribute in self.attributes]

    @property
    def spec(self) -> TableSpec:
        """The table spec. Expired versions get their own partition, so syncs never rewrite them."""
        attribute_types = {
            attribute.name: attribute.kind for attribute in self.attributes
        }
        columns = {self.key: "bigint", self.id: "bigint", **attribute_types}
        if not self.keeps_history:
            return TableSpec(self.name, columns, reject_columns=QUARANTINE_COLUMNS)
        columns |= _SCD2_COLUMNS
        return TableSpec(
            self.name,
            columns,
            "is_current",
            gather=False,
            reject_columns=QUARANTINE_COLUMNS,
        )

    @property
    def constraints(self) -> Constraints:
        """Unique keys, non-null keys and attributes, and at most one current row per member."""
        violation_conditions = {
            "a missing value": any_null_sql([self.key, self.id, *self.attribute_names])
        }
        current_id = self.id
        if self.keeps_history:
            violation_conditions["a wrong is_current"] = (
                "NOT is_current <=> if(end_date IS NULL, 1, 0)"
            )
            current_id = f"if(is_current = 1, {self.id}, NULL)"
        return Constraints(
            {self.key: self.key, self.id: current_id}, violation_conditions
        )

    def conform(self, source_df: DataFrame) -> DataFrame:
        """Convert source attributes to their stored form and add an `is_complete` flag."""
        values = {
            attribute.name: attribute.stored_value() for attribute in self.attributes
        }
        is_complete = ~expr(any_null_sql(self.attribute_names))
        return source_df.withColumns(values).withColumn("is_complete", is_complete)

    def members(self, source_df: DataFrame) -> DataFrame:
        """Return the rows an initial load would produce, using source ids as surrogate keys."""
        complete_df = self.conform(source_df).filter("is_complete")
        return complete_df.selectExpr(
            f"{self.id} AS {self.key}", self.id, *self.attribute_names
        )


@dataclass(frozen=True)
class Fact:
    """A fact table with one row per source id: a date, a key per dimension and one measure."""

    source: str
    dimensions: tuple[Dimension, ...]
    measure: str
    measure_kind: str

    @property
    def name(self) -> str:
        """The name of the table and of the step that syncs it."""
        return f"fact_{self.source}"

    @property
    def id(self) -> str:
        """The source's id column."""
        return id_column(self.source)

    @property
    def keys(self) -> list[str]:
        """The foreign key columns, excluding `date_key`."""
        return [dimension.key for dimension in self.dimensions]

    @property
    def join_order(self) -> list[Dimension]:
        """Dimensions that may be too large to broadcast are joined first, while rows are narrow."""
        return sorted(self.dimensions, key=lambda dim: dim not in (PATIENTS, DOCTORS))

    @property
    def sources(self) -> list[str]:
        """The source tables for the fact table and its dimensions."""
        return [self.source, *(dimension.source for dimension in self.dimensions)]

    @property
    def steps(self) -> list[str]:
        """The sync steps needed to load the fact table, dimensions first."""
        return [
            DIM_DATES.name,
            *(dimension.name for dimension in self.dimensions),
            self.name,
        ]

    @property
    def spec(self) -> TableSpec:
        """The table spec, partitioned by month."""
        columns = {
            self.id: "bigint",
            "date_key": "int",
            **dict.fromkeys(self.keys, "bigint"),
            self.measure: self.measure_kind,
            "inserted_on": "date",
            "month_id": "int",
        }
        return TableSpec(
            self.name,
            columns,
            "month_id",
            reject_columns=QUARANTINE_COLUMNS,
            row_id=self.id,
        )

    def constraints(self, dimensions: Mapping[str, DataFrame]) -> Constraints:
        """Return constraints requiring unique ids, no nulls and foreign keys in `dimensions`."""
        violation_conditions = {
            "a missing value": any_null_sql(list(self.spec.columns))
        }
        return Constraints({self.id: self.id}, violation_conditions, dimensions)


_FULL_NAME = Attribute("full_name", width=100, derive=full_name)
_LOCATION_ATTRIBUTES = (
    Attribute("city", width=100),
    Attribute("state_code", width=100),
)
_SHORT_ZIP = Attribute("zip_code", width=5)

PATIENTS = Dimension(
    "patient",
    "patients",
    (_FULL_NAME, *_LOCATION_ATTRIBUTES, Attribute("zip_code", "int")),
    keeps_history=True,
)
PROCEDURES = Dimension(
    "procedure",
    "procedure_catalog",
    (
        Attribute("procedure_name", width=100),
        Attribute("procedure_desc", width=1000),
        Attribute("charge", MONEY_TYPE),
    ),
)
CLINICS = Dimension(
    "clinic",
    "clinics",
    (Attribute("clinic_name", width=100), *_LOCATION_ATTRIBUTES, _SHORT_ZIP),
)
SHIFTS = Dimension(
    "shift",
    "shifts",
    (
        Attribute("start_second", "int", derive=partial(parse_clock, "shift_start")),
        Attribute("end_second", "int", derive=partial(parse_clock, "shift_end")),
    ),
)
DOCTORS = Dimension(
    "doctor",
    "doctors",
    (_FULL_NAME, Attribute("email", width=100), *_LOCATION_ATTRIBUTES, _SHORT_ZIP),
)

DOCTOR_SHIFTS = Fact("doctor_shifts", (CLINICS, SHIFTS, DOCTORS), "hours_worked", "int")
VISITS = Fact("visits", (CLINICS, PATIENTS, DOCTORS, PROCEDURES), "charge", MONEY_TYPE)

DIMENSIONS = (PATIENTS, PROCEDURES, CLINICS, SHIFTS, DOCTORS)
FACTS = (DOCTOR_SHIFTS, VISITS)

# The steps of a load, in the order in which they are numbered and logged.
STEPS = tuple(table.name for table in (DIM_DATES, *DIMENSIONS, *FACTS))
