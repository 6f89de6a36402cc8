"""A semantic model: logical tables whose fields are SQL expressions over a base table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from graphlib import CycleError, TopologicalSorter
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path

import yaml
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull
from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

TIME_DIMENSION = "time_dimension"
DIMENSION = "dimension"
MEASURE = "measure"
FILTER = "filter"

# Example models bundled with this package.
REVENUE_MODEL, ORDERS_MODEL = (
    resources.files(__package__) / f"{name}.yaml" for name in ("revenue", "orders")
)

AGGREGATIONS = {
    "sum": "sum({})",
    "min": "min({})",
    "max": "max({})",
    "avg": "avg({})",
    "count": "count({})",
    "count_distinct": "count(DISTINCT {})",
}

# Warehouse type names that map to a family of Spark types. Any other name is parsed as Spark DDL.
_TYPE_FAMILIES = {
    "varchar": StringType,
    "text": StringType,
    "number": NumericType,
    "timestamp": (TimestampType, TimestampNTZType),
}


class ModelError(ValueError):
    """The model is inconsistent or incompatible with its base table."""


class UnknownNameError(ModelError):
    """A request references a name that is not defined in the model."""


class AmbiguousNameError(ModelError):
    """A requested name or synonym matches multiple fields."""


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    expr: str
    data_type: str
    synonyms: tuple[str, ...] = ()
    aggregation: str = "sum"

    def __post_init__(self) -> None:
        if self.aggregation not in AGGREGATIONS:
            raise ModelError(f"{self.name}: unknown aggregation {self.aggregation!r}")

    def aggregate(self, value_sql: str) -> str:
        """Return SQL that applies the default aggregation to ``value_sql``."""
        return AGGREGATIONS[self.aggregation].format(value_sql)

    def check(self, base_df: DataFrame) -> None:
        """Validate that the expression produces one value of the declared type per base row."""
        type_family = _TYPE_FAMILIES.get(self.data_type.lower())
        try:
            column = F.expr(self.expr)
            # The filter makes Spark reject aggregate, window and generator expressions.
            actual_type = (
                base_df.where(isnull(column)).select(column).schema[0].dataType
            )
            type_matches = (
                isinstance(actual_type, type_family)
                if type_family
                else actual_type == DataType.fromDDL(self.data_type)
            )
        except AnalysisException as error:
            raise ModelError(
                f"{self.name} does not fit the base table: {error.getMessage()}"
            ) from error
        if not type_matches:
            raise ModelError(
                f"{self.name} is declared {self.data_type} but is {actual_type.simpleString()}"
            )


@dataclass(frozen=True)
class LogicalTable:
    """Fields defined over a base table. ``base_table`` holds its qualified name parts, database first."""

    name: str
    base_table: tuple[str, ...]
    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        _require_distinct(
            f"fields of {self.name}", (field.name for field in self.fields)
        )

    def of_kind(self, *kinds: str) -> list[Field]:
        return [field for field in self.fields if field.kind in kinds]

    def resolve(self, name: str, *kinds: str) -> Field:
        """Resolve a name or synonym to exactly one field of the given kinds."""
        matches = [
            field
            for field in self.of_kind(*kinds)
            if name in (field.name, *field.synonyms)
        ]
        if not matches:
            raise UnknownNameError(
                f"{self.name} has no {' or '.join(kinds)} called {name!r}"
            )
        if len(matches) > 1:
            raise AmbiguousNameError(
                f"{name!r} can mean {' or '.join(field.name for field in matches)}"
            )
        return matches[0]

    def extended(self, *fields: Field) -> LogicalTable:
        return replace(self, fields=self.fields + fields)

    def expose(self, base_df: DataFrame) -> DataFrame:
        """Validate the fields and select only the declared dimensions and measures, without aggregating."""
        for field in self.fields:
            field.check(base_df)
        output_fields = [
            field
            for kind in (TIME_DIMENSION, DIMENSION, MEASURE)
            for field in self.of_kind(kind)
        ]
        return base_df.select(
            *(F.expr(field.expr).alias(field.name) for field in output_fields)
        )


@dataclass(frozen=True)
class VerifiedQuery:
    name: str
    question: str
    sql: str


@dataclass(frozen=True)
class Relationship:
    """A many-to-one relationship. ``keys`` maps the base table join keys of ``many`` to those of ``one``."""

    many: str
    one: str
    keys: Mapping[str, str]


@dataclass(frozen=True)
class SemanticModel:
    name: str
    tables: tuple[LogicalTable, ...]
    verified_queries: tuple[VerifiedQuery, ...] = ()
    relationships: tuple[Relationship, ...] = ()

    def __post_init__(self) -> None:
        _require_distinct("tables", (table.name for table in self.tables))
        _require_distinct(
            "verified queries", (query.name for query in self.verified_queries)
        )
        sorter = TopologicalSorter()
        for relationship in self.relationships:
            sorter.add(
                self.table(relationship.many).name, self.table(relationship.one).name
            )
        try:
            sorter.prepare()
        except CycleError as error:
            raise ModelError(
                f"the relationships run in a circle: {', '.join(error.args[1])}"
            ) from error

    def merged(self, other: SemanticModel) -> SemanticModel:
        """Return a model combining the tables, verified queries and relationships of both models."""
        return SemanticModel(
            f"{self.name} and {other.name}",
            self.tables + other.tables,
            self.verified_queries + other.verified_queries,
            self.relationships + other.relationships,
        )

    def reachable_from(self, table: str) -> set[str]:
        """Return the names of ``table`` and all tables it references, directly or transitively."""
        return {table}.union(
            *(self.reachable_from(r.one) for r in self.relationships if r.many == table)
        )

    def resolve(self, name: str, *kinds: str) -> tuple[LogicalTable, Field]:
        """Resolve a name or synonym across all tables to exactly one ``(table, field)`` of the given kinds."""
        candidates = [
            (table, field) for table in self.tables for field in table.of_kind(*kinds)
        ]
        matches = [
            (table, field)
            for table, field in candidates
            if name in (field.name, *field.synonyms)
        ]
        if not matches:
            raise UnknownNameError(
                f"{self.name} has no {' or '.join(kinds)} called {name!r}"
            )
        if len(matches) > 1:
            raise AmbiguousNameError(
                f"{name!r} can mean {' or '.join(f'{t.name}.{f.name}' for t, f in matches)}"
            )
        return matches[0]

    def table(self, name: str | None = None) -> LogicalTable:
        """Look up a table by name. The name is optional for single-table models."""
        matches = [table for table in self.tables if name in (None, table.name)]
        if len(matches) != 1:
            raise UnknownNameError(
                f"{name!r} is none of {', '.join(t.name for t in self.tables)}"
            )
        return matches[0]

    def verified_query(self, name_or_question: str) -> VerifiedQuery:
        for query in self.verified_queries:
            if name_or_question in (query.name, query.question):
                return query
        raise UnknownNameError(
            f"{self.name} has no verified query for {name_or_question!r}"
        )


def _require_distinct(label: str, names: Iterable[str]) -> None:
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ModelError(f"repeated names among the {label}: {', '.join(duplicates)}")


def load_model(path: str | Traversable | None = None) -> SemanticModel:
    """Load a model from a YAML file, defaulting to the bundled revenue model."""
    source = Path(path) if isinstance(path, str) else path or REVENUE_MODEL
    document = yaml.safe_load(source.read_text(encoding="utf-8"))
    try:
        return SemanticModel(
            document["name"],
            tuple(map(_parse_logical_table, document["tables"])),
            tuple(
                VerifiedQuery(query["name"], query["question"], query["sql"])
                for query in document.get("verified_queries") or ()
            ),
            tuple(
                Relationship(r["many"], r["one"], r["keys"])
                for r in document.get("relationships") or ()
            ),
        )
    except KeyError as error:
        raise ModelError(f"{source}: an entry lacks the key {error}") from error


def _parse_logical_table(entry: Mapping) -> LogicalTable:
    base_table = entry["base_table"]
    fields = tuple(
        Field(
            field["name"],
            kind,
            str(field["expr"]),
            "boolean" if kind == FILTER else field["data_type"],
            tuple(field.get("synonyms") or ()),
            field.get("default_aggregation", "sum"),
        )
        for kind in (TIME_DIMENSION, DIMENSION, MEASURE, FILTER)
        for field in entry.get(f"{kind}s") or ()
    )
    qualifiers = [
        base_table[part] for part in ("database", "schema") if part in base_table
    ]
    return LogicalTable(entry["name"], (*qualifiers, base_table["table"]), fields)
