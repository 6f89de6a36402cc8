"""Sandbox for user-supplied SQL, restricted to a single read-only query over the bound tables."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from itertools import batched

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vaultwright.functions.sql import quoted

_SANDBOX_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
}

# Plan node types that run a script or call JVM methods via reflection.
_FORBIDDEN_NODES = ("ScriptTransformation", "CallMethodViaReflection", "TryReflect")
_STRING_OR_COMMENT_PATTERN = (
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/"""
)


class RejectedStatementError(ValueError):
    """A statement is not a single valid read-only query over the bound tables."""


class Sandbox:
    """Resolves statements in an isolated Spark session where ``tables`` are the only views.

    ``tables`` is keyed by qualified name parts; statements may omit the qualifiers.
    """

    def __init__(
        self, spark: SparkSession, tables: Mapping[tuple[str, ...], DataFrame]
    ) -> None:
        self._spark = spark
        self._names = list(tables)
        self._session = spark.newSession()
        conf_overrides = dict(
            spark.conf.getAll.items() - self._session.conf.getAll.items()
        )
        for name, value in (conf_overrides | _SANDBOX_SETTINGS).items():
            if self._session.conf.isModifiable(name):
                self._session.conf.set(name, value)
        for name, df in tables.items():
            _rebind_to_session(df, self._session).createTempView(quoted(name[-1]))

    def query(
        self, statement: str, params: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Validate a query and return its lazy result. ``:name`` parameters are bound as literals, never as SQL."""
        statement = self._unqualified(statement)
        params = dict(params or {})
        try:
            # ``spark.sql`` runs commands eagerly. DESCRIBE QUERY accepts only queries and does not execute them.
            self._session.sql(f"DESCRIBE QUERY {statement}", params)
            result_df = self._session.sql(statement, params)
        except AnalysisException as error:
            raise RejectedStatementError(
                f"not a valid query: {error.getMessage()}"
            ) from error
        if violation := next(_find_sandbox_violations(result_df), None):
            raise RejectedStatementError(
                f"the query reaches beyond its tables: {violation}"
            )
        return _rebind_to_session(result_df, self._spark)

    def _unqualified(self, statement: str) -> str:
        """Strip qualifiers from bound table names, since temp views do not belong to a database or schema.

        String literals and comments are left unchanged.
        """
        for *qualifiers, table in self._names:
            prefix = "".join(rf"(?:`?{re.escape(part)}`?\.)?" for part in qualifiers)
            pattern = rf"({_STRING_OR_COMMENT_PATTERN})|(?<![\w.`]){prefix}(?=`?{re.escape(table)}\b)"
            statement = re.sub(
                pattern, r"\1", statement, flags=re.IGNORECASE | re.DOTALL
            )
        return statement


def _find_sandbox_violations(df: DataFrame) -> Iterator[str]:
    """Yield the forbidden node types and catalog table names in the analyzed plan and its subqueries."""
    nodes: list[dict] = []
    json.loads(
        df._jdf.queryExecution().analyzed().toJSON(),
        object_hook=lambda node: nodes.append(node) or node,
    )
    for node in nodes:
        node_type = node.get("class", "").rpartition(".")[2]
        if node_type in _FORBIDDEN_NODES:
            yield node_type
        elif node_type == "SubqueryAlias" and (
            qualifier := node["identifier"]["qualifier"]
        ):
            if qualifier != "[global_temp]" or not node["identifier"][
                "name"
            ].startswith("bound_"):
                yield node["identifier"]["name"]


def _rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind a DataFrame's plan to another session through a global temp view.

    Views require unique column names, so columns are temporarily renamed by position.
    """
    view_name = f"bound_{uuid.uuid4().hex}"
    renamed_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    # Dropping a view also uncaches its plan; the no-op filter keeps that plan distinct from the caller's.
    renamed_df.where("true").createGlobalTempView(view_name)
    try:
        return session.table(f"global_temp.{view_name}").toDF(*df.columns)
    finally:
        session.catalog.dropGlobalTempView(view_name)


def paginate_distinct_statements(
    df: DataFrame, page_size: int
) -> Iterator[tuple[str, ...]]:
    """Return the distinct non-null ``sql_text`` values in pages of up to ``page_size``."""
    distinct_rows = df.select("sql_text").dropna().distinct().toLocalIterator()
    return batched((row.sql_text for row in distinct_rows), page_size)
