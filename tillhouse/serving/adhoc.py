"""Ad-hoc SQL queries, restricted to a single read-only statement against the warehouse.

Spark's parser determines the statement type, and its analyzer resolves the relations and functions used, so comments,
literals and dynamic identifiers need no special handling. Untrusted callers still need read-only credentials.
"""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.star import Star
from tillhouse.serving.catalog import RELATIONS, relation, relation_names

DEFAULT_MAX_ROWS = 100

# Plan nodes that execute external code, and nodes that produce rows without scanning a data source.
_CODE_EXECUTION_NODES = {
    "CallMethodViaReflection",
    "TryReflect",
    "ScriptTransformation",
}
_NON_SCAN_NODES = {
    "CTERelationRef",
    "LocalRelation",
    "OneRowRelation",
    "Range",
    "ResolvedInlineTable",
    "UnionLoopRef",
}

# Prefix of the temp views that PySpark creates for DataFrames passed to `spark.sql`.
_DATAFRAME_VIEW_PREFIX = "_pyspark_"

_TRAILING_SEMICOLON = re.compile(
    r";(?=(?:[\s;]|--[^\n]*+|(?>/\*.*?\*/))*+\Z)", re.DOTALL
)


class RejectedStatementError(ValueError):
    """Raised when a statement is not exactly one read-only query against the warehouse."""


def select(
    spark: SparkSession,
    statement: str,
    star: Star | None = None,
    max_rows: int | None = DEFAULT_MAX_ROWS,
) -> DataFrame:
    """Run a single query against the warehouse's tables and views. Reads of files or other tables are rejected.

    Names resolve to the relations of `star`, or to the published relations if it is omitted. A query without a
    top-level LIMIT returns its first `max_rows` rows, after any sorting; a LIMIT in a subquery does not lift this cap.
    """
    query, plan = _parse_statement(spark, statement)
    tokens = set(re.findall(r"\w+", query.lower()))
    relations = (
        {name: relation(star, name) for name in relation_names(star) if name in tokens}
        if star
        else {}
    )
    if relations:
        # Bind the names as CTEs to avoid overwriting the session's views.
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in relations)
        query = f"WITH {ctes} (\n" + query.replace("{", "{{").replace("}", "}}") + "\n)"
    result_df = spark.sql(query, **relations)
    _validate_plan(result_df._jdf.queryExecution().analyzed())
    return (
        result_df
        if max_rows is None or _has_top_level_limit(plan)
        else result_df.limit(max_rows)
    )


def _parse_statement(spark: SparkSession, statement: str) -> tuple[str, JavaObject]:
    """Return the query without its trailing semicolon, and its parsed plan.

    Parsing executes nothing, whereas `spark.sql` runs commands eagerly.
    """
    if not statement.replace(";", "").strip():
        raise RejectedStatementError("The statement is empty.")
    parser = spark._jsparkSession.sessionState().sqlParser()
    last_error = None
    for query in (
        statement,
        *(
            statement[: match.start()]
            for match in _TRAILING_SEMICOLON.finditer(statement)
        ),
    ):
        try:
            return query, parser.parseQuery(query)
        except ParseException as error:
            last_error = error
    raise RejectedStatementError(
        f"Only a single read-only query is accepted: {last_error.getMessage()}"
    ) from last_error


def _has_top_level_limit(plan: JavaObject) -> bool:
    """Check for a LIMIT by following unary nodes from the plan root, stopping at a subquery, join or union."""
    while (node_name := plan.nodeName()) not in ("GlobalLimit", "LimitAll"):
        children = _seq_to_list(plan.children())
        if node_name == "SubqueryAlias" or len(children) != 1:
            return False
        (plan,) = children
    return True


def _validate_plan(plan: JavaObject) -> None:
    """Reject an analyzed plan that executes external code or reads outside the warehouse.

    The traversal covers expressions and subqueries, and stops at warehouse relations.
    """
    plans, expressions = [plan], []
    while plans or expressions:
        node = (expressions or plans)[-1]
        if (node_name := node.nodeName()) in _CODE_EXECUTION_NODES:
            raise RejectedStatementError(
                "A query may not run scripts or call JVM methods."
            )
        children = _seq_to_list(node.children())
        if expressions:
            expressions[-1:] = children
        elif node_name == "View" and _is_allowed_view(node.desc().identifier().table()):
            plans.pop()
        elif node_name in _NON_SCAN_NODES or children and node_name != "View":
            plans[-1:] = children + _seq_to_list(node.subqueries())
            expressions = _seq_to_list(node.expressions())
        else:
            raise RejectedStatementError(
                "A query may read only the warehouse's tables and views."
            )


def _is_allowed_view(view_name: str) -> bool:
    return view_name.lower() in RELATIONS or view_name.startswith(
        _DATAFRAME_VIEW_PREFIX
    )


def _seq_to_list(scala_seq: JavaObject) -> list[JavaObject]:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]
