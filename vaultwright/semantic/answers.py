"""Answer free-text questions with result tables or suggested questions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    sha2,
    when,
)
from pyspark.sql.types import DateType, IntegralType

from vaultwright.functions.sql import quoted
from vaultwright.operators.joins import look_up
from vaultwright.operators.sets import union_by_name
from vaultwright.semantic import cube, wording
from vaultwright.semantic.metrics import build_label
from vaultwright.semantic.model import DIMENSION, MEASURE, SemanticModel
from vaultwright.semantic.question_log import match_verified
from vaultwright.semantic.statements import Sandbox
from vaultwright.semantic.translation import parse_questions
from vaultwright.semantic.views import View, build_view
from vaultwright.sources.inputs import empty_table, literal_table
from vaultwright.sources.scratch import checkpoint

_RESULT_SCHEMA = "sql_text string, period_start date, label string, value decimal(38,2)"


class Answers(NamedTuple):
    """Replies and their query results. Questions with the same SQL statement share one copy of its result.

    ``replies`` has one row per question: its ``outcome`` (answered, no_data or not_understood), a
    plain-language interpretation in ``reading``, and its ``sql_text`` or ``suggestions``. ``results`` has
    the rows for each ``sql_text``: ``period_start`` and ``label``, if requested, and the measure's ``value``.
    """

    replies: DataFrame
    results: DataFrame

    def with_results(self) -> DataFrame:
        """Left join the replies to their result rows. A reply with no results appears once."""
        columns = (
            "question_id",
            "outcome",
            *self.results.columns,
            "suggestions",
            "reading",
        )
        return self.replies.join(self.results, "sql_text", "left").select(*columns)


def generate_answers(
    questions_df: DataFrame, model: SemanticModel, sandbox: Sandbox
) -> Answers:
    """Answer each (``question_id``, ``prompt``) row independently.

    A verified question runs its verified query. All others are parsed against the model and answered
    from a single shared scan of each table, plus a second scan if a distinct count is requested from it.
    """
    spark = questions_df.sparkSession
    hashed_questions_df = questions_df.select(
        "question_id", "prompt", sha2("prompt", 256).alias("prompt_id")
    )
    prompts_df = checkpoint(
        _with_verified_sql(
            hashed_questions_df.select("prompt_id", "prompt").distinct(), model
        )
    )
    statements = {
        statement for (statement,) in prompts_df.select("sql_text").distinct().collect()
    }
    interpretation_dfs = [prompts_df.where("sql_text IS NOT NULL").drop("prompt")]
    results = [
        empty_table(spark, _RESULT_SCHEMA),
        *(_run_verified_query(sandbox, sql_text) for sql_text in statements - {None}),
    ]

    views = [
        build_view(model, table) for table in model.tables if table.of_kind(MEASURE)
    ]
    if views and None in statements:
        interpretation_df, result_df = _parse_and_evaluate(
            prompts_df.where("sql_text IS NULL"), views, sandbox
        )
        interpretation_dfs.append(interpretation_df)
        results.append(result_df)

    results = checkpoint(
        union_by_name(
            df.withColumn("value", col("value").try_cast("decimal(38,2)"))
            for df in results
        )
    )
    nonempty_queries_df = results.selectExpr("sql_text", "true AS has_rows").distinct()
    replies_df = look_up(
        hashed_questions_df,
        look_up(union_by_name(interpretation_dfs), nonempty_queries_df, ["sql_text"]),
        ["prompt_id"],
    ).select(
        "question_id",
        expr(
            """CASE WHEN has_rows THEN 'answered' WHEN sql_text IS NULL THEN 'not_understood'
                    ELSE 'no_data' END AS outcome"""
        ),
        coalesce(
            "reading",
            lit("The question has no single reading in the terms of the model."),
        ).alias("reading"),
        "sql_text",
        when(isnull("sql_text"), lit(suggestions(model)))
        .cast("array<string>")
        .alias("suggestions"),
    )
    return Answers(replies_df, results)


def suggestions(model: SemanticModel) -> list[str]:
    """List questions the model can answer: verified questions, then examples for each unambiguously named measure."""
    measures = [
        (table, measure) for table in model.tables for measure in table.of_kind(MEASURE)
    ]
    name_counts = Counter(
        name for _, measure in measures for name in (measure.name, *measure.synonyms)
    )
    questions = [query.question for query in model.verified_queries]
    for table, measure in measures:
        if name_counts[measure.name] == 1:
            questions.append(f"total {measure.name}")
            questions += [
                f"{measure.name} by {field.name}" for field in table.of_kind(DIMENSION)
            ]
    return questions


def _with_verified_sql(prompts_df: DataFrame, model: SemanticModel) -> DataFrame:
    """Add ``sql_text`` and ``reading`` to the prompts that match a verified question."""
    verified_df = literal_table(
        prompts_df.sparkSession,
        map(asdict, model.verified_queries),
        "name string, question string, sql string",
    ).selectExpr(
        "name AS verified_query",
        "sql AS sql_text",
        "'The verified question: ' || question AS reading",
    )
    matches_df = (
        match_verified(prompts_df.withColumnRenamed("prompt_id", "question_id"), model)
        .groupBy(expr("question_id AS prompt_id"))
        .agg(
            expr(
                "min_by(verified_query, (match_kind, verified_query)) AS verified_query"
            )
        )
    )
    return prompts_df.join(
        matches_df.join(verified_df, "verified_query").drop("verified_query"),
        "prompt_id",
        "left",
    )


def _run_verified_query(sandbox: Sandbox, statement: str) -> DataFrame:
    """Run a verified query and map its output to the standard result columns.

    The last column becomes ``value``. Of the others, the first that is a date or an integer named
    ``year`` provides ``period_start``, and the rest form the ``label``.
    """
    result_df = sandbox.query(statement)
    *group_fields, measure_field = result_df.schema.fields
    period_start_exprs = {}
    for field in group_fields:
        if isinstance(field.dataType, DateType):
            period_start_exprs[field.name] = quoted(field.name)
        elif field.name.lower() == "year" and isinstance(field.dataType, IntegralType):
            period_start_exprs[field.name] = f"make_date({quoted(field.name)}, 1, 1)"
    period_column, period_start_expr = next(
        iter(period_start_exprs.items()), (None, "date(NULL)")
    )
    return result_df.select(
        lit(statement).alias("sql_text"),
        expr(period_start_expr).alias("period_start"),
        build_label(
            [field.name for field in group_fields if field.name != period_column]
        ).alias("label"),
        col(quoted(measure_field.name)).alias("value"),
    )


def _parse_and_evaluate(
    prompts_df: DataFrame, views: list[View], sandbox: Sandbox
) -> tuple[DataFrame, DataFrame]:
    cube_df = checkpoint(
        union_by_name(
            cube.build_cube(view.table, sandbox.query(view.sql)) for view in views
        )
    )
    requests_df = checkpoint(
        parse_questions(
            prompts_df,
            [view.table for view in views],
            cube.get_dimension_values(cube_df),
        )
    )
    rendered_df = checkpoint(
        requests_df.select(
            "prompt_id",
            "request",
            wording.lookup_measure_attribute(
                views, lambda measure: measure.aggregation
            ).alias("aggregation"),
            wording.render_sql(views).alias("sql_text"),
            concat_ws(" ", wording.render_description(views), "assumed").alias(
                "reading"
            ),
        )
    )
    distinct_requests_df = rendered_df.select(
        "sql_text", "request", "aggregation"
    ).distinct()
    cube_df = union_by_name(
        [cube_df, *_get_requested_members(distinct_requests_df, views, sandbox)]
    )
    return rendered_df.select("prompt_id", "sql_text", "reading"), cube.results(
        distinct_requests_df, cube_df
    )


def _get_requested_members(
    requests_df: DataFrame, views: list[View], sandbox: Sandbox
) -> Iterator[DataFrame]:
    """Yield member rows only for requested distinct counts, as they can be as numerous as the table's rows."""
    if not any(
        field.aggregation == "count_distinct"
        for view in views
        for field in view.table.of_kind(MEASURE)
    ):
        return
    count_distinct_df = requests_df.where("aggregation = 'count_distinct'")
    requested_measures = (
        count_distinct_df.select("request.table", "request.measure")
        .distinct()
        .collect()
    )
    for view in views:
        if measures := {
            measure for table, measure in requested_measures if table == view.table.name
        }:
            yield cube.build_distinct_members(
                view.table, sandbox.query(view.sql), measures
            )
