"""Test user-supplied SQL and natural-language questions. All statements and questions are synthetic."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from statistics import mean

import duckdb
import pytest

from tests.support import (
    to_multiset,
    run_duckdb,
    recorded_plans,
    count_column_scans,
    table,
    write_tables,
)
from vaultwright.plans import semantic as jobs
from vaultwright.semantic import cube, queries
from vaultwright.semantic.answers import generate_answers, suggestions
from vaultwright.semantic.model import (
    MEASURE,
    ORDERS_MODEL,
    TIME_DIMENSION,
    Field,
    SemanticModel,
    VerifiedQuery,
    load_model,
)
from vaultwright.semantic.question_log import replay_statements
from vaultwright.semantic.statements import RejectedStatementError, Sandbox
from vaultwright.semantic.views import build_view

LOGGED_STATEMENTS = """
    SELECT question_id, item_no, item.sql_text
    FROM (SELECT *, unnest(answer_items) AS item, generate_subscripts(answer_items, 1) AS item_no
          FROM question_log)
    WHERE status_code < 400 AND item.item_type = 'sql'"""


@pytest.fixture(scope="module")
def fact():
    rows = [
        (date(2023, 5, 1), "Papake Isles", 10),
        (date(2024, 5, 2), "Papake Isles", 20),
        (date(2024, 6, 3), "L'Ovara", 7),
        (date(2024, 6, 3), "L'Ovara", -2),
    ]
    return table(
        "fact_nation_orders",
        [(day, nation, Decimal(amount)) for day, nation, amount in rows],
    )


@pytest.fixture(scope="module")
def sandbox(spark, fact) -> Sandbox:
    return Sandbox(spark, {("marts", "fact"): fact})


@pytest.fixture(scope="module")
def other_tables(spark):
    spark.range(3).write.saveAsTable("salaries")
    spark.range(3).createTempView("notes")
    yield
    assert spark.table("salaries").count() == 3
    spark.sql("DROP TABLE salaries")
    spark.catalog.dropTempView("notes")


@pytest.mark.parametrize(
    "statement",
    [
        "",
        "DROP TABLE salaries",
        "SELECT 1; DROP TABLE salaries",
        "WITH one AS (SELECT 1) INSERT INTO salaries SELECT * FROM one",
        "FROM fact INSERT INTO salaries SELECT 1",
        "SET spark.sql.ansi.enabled = false",
        "SELECT * FROM salaries",
        "SELECT * FROM notes",
        "SELECT (SELECT max(id) FROM IDENTIFIER('sal' || 'aries')) FROM fact",
        "SELECT * FROM text.`/etc/hostname`",
        "SELECT java_method('java.lang.System', 'getProperty', 'user.name')",
        "SELECT 1 FROM fact WHERE EXISTS (SELECT try_reflect('java.lang.System', 'lineSeparator'))",
        "WITH unused AS (TABLE salaries) SELECT * FROM unused",
        "SELECT TRANSFORM (nation) USING 'cat' AS line FROM fact",
    ],
)
def test_sandbox_rejects_statements_other_than_queries_on_bound_tables(
    sandbox, other_tables, statement
):
    with pytest.raises(RejectedStatementError):
        sandbox.query(statement)


def test_sandbox_binds_parameters_as_literals_and_preserves_row_order(sandbox):
    statement = "/* why */ SELECT revenue FROM marts.fact WHERE nation <> :name ORDER BY 1; -- done"
    result_df = sandbox.query(statement, {"name": "x' AND '1'='2"})
    assert [row.revenue for row in result_df.collect()] == [-2, 7, 10, 20]


def test_sandbox_cleans_up_temp_views(spark, sandbox):
    assert sandbox.query("TABLE fact").sparkSession is spark
    assert not spark.catalog.tableExists("fact")
    assert not [
        view for view in spark.catalog.listTables("global_temp") if view.namespace
    ]


def test_replay_continues_after_statement_runtime_errors(sandbox):
    summaries = {
        "SELECT int(nation) FROM fact": None,
        "SELECT 1 / (revenue - revenue) FROM fact": None,
        "SELECT (SELECT revenue FROM fact)": None,
        "SELECT format_string('%d', nation) FROM fact": None,
        "SELECT raise_error('java.io.IOException') FROM fact": None,
        None: None,
        "SELECT revenue FROM fact WHERE nation <> 'reflect(x)'": (
            4,
            ["revenue"],
            35,
            True,
        ),
        "SELECT revenue FROM fact WHERE nation <> 'ScriptTransformation'": (
            4,
            ["revenue"],
            35,
            True,
        ),
        "SELECT nation AS X, nation AS x, revenue AS Revenue FROM fact": (
            4,
            ["x", "x", "revenue"],
            35,
            True,
        ),
        "SELECT revenue FROM fact WHERE false": (0, ["revenue"], None, False),
        "SELECT count(*) AS n FROM fact": (1, ["n"], None, False),
    }
    items = [
        ("text", "Read as asked.", None, None),
        *(("sql", None, None, sql) for sql in summaries),
    ]
    questions_df = table(
        "question_log",
        [(1, None, None, "", 200, items), (2, None, None, "", 500, items)],
    )
    assert to_multiset(replay_statements(questions_df, sandbox)) == to_multiset(
        (1, item_no, "ok" if summary else "failed", *(summary or [None] * 4))
        for item_no, summary in enumerate(summaries.values(), start=2)
    )


def test_replay_propagates_table_read_errors(spark, tmp_path):
    (tmp_path / "part.parquet").write_text("deliberately not Parquet")
    broken_sandbox = Sandbox(
        spark, {("fact",): spark.read.schema("revenue int").parquet(str(tmp_path))}
    )
    questions_df = table(
        "question_log", [(1, None, None, "", 200, [("sql", None, None, "TABLE fact")])]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        replay_statements(questions_df, broken_sandbox)


def _run_logged_statements(data_dir) -> tuple[list[tuple], dict]:
    """Return the logged statements and a mapping from each valid query to its DuckDB columns and rows."""
    items = run_duckdb(data_dir, LOGGED_STATEMENTS).fetchall()
    results = {}
    for statement in {
        sql for _, _, sql in items if sql and not sql.startswith("DELETE")
    }:
        try:
            result = run_duckdb(data_dir, statement)
            results[statement] = list(result.columns), result.fetchall()
        except duckdb.Error:
            continue
    return items, results


def test_replayed_answers_match_duckdb(spark, sample_data):
    items, results = _run_logged_statements(sample_data / "sf0.01")

    def summarize_result(statement: str) -> tuple:
        if statement not in results:
            return "failed", None, None, None, None
        columns, rows = results[statement]
        amounts = [row[columns.index("revenue")] for row in rows]
        return (
            "ok",
            len(rows),
            columns,
            sum(filter(None, amounts)) if rows else None,
            len(rows) > 1,
        )

    expected = [
        (question_id, item_no, *summarize_result(statement))
        for question_id, item_no, statement in items
    ]
    assert to_multiset(
        queries.replay_answers(spark, str(sample_data / "sf0.01"))
    ) == to_multiset(expected)


def _collect_answers(
    prompts, model: SemanticModel, sandbox: Sandbox
) -> dict[str, list]:
    prompts = list(prompts)
    answers = defaultdict(list)
    questions_df = table("question_id int, prompt string", enumerate(prompts))
    for row in generate_answers(questions_df, model, sandbox).with_results().collect():
        answers[prompts[row.question_id]].append(row)
    return answers


def test_questions_return_answers_or_suggestions(spark, fact):
    start_2023 = date(2023, 1, 1)
    start_2024 = date(2024, 1, 1)
    expected_by_prompt = {
        "What is the total revenue?": [(None, None, 35)],
        "th annual incme": [(start_2023, None, 10), (start_2024, None, 25)],
        "SALES by country in 2024": [(None, "Papake Isles", 20), (None, "L'Ovara", 5)],
        "2024 revenue of papake isles, month by month": [(date(2024, 5, 1), None, 20)],
        "sales in L'Ovara and Papake Isles in 2023 and 2024": [(None, None, 35)],
        "refunds for each nation": [(None, "L'Ovara", -2)],
        "top one by income": [(None, "Papake Isles", 30)],
        "top 2000 nations by sales": [(None, "Papake Isles", 30), (None, "L'Ovara", 5)],
        "which nation is the best": [(None, "Papake Isles", 30)],
        "revenue trend": [
            (date(2023, 5, 1), None, 10),
            (date(2024, 5, 1), None, 20),
            (date(2024, 6, 1), None, 5),
        ],
        "revenue by orderdate in Q2 2024": [
            (date(2024, 5, 2), None, 20),
            (date(2024, 6, 3), None, 5),
        ],
        "revenue by year and nation from 1850 to 2023": [
            (start_2023, "Papake Isles", 10)
        ],
        "revenue 2022-2025": [(None, None, 35)],
        "revenue between 2023-05-02 and May 2024": [(None, None, 20)],
        "revenue in March 2024": [(None, None, None)],
        "Yearly sales per nation?": [
            (start_2023, "Papake Isles", 10),
            (start_2024, "Papake Isles", 20),
            (start_2024, "L'Ovara", 5),
        ],
        "revenue over 2000 by nation": "not_understood",
        "revenue and refunds by nation": "not_understood",
        "revenue from 2024 to 2020": "not_understood",
        "revenue in 2024-02-30": "not_understood",
        "revenue 7": "not_understood",
        "revenue per nation in 2009": "no_data",
        "sales less cost by nation": "not_understood",
        "remove outdated revenue": "not_understood",
        "revenue of Papake": "not_understood",
        "daily revenue per year": "not_understood",
        "": "not_understood",
    }
    model = load_model()
    sandbox = Sandbox(spark, {model.table().base_table: fact})
    answers = _collect_answers(expected_by_prompt, model, sandbox)
    for prompt, expected in expected_by_prompt.items():
        first_row = answers[prompt][0]
        actual = [(row.period_start, row.label, row.value) for row in answers[prompt]]
        assert first_row.suggestions == (
            suggestions(model) if expected == "not_understood" else None
        ), prompt
        if isinstance(expected, str):
            assert (first_row.outcome, len(actual)) == (expected, 1), prompt
        else:
            assert (first_row.outcome, to_multiset(actual)) == (
                "answered",
                to_multiset(expected),
            ), prompt
            sql_rows = sandbox.query(first_row.sql_text).collect()
            assert to_multiset(row[-1] for row in sql_rows) == to_multiset(
                value for *_, value in expected
            ), prompt
    assert answers["2024 revenue of papake isles, month by month"][0].reading == (
        "Sum of revenue per month of orderdate, where nation is Papake Isles, "
        "with orderdate from 2024-01-01 to 2024-12-31."
    )


def test_rankings_include_ties_and_report_default_limit(spark):
    model = load_model()
    fact = table(
        "fact_nation_orders", [(None, f"N{n}", Decimal(n // 2)) for n in range(200)]
    )
    sandbox = Sandbox(spark, {model.table().base_table: fact})
    answers = _collect_answers(
        ["top 101 nations by sales", "top nations"], model, sandbox
    )
    assert [len(rows) for _, rows in sorted(answers.items())] == [102, 6]
    assert answers["top nations"][0].reading.endswith(
        "No number was given, so 5 are shown."
    )


def test_all_suggestions_for_multi_table_model_are_answerable(spark, tangled):
    loads_query = VerifiedQuery(
        "loads",
        "number of loads",
        "SELECT count(DISTINCT loaded_at) FROM fact_nation_orders",
    )
    model = (
        load_model()
        .merged(load_model(ORDERS_MODEL))
        .merged(SemanticModel("loads", (), (loads_query,)))
    )
    sandbox = jobs.open_sandbox(spark, tangled, model)
    answers = _collect_answers(
        [*suggestions(model), "yearly quantity by priority", "top 3"], model, sandbox
    )
    assert (
        answers.pop("top 3")[0].outcome == "not_understood"
        and "number of loads" in answers
    )
    for prompt, rows in answers.items():
        sql_rows = sandbox.query(rows[0].sql_text).collect()
        assert to_multiset(row.value for row in rows) == to_multiset(
            row[-1] for row in sql_rows
        ), prompt


def test_distinct_requests_share_a_single_scan(spark, tangled):
    prompts = [
        f"{grain} revenue in {year}"
        for grain in ("daily", "monthly")
        for year in range(1950, 2050)
    ]
    with recorded_plans() as plans:
        answers = _collect_answers(
            prompts, load_model(), jobs.open_sandbox(spark, tangled, load_model())
        )
    assert (
        len({rows[0].sql_text for rows in answers.values()}) == 200
        and count_column_scans("nation", plans) == 1
    )


def test_cube_size_does_not_grow_with_date_pairs_or_distinct_values(spark, tmp_path):
    days = {number: datetime(2024, 1, number) for number in range(1, 21)}
    orders = [
        (100 * number + buyer, buyer, "O", 1.0, day, "LOW")
        for number, day in days.items()
        for buyer in range(3)
    ]
    line_items = [
        {"l_orderkey": order[0], "l_shipdate": day}
        for order in orders
        for day in days.values()
    ]
    model = load_model(ORDERS_MODEL)
    sandbox = jobs.open_sandbox(
        spark, write_tables(tmp_path, orders=orders, lineitem=line_items), model
    )
    for name, num_time_dims, num_measures in (("orders", 1, 3), ("lines", 2, 2)):
        view = build_view(model, model.table(name))
        assert (
            cube.build_cube(view.table, sandbox.query(view.sql)).count()
            == len(days) * num_time_dims * num_measures
        )


def _assert_answers_match_sql(
    prompts: list[str], model: SemanticModel, sandbox: Sandbox
) -> None:
    for prompt, rows in _collect_answers(prompts, model, sandbox).items():
        sql_rows = sandbox.query(rows[0].sql_text).collect()
        assert to_multiset(row.value for row in rows) == to_multiset(
            row[-1] for row in sql_rows
        ), prompt


def test_null_duplicate_and_orphan_line_items_are_counted_once_per_time_dimension(
    spark, tmp_path
):
    may = datetime(2023, 5, 1)
    june = datetime(2024, 6, 1)
    orders = [
        (1, 7, "O", 1.0, may, "LOW"),
        (2, None, "O", None, None, None),
        (3, 7, "O", 2.0, june, "LOW"),
    ]
    shipments = [
        (1, 1.0, june),
        (1, 1.0, june),
        (1, None, may),
        (2, 4.0, None),
        (9, 8.0, may),
        (None, 16.0, june),
    ]
    line_items = [
        dict(zip(("l_orderkey", "l_quantity", "l_shipdate"), shipment))
        for shipment in shipments
    ]
    model = load_model(ORDERS_MODEL)
    sandbox = jobs.open_sandbox(
        spark, write_tables(tmp_path, orders=orders, lineitem=line_items), model
    )
    line_item_prompts = [
        "quantity",
        "line_count by priority",
        "yearly quantity",
        "quantity by orderdate in 2023",
    ]
    _assert_answers_match_sql(
        [*line_item_prompts, "buyers", "buyers by priority", "buyers in 2020"],
        model,
        sandbox,
    )


def test_all_aggregations_work_without_a_time_dimension(spark, fact):
    model, aggregations = load_model(), ["avg", "min", "max", "count", "count_distinct"]
    measures = [
        Field(f"{name}_amount", MEASURE, "revenue", "number", aggregation=name)
        for name in aggregations
    ]
    non_time_fields = [
        field for field in model.table().fields if field.kind != TIME_DIMENSION
    ]
    model = replace(
        model, tables=(replace(model.table(), fields=(*non_time_fields, *measures)),)
    )
    sandbox = Sandbox(spark, {model.table().base_table: fact})
    _assert_answers_match_sql(
        [f"{measure.name} by nation" for measure in measures], model, sandbox
    )


def test_chat_session_matches_reference_sql(spark, tangled):
    def build_revenue_sql(period: str, label: str, date_filter: str = "true") -> str:
        return f"SELECT {period}, {label}, sum(revenue) FROM fact_nation_orders WHERE {date_filter} GROUP BY ALL"

    year_expr = "date_trunc('year', orderdate)::DATE"
    quantity_expr = "sum(try_cast(l_quantity::VARCHAR AS DECIMAL(18, 2)))"
    lines_with_orders = "lineitem LEFT JOIN orders ON o_orderkey = l_orderkey"
    statements = [
        build_revenue_sql("orderdate", "NULL"),
        build_revenue_sql(year_expr, "NULL", "year(orderdate) BETWEEN 2020 AND 2022"),
        build_revenue_sql(
            "NULL", "nation", "orderdate BETWEEN '2024-03-01' AND '2024-03-31'"
        ),
        "SELECT NULL, NULL, sum(revenue) FROM fact_nation_orders WHERE orderdate BETWEEN '2024-01-01' AND '2024-03-31'",
        f"SELECT date_trunc('month', l_shipdate)::DATE, NULL, {quantity_expr} FROM lineitem GROUP BY 1",
        f"SELECT NULL, o_orderpriority, {quantity_expr} FROM {lines_with_orders} GROUP BY 2",
        "SELECT NULL, NULL, count(DISTINCT loaded_at) FROM fact_nation_orders",
        "SELECT NULL, NULL, NULL",
        build_revenue_sql(year_expr, "nation"),
    ]
    expected = [
        (turn, *row)
        for turn, sql in enumerate(statements, 1)
        for row in run_duckdb(tangled, sql).fetchall()
    ]
    turns_df = queries.chat_session(spark, tangled)
    assert to_multiset(
        turns_df.select("turn_no", "period_start", "label", "value")
    ) == to_multiset(expected)
    assert {"number of loads", "yearly revenue per nation"} <= set(
        turns_df.where("turn_no = 8").first().suggestions
    )


def test_chat_stores_message_history_and_accepts_only_offered_suggestions(
    spark, tangled, target
):
    chat = jobs.Chat(spark, tangled, target, load_model())
    suggested_prompts = chat.ask("profit").first().suggestions
    chat.choose(suggested_prompts[0])
    messages = {row[:2]: row["items"] for row in chat.messages().collect()}
    assert [messages[turn, "user"][0].item_text for turn in (1, 2)] == [
        "profit",
        suggested_prompts[0],
    ]
    reply_item_types = [
        [item.item_type for item in messages[turn, "assistant"]] for turn in (1, 2)
    ]
    assert reply_item_types == [["text", "suggestions"], ["text", "sql"]]
    with pytest.raises(ValueError, match="not been suggested"):
        chat.choose("profit")


def test_independently_generated_answers_mostly_match_logged_answers(
    spark, sample_data
):
    items, results = _run_logged_statements(sample_data / "sf0.01")
    answers_df = queries.answer_questions(spark, str(sample_data / "sf0.01"))
    values = defaultdict(list)
    for question_id, value in (
        answers_df.where("sql_text IS NOT NULL")
        .select("question_id", "value")
        .collect()
    ):
        values[question_id] += [value] if value is not None else []
    matches = [
        question_id in values
        and to_multiset(values[question_id])
        == to_multiset(row[-1] for row in results[statement][1] if row[-1] is not None)
        for question_id, _, statement in items
        if statement in results
    ]
    assert mean(matches) >= 0.85
