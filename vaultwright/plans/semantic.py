"""Entry points that bind a semantic model to the input tables and query it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, desc

from vaultwright.semantic import question_log
from vaultwright.semantic.answers import Answers, generate_answers
from vaultwright.semantic.model import LogicalTable, SemanticModel, load_model
from vaultwright.semantic.statements import Sandbox
from vaultwright.semantic.views import compute_cross_table_metrics
from vaultwright.sources.inputs import literal_table, read_table
from vaultwright.sources.stored import StoredTable


def base_table(spark: SparkSession, data_dir: str, table: LogicalTable) -> DataFrame:
    """Read the input table matching the logical table's lowercased base table name."""
    return read_table(spark, data_dir, table.base_table[-1].lower())


def open_sandbox(spark: SparkSession, data_dir: str, model: SemanticModel) -> Sandbox:
    return Sandbox(
        spark, {t.base_table: base_table(spark, data_dir, t) for t in model.tables}
    )


def run_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    arguments: Mapping[str, object] | None = None,
    model_file: str | None = None,
) -> DataFrame:
    """Run a read-only query with named arguments against the model's base tables."""
    return open_sandbox(spark, data_dir, load_model(model_file)).query(
        statement, arguments
    )


def run_verified_query(
    spark: SparkSession,
    data_dir: str,
    name_or_question: str,
    model_file: str | None = None,
) -> DataFrame:
    """Run one of the model's verified queries."""
    model = load_model(model_file)
    return open_sandbox(spark, data_dir, model).query(
        model.verified_query(name_or_question).sql
    )


def run_metrics(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str],
    by: Sequence[str] = (),
    years_of: str | None = None,
    model_file: str | None = None,
) -> DataFrame:
    """Aggregate measures across the model's related tables by dimensions and year."""
    model = load_model(model_file)
    return compute_cross_table_metrics(
        model, open_sandbox(spark, data_dir, model), measures, by, years_of
    )


def replay_log(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Rerun the SQL of each logged answer and summarise the results. The base tables are read only once."""
    tables = {
        t.base_table: base_table(spark, data_dir, t).persist()
        for t in load_model(model_file).tables
    }
    try:
        return question_log.replay_statements(
            read_table(spark, data_dir, "question_log"), Sandbox(spark, tables)
        )
    finally:
        for df in tables.values():
            df.unpersist()


def _answer_in_sandbox(
    spark: SparkSession, data_dir: str, questions_df: DataFrame, model: SemanticModel
) -> Answers:
    return generate_answers(questions_df, model, open_sandbox(spark, data_dir, model))


def _build_questions_df(
    spark: SparkSession, questions: Sequence[str], start_id: int = 1
) -> DataFrame:
    rows = (
        {"question_id": question_id, "prompt": prompt}
        for question_id, prompt in enumerate(questions, start_id)
    )
    return literal_table(spark, rows, "question_id int, prompt string")


def answer_log(
    spark: SparkSession, data_dir: str, target: str, model_file: str | None = None
) -> DataFrame:
    """Answer every logged question, overwriting ``<target>/replies`` and ``<target>/results``."""
    answers = _answer_in_sandbox(
        spark,
        data_dir,
        read_table(spark, data_dir, "question_log"),
        load_model(model_file),
    )
    results_df = StoredTable(spark, f"{target}/results").replace(answers.results)
    replies_df = StoredTable(spark, f"{target}/replies").replace(answers.replies)
    return Answers(replies_df, results_df).with_results()


def ask(
    spark: SparkSession, data_dir: str, question: str, model_file: str | None = None
) -> DataFrame:
    """Answer one free-text question, ordering the rows by period and then by descending value."""
    answer_df = _answer_in_sandbox(
        spark, data_dir, _build_questions_df(spark, [question]), load_model(model_file)
    ).with_results()
    return answer_df.drop("question_id").orderBy("period_start", desc("value"))


@dataclass(frozen=True)
class Chat:
    """A conversation whose turns are stored under ``target``. Each question is answered independently."""

    spark: SparkSession
    data_dir: str
    target: str
    model: SemanticModel

    @property
    def turns(self) -> StoredTable:
        """The conversation history table, with one row per result row of each turn."""
        schema = """turn_no int, prompt string, outcome string, reading string, sql_text string,
                    suggestions array<string>, period_start date, label string, value decimal(38,2)"""
        return StoredTable(self.spark, f"{self.target}/turns", schema)

    def ask(self, *questions: str) -> DataFrame:
        """Append a turn for each question and return the new turns."""
        (last_turn_no,) = (
            self.turns.read().selectExpr("coalesce(max(turn_no), 0)").first()
        )
        questions_df = _build_questions_df(self.spark, questions, last_turn_no + 1)
        answers_df = (
            _answer_in_sandbox(self.spark, self.data_dir, questions_df, self.model)
            .with_results()
            .join(questions_df, "question_id")
        )
        return self.turns.append(answers_df.withColumnRenamed("question_id", "turn_no"))

    def choose(self, suggestion: str) -> DataFrame:
        """Submit a suggestion from an earlier reply as the next question."""
        if self.turns.read().where(array_contains("suggestions", suggestion)).isEmpty():
            raise ValueError(f"{suggestion!r} has not been suggested")
        return self.ask(suggestion)

    def messages(self) -> DataFrame:
        """Return the conversation as messages with ``turn_no``, ``role`` and ``items``.

        User items hold the question text. Assistant items hold the reply text and its SQL or suggestions.
        """
        item_template = "named_struct('item_type', {}, 'item_text', {}, 'suggestions', {}, 'sql_text', {})"
        question_item, interpretation_item = (
            item_template.format("'text'", column, "NULL", "NULL")
            for column in ("prompt", "reading")
        )
        sql_or_suggestions_item = item_template.format(
            "IF(sql_text IS NULL, 'suggestions', 'sql')",
            "NULL",
            "suggestions",
            "sql_text",
        )
        turns_df = self.turns.read().drop("period_start", "label", "value").distinct()
        return turns_df.selectExpr(
            "*", "explode(array('user', 'assistant')) AS role"
        ).selectExpr(
            "turn_no",
            "role",
            f"IF(role = 'user', array({question_item}), array({interpretation_item}, {sql_or_suggestions_item})) AS items",
        )


def chat(
    spark: SparkSession,
    data_dir: str,
    target: str,
    question: str,
    model_file: str | None = None,
) -> DataFrame:
    """Ask the next question in the conversation stored in ``<target>/turns``."""
    return Chat(spark, data_dir, target, load_model(model_file)).ask(question)
