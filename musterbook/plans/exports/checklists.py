"""Answer statistics for the checklist columns that follow the shared columns in feed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    col,
    concat,
    count_if,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
)

from musterbook.functions.csv_text import null_if_missing
from musterbook.operators.joins import last_per_key, skew_join
from musterbook.plans.exports.downloads import EXPORT_KEY, resolve_feed_requests
from musterbook.sources.exports import read_downloads
from musterbook.sources.landing import open_landing_zone
from musterbook.sources.tables import read_table
from musterbook.workspace import materialize

_ANSWER_COUNT_COLUMNS = [
    "responses",
    "yes_answers",
    "no_answers",
    "unanswered",
    "other_answers",
]


def checklist_answer_rates(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Count answers per checklist question in the latest readable download of each unit, week and feed.

    Every header beyond the shared columns is a question; for duplicate headers, the first is used.
    Responses are deduplicated to their last record in the file. ``no_share`` considers only Yes and No.
    """
    requests = read_table(spark, data_dir, "export_requests")
    landing = open_landing_zone(spark, data_dir, landing_dir)
    downloads = read_downloads(
        resolve_feed_requests(requests),
        landing,
        responses=["response_id"],
        answers=True,
    )
    headers = downloads.headers.select(
        *EXPORT_KEY, "run_at", "request_id", col("answers").alias("questions")
    )
    latest_headers = materialize(
        last_per_key(headers, EXPORT_KEY, struct("run_at", "request_id"))
    )
    questions = (
        latest_headers.select("*", posexplode("questions").alias("place", "question"))
        .filter(
            (col("question") != "")
            & (array_position("questions", col("question")) == col("place") + 1)
        )
        .drop("questions")
    )
    answer_counts = _count_answers(
        downloads.records,
        latest_headers.select("request_id", size("questions").alias("width")),
    )
    no_share = try_divide("no_answers", col("yes_answers") + col("no_answers")).alias(
        "no_share"
    )
    question_stats = questions.join(
        answer_counts, ["request_id", "place"], "left"
    ).fillna(0, _ANSWER_COUNT_COLUMNS)
    return question_stats.select(
        *EXPORT_KEY, "question", *_ANSWER_COUNT_COLUMNS, no_share
    )


def _count_answers(records: DataFrame, question_counts: DataFrame) -> DataFrame:
    """Count answers by category and question position (``place``) for each request in ``question_counts``."""
    records_with_id = records.filter(isnotnull("response_id")).select(
        "request_id", "response_id", "record_no", "answers"
    )
    latest_records = last_per_key(
        skew_join(records_with_id, question_counts, ["request_id"], "inner"),
        ["request_id", "response_id"],
        "record_no",
    )
    padded_answers = F.slice(
        concat("answers", array_repeat(lit(""), col("width"))), 1, col("width")
    )
    answer = null_if_missing(col("answer"))
    conditions = [
        lit(True),
        answer == "Yes",
        answer == "No",
        answer.isNull(),
        ~answer.isin("Yes", "No"),
    ]
    return (
        latest_records.select(
            "request_id", posexplode(padded_answers).alias("place", "answer")
        )
        .groupBy("request_id", "place")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in zip(_ANSWER_COUNT_COLUMNS, conditions)
            ]
        )
    )
