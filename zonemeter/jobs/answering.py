"""Jobs that write answers to requests and quarantine the requests that cannot be answered."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from zonemeter.operators.answers import answer_requests
from zonemeter.operators.requests import STATUS_OK
from zonemeter.operators.scores import ZoneScores
from zonemeter.plans.lineage import materialize, run_concurrently
from zonemeter.sources.table_folder import Commit, TableFolder

ANSWERS_TABLE = "answers"
UNANSWERED_TABLE = "unanswered_requests"


def answer(requests: DataFrame, scores: ZoneScores, output: TableFolder) -> DataFrame:
    """Overwrite ``answers`` with the ``status`` and results of each request, and return that table."""
    return output.publish(ANSWERS_TABLE, answer_requests(requests, scores))


def record_answers(commit: Commit, requests: DataFrame, scores: ZoneScores) -> None:
    """Append the answers for deduplicated requests to ``answers``.

    Invalid and oversized requests are also appended, as received, to ``unanswered_requests``.
    """
    answers = materialize(answer_requests(requests, scores))
    failed = answers.filter(col("status") != STATUS_OK).select("request_id", "status")
    tables = {
        ANSWERS_TABLE: answers,
        UNANSWERED_TABLE: requests.join(failed, "request_id"),
    }
    run_concurrently(
        requests.sparkSession,
        (partial(commit.append, name, df) for name, df in tables.items()),
    )
