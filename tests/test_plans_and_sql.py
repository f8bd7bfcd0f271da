import pytest
from pyspark.errors import StreamingQueryException

from tonal.plans import comment_jobs, keyword_jobs, text_jobs
from tonal.streaming.sinks import run_with_restarts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sql_functions_equal_dataframe_steps(spark, sf001):
    via_sql = {(r.partition, r.offset): (r.cleaned, r.sentiment, r.nouns) for r in text_jobs.sql_text_functions(spark, sf001).collect()}
    cleaned = {(r.partition, r.offset): r.cleaned for r in text_jobs.clean_comment_text(spark, sf001).collect()}
    scored = {(r.partition, r.offset): r.sentiment for r in text_jobs.lexicon_sentiment(spark, sf001).collect()}
    nouns = {(r.partition, r.offset): r.nouns for r in text_jobs.join_nouns(spark, sf001).collect()}
    assert via_sql.keys() == cleaned.keys()
    for k, (c, s, n) in via_sql.items():
        assert c == cleaned[k] and s == pytest.approx(scored[k], abs=1e-12) and n == nouns[k]
    assert spark.sql("SELECT clean_text(NULL) AS c, score_sentiment(NULL) AS s, extract_nouns(NULL) AS n").first() == (None, None, None)


def test_python_helper_runs_once_per_row(spark, sf001):
    plan = _plan(comment_jobs.keyword_share_positive(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1
    # Two for contractions, one for emoji, one for the JSON single-value check; a filter pushed
    # into the cleaning chain would multiply these.
    assert plan.count("regexp_extract_all") <= 4


def test_json_parsed_once(spark, sf001):
    for df in (keyword_jobs.trainable_rows(spark, sf001), comment_jobs.drop_deleted_comments(spark, sf001)):
        assert _plan(df).count("parseJson") == 1


class _FailingQuery:
    def __init__(self, fails):
        self.fails = fails
        self.name = "q"

    def awaitTermination(self):
        if self.fails:
            raise StreamingQueryException("made-up failure for the test")


def test_restarts_three_times_then_gives_up():
    waits = []
    outcomes = iter([True, True, False])
    run_with_restarts(lambda: _FailingQuery(next(outcomes)), sleep=waits.append)
    assert waits == [30.0, 30.0]
    with pytest.raises(StreamingQueryException):
        run_with_restarts(lambda: _FailingQuery(True), sleep=waits.append)
    assert len(waits) == 5
