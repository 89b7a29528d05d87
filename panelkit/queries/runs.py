"""Queries over the logs collected from previous runs."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans import run_logs
from panelkit.queries.exports import half_even_sql
from panelkit.sources.scratch import eager_checkpoint
from panelkit.sources.tables import read_table

_RUNS = """
SELECT *, CASE WHEN json_valid(log_json) THEN
              CASE WHEN json_type(log_json) = 'OBJECT' THEN log_json::JSON END
          END AS run
FROM run_logs
"""

_RESULTS = f"""
SELECT log_id, collected_at, position, result->>'unique_id' AS id, result->>'status' AS status,
       TRY_CAST(result->>'execution_time' AS DOUBLE) AS seconds
FROM (
    SELECT log_id, collected_at, unnest(results) AS result,
           generate_subscripts(results, 1) AS position
    FROM (SELECT log_id, collected_at, json_extract(run, '$.results[*]') AS results FROM ({_RUNS}))
)
"""


def summarize_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each log's command, version, duration, models and tests. Warn on partial runs."""
    summary_df = eager_checkpoint(
        run_logs.summarize(read_table(spark, data_dir, "run_logs"))
    )
    run_logs.warn_about_partial_runs(summary_df)
    return summary_df


RUN_SUMMARIES_SQL = f"""
WITH results AS ({_RESULTS}),
models AS (SELECT log_id, count(*) AS n FROM results WHERE id ^@ 'model.' GROUP BY 1),
tests AS (
    SELECT log_id, sum(n)::BIGINT AS n, string_agg(status || '=' || n, ',' ORDER BY status) AS tally
    FROM (
        SELECT log_id, coalesce(status, 'unknown') AS status, count(*) AS n
        FROM results WHERE id ^@ 'test.' GROUP BY 1, 2
    )
    GROUP BY log_id
)
SELECT log_id, run IS NOT NULL AS readable, run->>'$.args.which' AS command,
       run->>'$.metadata.dbt_version' AS version, run->>'$.metadata.generated_at' AS executed_at,
       {half_even_sql("TRY_CAST(run->>'elapsed_time' AS DOUBLE)", 1)} AS elapsed_s,
       if(readable, coalesce(models.n, 0), NULL) AS n_models,
       if(readable, coalesce(tests.n, 0), NULL) AS n_tests,
       if(readable, coalesce(tally, ''), NULL) AS tests_by_status
FROM ({_RUNS}) LEFT JOIN models USING (log_id) LEFT JOIN tests USING (log_id)
"""


def run_model_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each logged run's models in order, with status and duration."""
    return run_logs.model_timings(read_table(spark, data_dir, "run_logs"))


MODEL_TIMINGS_SQL = f"""
SELECT log_id, (row_number() OVER (PARTITION BY log_id ORDER BY position))::INTEGER AS model_no,
       string_split(id, '.')[-1] AS model, status, {half_even_sql("seconds", 2)} AS duration_s
FROM ({_RESULTS}) WHERE id ^@ 'model.'
"""


def check_failure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each check's failures, warnings and status changes across all logged runs."""
    return run_logs.failure_history(read_table(spark, data_dir, "run_logs"))


FAILURE_HISTORY_SQL = f"""
SELECT id AS test_id, count(*) AS n_results,
       count(*) FILTER (status IN ('fail', 'error')) AS n_failed,
       count(*) FILTER (status = 'warn') AS n_warned,
       count(*) FILTER (status <> previous) AS n_flips, arg_max(status, turn) AS last_status
FROM (
    SELECT *, lag(status) OVER history AS previous, row_number() OVER history AS turn
    FROM ({_RESULTS})
    WHERE id ^@ 'test.' AND status IN ('pass', 'warn', 'fail', 'error')
      AND log_id IN (SELECT min(log_id) FROM run_logs GROUP BY log_json)
    WINDOW history AS (PARTITION BY id ORDER BY collected_at, log_id, position)
)
GROUP BY id
"""
