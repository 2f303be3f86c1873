"""DuckDB SQL reference queries for the evaluation jobs."""

DECODE_LOG_CTES = """
severities (code, name) AS (VALUES (0, 'Fatal'), (1, 'Major Injury'), (2, 'Minor Injury'), (3, 'No Injury')),
decoded AS (
    SELECT DISTINCT log_id, run_name, model_name, case_id, a.name AS actual, p.name AS predicted,
        a.name = p.name AS correct
    FROM prediction_log
    LEFT JOIN severities a ON a.code = actual_code LEFT JOIN severities p ON p.code = predicted_code
),
usable AS (FROM decoded WHERE correct IS NOT NULL)"""

_SCORE_CTES = """
classes AS (SELECT DISTINCT run_name, model_name, unnest([actual, predicted]) AS class FROM used),
per_class AS (
    SELECT run_name, model_name, class, count(*) FILTER (actual = class) AS support,
        count(*) FILTER (predicted = class) AS guesses, count(*) FILTER (correct AND actual = class) AS hits,
        if(guesses = 0, 0, hits / guesses) AS precision, if(support = 0, 0, hits / support) AS recall,
        2 * hits / (support + guesses) AS f1
    FROM classes JOIN used USING (run_name, model_name) GROUP BY run_name, model_name, class
),
scores AS (
    SELECT run_name, model_name, sum(support)::BIGINT AS cases, sum(hits) / sum(support) AS accuracy,
        avg(precision) AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS macro_f1
    FROM per_class GROUP BY ALL
)"""

_WITH_SCORES = f"WITH {DECODE_LOG_CTES}, used AS (FROM usable), {_SCORE_CTES}"

DECODED_PREDICTIONS = f"WITH {DECODE_LOG_CTES} SELECT * FROM decoded"

CONFUSION_CELLS = f"""{_WITH_SCORES}
SELECT run_name, model_name, actual, predicted, count(log_id) AS cases
FROM classes a (run_name, model_name, actual)
JOIN classes p (run_name, model_name, predicted) USING (run_name, model_name)
LEFT JOIN used USING (run_name, model_name, actual, predicted)
GROUP BY ALL"""

CONFUSION_GRID = f"""{_WITH_SCORES}
SELECT run_name, model_name, actual,
    count(*) FILTER (predicted = 'Fatal') AS predicted_fatal,
    count(*) FILTER (predicted = 'Major Injury') AS predicted_major_injury,
    count(*) FILTER (predicted = 'Minor Injury') AS predicted_minor_injury,
    count(*) FILTER (predicted = 'No Injury') AS predicted_no_injury
FROM classes a (run_name, model_name, actual) LEFT JOIN used USING (run_name, model_name, actual)
GROUP BY ALL"""

MACRO_SCORES = f"{_WITH_SCORES} SELECT * FROM scores"

CLASS_REPORT = f"""{_WITH_SCORES}
SELECT run_name, model_name, class AS line, precision, recall, f1, support FROM per_class
UNION ALL SELECT run_name, model_name, 'accuracy', NULL, NULL, accuracy, cases FROM scores
UNION ALL SELECT run_name, model_name, 'macro avg', macro_precision, macro_recall, macro_f1, cases FROM scores
UNION ALL
SELECT run_name, model_name, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM per_class GROUP BY run_name, model_name"""

MODEL_RANKING = f"""WITH {DECODE_LOG_CTES},
latest AS (FROM usable QUALIFY log_id = max(log_id) OVER (PARTITION BY run_name, model_name, case_id)),
used AS (
    SELECT *, sum(correct::INT) OVER (PARTITION BY run_name, case_id) AS right_models
    FROM latest
    QUALIFY count(*) OVER (PARTITION BY run_name, case_id)
        = count(DISTINCT model_name) OVER (PARTITION BY run_name)
),
{_SCORE_CTES},
sole AS (
    SELECT run_name, model_name, count(*) FILTER (correct AND right_models = 1) AS sole_correct
    FROM used GROUP BY ALL
)
SELECT * RENAME (cases AS shared_cases), (
    SELECT 1 + count(*) FROM scores other
    WHERE other.run_name = own.run_name AND other.macro_f1 - own.macro_f1 > 1e-9
)::INT AS f1_rank
FROM scores own JOIN sole USING (run_name, model_name)"""
