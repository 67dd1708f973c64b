WITH layers AS (
    SELECT layer, count(DISTINCT model) AS models, count(*) AS checks, count(*) FILTER (NOT passed) AS failed_checks,
           sum(failures)::BIGINT AS failures
    FROM {quality_report} JOIN {build_star_schema} ON model = table_name
    GROUP BY layer
)
SELECT layer, 'ci_pr_7_' || layer AS namespace, models, checks, failed_checks, failures,
       max(failed_checks) OVER () = 0 AS accepted
FROM layers
