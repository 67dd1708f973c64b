-- The size of each gold table, and how many checks of the build fail.
SELECT model, n_rows AS candidate_rows, (SELECT count(*) FROM {quality_report} WHERE NOT passed) AS failed_checks
FROM {publish_tables}
