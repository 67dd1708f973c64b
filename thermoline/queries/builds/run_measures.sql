-- The counts that a run reports, and every leg's verdict and minutes.
WITH fact AS MATERIALIZED {shipment_conditions}, checks AS MATERIALIZED {quality_report}
SELECT 'new_risk' AS section, leg_id AS item, minutes_out_of_range AS measure, spoilage_risk_flag AS at_risk FROM fact
UNION ALL SELECT 'rows', table_name, n_rows, NULL FROM {profile_volumes}
UNION ALL SELECT 'rows', 'shipment_conditions', count(*), NULL FROM fact
UNION ALL SELECT 'checks', 'passed', count(*), NULL FROM checks WHERE passed
UNION ALL SELECT 'checks', 'failed', count(*), NULL FROM checks WHERE NOT passed
UNION ALL SELECT 'verdicts', 'at_risk', count(*), NULL FROM fact WHERE spoilage_risk_flag
UNION ALL SELECT 'verdicts', 'not_at_risk', count(*), NULL FROM fact WHERE NOT spoilage_risk_flag
UNION ALL SELECT 'verdicts', 'unscoreable', count(*), NULL FROM fact WHERE spoilage_risk_flag IS NULL
