WITH periods AS (
    SELECT date_day, grain, date_trunc(grain, date_day)::DATE AS period_start
    FROM (SELECT date_day, unnest(['day', 'week', 'month']) AS grain FROM {dim_date})
)
SELECT grain, period_start, count(leg_id) AS legs, count(*) FILTER (spoilage_risk_flag) AS at_risk_legs,
       count(leg_id) - count(spoilage_risk_flag) AS unscoreable_legs,
       at_risk_legs / nullif(count(spoilage_risk_flag), 0) AS risk_rate
FROM periods LEFT JOIN {shipment_conditions} ON ship_date = date_day
GROUP BY grain, period_start
