SELECT has_cold_chain_break, spoilage_risk_flag, count(*) AS legs,
       count(*) / sum(count(*)) OVER same_label AS share_of_label,
       if(spoilage_risk_flag IS NULL, NULL, count(*) / sum(count(spoilage_risk_flag)) OVER same_label)
           AS share_of_scoreable
FROM {shipment_conditions}
GROUP BY has_cold_chain_break, spoilage_risk_flag
WINDOW same_label AS (PARTITION BY has_cold_chain_break)
