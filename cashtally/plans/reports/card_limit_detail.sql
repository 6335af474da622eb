SELECT 'CDM' AS service, agg_id AS aggregator, * EXCLUDE (agg_id, report_date)
FROM $card_limit_backfill
WHERE agg_id = 'AGG_A' AND report_date = $report_date
