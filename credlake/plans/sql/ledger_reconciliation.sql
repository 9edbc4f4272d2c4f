SELECT reference_no, monitoring_period_raw, decision_date_raw, max(total_notified) AS total_notified,
  CAST(coalesce(sum(notified_amount), 0) AS BIGINT) AS allocated, CAST(coalesce(sum(issued_amount), 0) AS DECIMAL(38,6)) AS issued,
  count(*) AS allocations, max(total_notified) - CAST(coalesce(sum(notified_amount), 0) AS BIGINT) AS gap,
  count(*) FILTER (WHERE issuance_date < decision_date) AS early_issues
FROM ledger_records GROUP BY reference_no, monitoring_period_raw, decision_date_raw
