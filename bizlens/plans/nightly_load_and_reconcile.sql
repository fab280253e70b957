-- Control row of the nightly run into an empty target.
SELECT (SELECT count(DISTINCT activity_id) FROM crm_activity
        WHERE activity_ts >= TIMESTAMP '2024-01-01 00:00:00') AS candidates,
       (SELECT count(*) FROM @guarded_activity_load@) AS loaded,
       (SELECT coalesce(sum(skipped_rows), 0) FROM @orphan_report@) AS skipped,
       (SELECT count(*) FROM @orphan_report@) AS orphan_accounts,
       (SELECT count(*) FROM @revenue_reconciliation@) AS months,
       (SELECT count(*) FROM @revenue_reconciliation@ WHERE verdict = 'INVESTIGATE') AS investigate_months,
       (SELECT count(*) FROM @revenue_reconciliation@ WHERE NOT verifiable) AS unverifiable_months,
       (SELECT count(*) FROM @missing_between_layers@ WHERE issue = 'missing_in_staging') AS missing_in_staging,
       (SELECT count(*) FROM @missing_between_layers@ WHERE issue = 'missing_in_mart') AS missing_in_mart
