SELECT * FROM $tracker_backfill WHERE report_date = $report_date
