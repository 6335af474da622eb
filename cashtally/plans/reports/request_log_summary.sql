SELECT * FROM $report_history_append WHERE report_date = $report_date
