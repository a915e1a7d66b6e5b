{{report_rows rewritten}}
