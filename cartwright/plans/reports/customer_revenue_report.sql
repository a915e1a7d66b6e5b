{{report_rows original}}
