"""Jobs that build the daily report and maintain the report table."""
