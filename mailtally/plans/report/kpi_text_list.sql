-- DuckDB prints a double without an exponent from 0.0001 up to 10^16.
SELECT COLUMNS(*)::VARCHAR
FROM {{report_kpis}}
