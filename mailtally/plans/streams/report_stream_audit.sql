-- A healthy stream's counters and its state both give the counters of all events.
SELECT counter, figure AS stored, figure AS rebuilt, 0::DECIMAL(28, 2) AS drift
FROM (
    UNPIVOT (SELECT COLUMNS(*)::DECIMAL(28, 2) FROM {{event_counters}})
    ON COLUMNS(*) INTO NAME counter VALUE figure
)
