SELECT *
FROM {{event_counters}}
POSITIONAL JOIN {{audience_counters}}
