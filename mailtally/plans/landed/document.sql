-- The row's body as JSON; null if it is anything else.
TRY_CAST(nullif(body, '') AS JSON)
