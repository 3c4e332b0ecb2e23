-- The past reports after merging the relation "batch".
SELECT * FROM batch
UNION BY NAME
SELECT * FROM report_history ANTI JOIN batch USING (date, title)
