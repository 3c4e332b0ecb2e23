WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY segment_id) AS size
    FROM (SELECT DISTINCT * FROM segment_members)
)
SELECT
    a.segment_id AS segment_a,
    b.segment_id AS segment_b,
    a.size AS size_a,
    b.size AS size_b,
    count(*) AS shared,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized AS a
JOIN sized AS b ON a.profile_id = b.profile_id AND a.segment_id < b.segment_id
GROUP BY a.segment_id, b.segment_id, a.size, b.size
