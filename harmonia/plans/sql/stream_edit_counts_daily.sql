-- Distinct relationship ids per UTC day and link type.
SELECT CAST(timezone('UTC', edited_at) AS DATE) AS day, link_type, count(DISTINCT id) AS edits
FROM relationship GROUP BY 1, 2
