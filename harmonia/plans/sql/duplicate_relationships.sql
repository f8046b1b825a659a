-- Links stated under two or more relationship ids.
SELECT link_type, entity0, entity1, count(DISTINCT id) AS ids, min(id) AS first_id, max(edited_at) AS last_edited
FROM relationship GROUP BY link_type, entity0, entity1 HAVING count(DISTINCT id) >= 2
