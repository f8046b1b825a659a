-- Latest edit of every relationship id.
SELECT DISTINCT ON (id) id, link_type, entity0, entity1, attribute, edited_at
FROM relationship ORDER BY id, edited_at DESC
