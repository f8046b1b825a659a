-- Aliases in code-point order, then the name, per artist.
WITH a AS (SELECT entity, list_sort(list(name)) AS aliases FROM alias WHERE entity_type = 'artist' GROUP BY entity)
SELECT 'http://catalogue.example/artist/' || ar.gid AS uri,
       CASE WHEN a.aliases IS NULL THEN [ar.name] ELSE list_concat(a.aliases, [ar.name]) END AS surfaces
FROM artist ar LEFT JOIN a ON a.entity = ar.id
