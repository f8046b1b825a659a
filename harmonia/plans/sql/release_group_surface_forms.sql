-- Release aliases matched by release group id, then the group name.
WITH a AS (SELECT entity, list_sort(list(name)) AS aliases FROM alias WHERE entity_type = 'release' GROUP BY entity)
SELECT 'http://catalogue.example/release-group/' || rg.gid AS uri,
       CASE WHEN a.aliases IS NULL THEN [rg.name] ELSE list_concat(a.aliases, [rg.name]) END AS surfaces
FROM release_group rg LEFT JOIN a ON a.entity = rg.id
