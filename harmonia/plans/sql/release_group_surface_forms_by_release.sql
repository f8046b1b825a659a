-- Release aliases reached through each release of the group, then the group name.
WITH a AS (
  SELECT re.release_group AS rg_id, list_sort(list(al.name)) AS aliases
  FROM alias al JOIN release re ON re.id = al.entity
  WHERE al.entity_type = 'release' GROUP BY re.release_group)
SELECT 'http://catalogue.example/release-group/' || rg.gid AS uri,
       CASE WHEN a.aliases IS NULL THEN [rg.name] ELSE list_concat(a.aliases, [rg.name]) END AS surfaces
FROM release_group rg LEFT JOIN a ON a.rg_id = rg.id
