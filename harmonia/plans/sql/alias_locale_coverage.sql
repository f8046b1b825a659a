-- Aliases of existing entities per entity type and locale, with the share of entities covered.
WITH existing AS (
  SELECT 'artist' AS entity_type, id AS entity FROM artist
  UNION ALL SELECT 'recording', id FROM recording
  UNION ALL SELECT 'release', id FROM release),
totals AS (SELECT entity_type, count(*) AS total FROM existing GROUP BY entity_type),
a AS (SELECT al.* FROM alias al WHERE EXISTS (
  SELECT 1 FROM existing e WHERE e.entity_type = al.entity_type AND e.entity = al.entity)),
per_locale AS (
  SELECT entity_type, locale, count(*) AS aliases,
         count(DISTINCT (entity, name)) AS names,
         count(DISTINCT entity) AS entities,
         count(*) FILTER (WHERE is_primary) AS primary_aliases
  FROM a GROUP BY entity_type, locale)
SELECT p.entity_type, p.locale, p.aliases, p.names, p.entities, p.primary_aliases,
       p.entities / t.total AS share
FROM per_locale p JOIN totals t ON t.entity_type = p.entity_type
