-- Rows read, distinct clean rows and quarantined relationship rows per table.
WITH d AS (SELECT DISTINCT * FROM relationship),
known AS (
  SELECT 'area' AS kind, id FROM area UNION ALL SELECT 'artist', id FROM artist
  UNION ALL SELECT 'recording', id FROM recording UNION ALL SELECT 'release', id FROM release
  UNION ALL SELECT 'release_group', id FROM release_group UNION ALL SELECT 'work', id FROM composition
  UNION ALL SELECT kind, id FROM establishment WHERE kind IN ('place', 'label')),
chk AS (
  SELECT (t.id IS NULL
          OR NOT EXISTS (SELECT 1 FROM known k WHERE k.kind = t.entity_type0 AND k.id = d.entity0)
          OR NOT EXISTS (SELECT 1 FROM known k WHERE k.kind = t.entity_type1 AND k.id = d.entity1)) AS bad
  FROM d LEFT JOIN relation_type t ON t.id = d.link_type)
SELECT 'area' AS table_name, (SELECT count(*) FROM area) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM area)) AS rows_out, 0::BIGINT AS rows_quarantined
UNION ALL
SELECT 'relation_type' AS table_name, (SELECT count(*) FROM relation_type) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM relation_type)) AS rows_out, 0::BIGINT AS rows_quarantined
UNION ALL
SELECT 'artist' AS table_name, (SELECT count(*) FROM artist) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM artist)) AS rows_out, 0::BIGINT AS rows_quarantined
UNION ALL
SELECT 'artist_credit_name' AS table_name, (SELECT count(*) FROM artist_credit_name) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM artist_credit_name)) AS rows_out, 0::BIGINT AS rows_quarantined
UNION ALL
SELECT 'recording' AS table_name, (SELECT count(*) FROM recording) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM recording)) AS rows_out, 0::BIGINT AS rows_quarantined
UNION ALL
SELECT 'composition' AS table_name, (SELECT count(*) FROM composition) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM composition)) AS rows_out, 0::BIGINT AS rows_quarantined
UNION ALL
SELECT 'release_group' AS table_name, (SELECT count(*) FROM release_group) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM release_group)) AS rows_out, 0::BIGINT AS rows_quarantined
UNION ALL
SELECT 'release' AS table_name, (SELECT count(*) FROM release) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM release)) AS rows_out, 0::BIGINT AS rows_quarantined
UNION ALL
SELECT 'track' AS table_name, (SELECT count(*) FROM track) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM track)) AS rows_out, 0::BIGINT AS rows_quarantined
UNION ALL
SELECT 'establishment' AS table_name, (SELECT count(*) FROM establishment) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM establishment)) AS rows_out, 0::BIGINT AS rows_quarantined
UNION ALL
SELECT 'alias' AS table_name, (SELECT count(*) FROM alias) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM alias)) AS rows_out, 0::BIGINT AS rows_quarantined
UNION ALL
SELECT 'relationship', (SELECT count(*) FROM relationship), count(*) FILTER (WHERE NOT bad),
       count(*) FILTER (WHERE bad)
FROM chk
