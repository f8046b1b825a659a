-- Relationship ends that match no entity of their kind.
WITH ends AS (
  SELECT r.id, 0 AS end_index, r.link_type, t.entity_type0 AS kind, r.entity0 AS entity_id
  FROM relationship r JOIN relation_type t ON t.id = r.link_type
  UNION ALL
  SELECT r.id, 1, r.link_type, t.entity_type1, r.entity1
  FROM relationship r JOIN relation_type t ON t.id = r.link_type),
known AS (
  SELECT 'area' AS kind, id FROM area UNION ALL SELECT 'artist', id FROM artist
  UNION ALL SELECT 'recording', id FROM recording UNION ALL SELECT 'release', id FROM release
  UNION ALL SELECT 'release_group', id FROM release_group UNION ALL SELECT 'work', id FROM composition
  UNION ALL SELECT kind, id FROM establishment WHERE kind IN ('place', 'label'))
SELECT DISTINCT e.id, CAST(e.end_index AS INTEGER) AS end_index, e.link_type, e.kind, e.entity_id
FROM ends e WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.kind = e.kind AND k.id = e.entity_id)
