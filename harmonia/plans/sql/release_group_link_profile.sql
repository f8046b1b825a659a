-- Typed links of each release group, counted by the kind of entity at the other end.
WITH links AS (
  SELECT r.entity0, r.entity1, r.link_type, t.entity_type0, t.entity_type1
  FROM relationship r JOIN relation_type t ON r.link_type = t.id),
rg_of_release AS (
  SELECT re.id AS release_id, re.release_group AS rg_id, rg.gid
  FROM release re JOIN release_group rg ON rg.id = re.release_group),
artist_links AS (
  SELECT l.entity0 AS other, rg.gid AS release_group, l.link_type
  FROM links l JOIN release_group rg ON rg.id = l.entity1
  WHERE l.entity_type0 = 'artist' AND l.entity_type1 = 'release_group'
  UNION
  SELECT l.entity0, x.gid, l.link_type
  FROM links l JOIN rg_of_release x ON x.release_id = l.entity1
  WHERE l.entity_type0 = 'artist' AND l.entity_type1 = 'release'),
area_links AS (
  SELECT DISTINCT l.entity0 AS other, rg.gid AS release_group, l.link_type
  FROM links l JOIN release_group rg ON rg.id = l.entity1
  WHERE l.entity_type0 = 'area' AND l.entity_type1 = 'release'),
place_links AS (
  SELECT DISTINCT l.entity0 AS other, x.gid AS release_group, l.link_type
  FROM links l JOIN rg_of_release x ON x.release_id = l.entity1
  WHERE l.entity_type0 = 'place' AND l.entity_type1 = 'release'),
label_links AS (
  SELECT DISTINCT l.entity0 AS other, x.gid AS release_group, l.link_type
  FROM links l JOIN rg_of_release x ON x.release_id = l.entity1
  WHERE l.entity_type0 = 'label' AND l.entity_type1 = 'release'),
rg_links AS (
  SELECT DISTINCT x1.gid AS release_group, x0.gid AS release_group2, l.link_type
  FROM links l JOIN rg_of_release x1 ON x1.release_id = l.entity1 JOIN rg_of_release x0 ON x0.release_id = l.entity0
  WHERE l.entity_type0 = 'release' AND l.entity_type1 = 'release' AND x1.rg_id <> x0.rg_id),
ends AS (
  SELECT release_group, 'artist' AS kind FROM artist_links
  UNION ALL SELECT release_group, 'label' FROM label_links
  UNION ALL SELECT release_group, 'place' FROM place_links
  UNION ALL SELECT release_group, 'area' FROM area_links
  UNION ALL SELECT release_group, 'release_group' FROM rg_links
  UNION ALL SELECT release_group2, 'release_group' FROM rg_links),
counts AS (
  SELECT release_group,
         count(*) FILTER (WHERE kind = 'artist') AS artist_links,
         count(*) FILTER (WHERE kind = 'label') AS label_links,
         count(*) FILTER (WHERE kind = 'place') AS place_links,
         count(*) FILTER (WHERE kind = 'area') AS area_links,
         count(*) FILTER (WHERE kind = 'release_group') AS release_group_links,
         count(*) AS total_links
  FROM ends GROUP BY release_group)
SELECT rg.gid AS release_group, rg.name,
       coalesce(c.artist_links, 0) AS artist_links, coalesce(c.label_links, 0) AS label_links,
       coalesce(c.place_links, 0) AS place_links, coalesce(c.area_links, 0) AS area_links,
       coalesce(c.release_group_links, 0) AS release_group_links, coalesce(c.total_links, 0) AS total_links
FROM release_group rg LEFT JOIN counts c ON c.release_group = rg.gid
