-- Release groups of each artist: credited, linked, or both.
WITH links AS (SELECT r.entity0, r.entity1, r.link_type, t.name AS link_label, t.reverse_phrase AS reverse_link, t.entity_type0, t.entity_type1 FROM relationship r JOIN relation_type t ON r.link_type = t.id),
linked AS (
  SELECT l.entity0 AS artist, rg.gid AS release_group, l.link_type
  FROM links l JOIN release_group rg ON rg.id = l.entity1
  WHERE l.entity_type0 = 'artist' AND l.entity_type1 = 'release_group'
  UNION
  SELECT l.entity0, rg.gid, l.link_type
  FROM links l JOIN release re ON re.id = l.entity1 JOIN release_group rg ON rg.id = re.release_group
  WHERE l.entity_type0 = 'artist' AND l.entity_type1 = 'release'),
lk AS (SELECT artist, release_group, count(DISTINCT link_type) AS link_types FROM linked GROUP BY 1, 2),
credited AS (
  SELECT DISTINCT acn.artist, rg.gid AS release_group
  FROM release_group rg JOIN artist_credit_name acn ON acn.artist_credit = rg.artist_credit)
SELECT coalesce(c.artist, l.artist) AS artist, coalesce(c.release_group, l.release_group) AS release_group,
       c.artist IS NOT NULL AS credited, coalesce(l.link_types, 0)::BIGINT AS link_types
FROM credited c FULL JOIN lk l ON c.artist = l.artist AND c.release_group = l.release_group
