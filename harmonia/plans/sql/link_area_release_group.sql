-- Area-release links whose release id is compared with release group ids.
WITH links AS (SELECT r.entity0, r.entity1, r.link_type, t.name AS link_label, t.reverse_phrase AS reverse_link, t.entity_type0, t.entity_type1 FROM relationship r JOIN relation_type t ON r.link_type = t.id)
SELECT DISTINCT l.entity0 AS area_id, rg.gid AS release_group, l.link_type, l.link_label, l.reverse_link
FROM links l JOIN release_group rg ON rg.id = l.entity1
WHERE l.entity_type0 = 'area' AND l.entity_type1 = 'release'
