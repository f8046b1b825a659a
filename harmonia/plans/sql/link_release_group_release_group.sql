-- Release-release links lifted to release groups, entity1 on the left, self pairs dropped.
WITH links AS (SELECT r.entity0, r.entity1, r.link_type, t.name AS link_label, t.reverse_phrase AS reverse_link, t.entity_type0, t.entity_type1 FROM relationship r JOIN relation_type t ON r.link_type = t.id)
SELECT DISTINCT rg1.gid AS release_group, rg0.gid AS release_group2, l.link_type, l.link_label, l.reverse_link
FROM links l
JOIN release r1 ON r1.id = l.entity1 JOIN release_group rg1 ON rg1.id = r1.release_group
JOIN release r0 ON r0.id = l.entity0 JOIN release_group rg0 ON rg0.id = r0.release_group
WHERE l.entity_type0 = 'release' AND l.entity_type1 = 'release' AND r1.release_group <> r0.release_group
