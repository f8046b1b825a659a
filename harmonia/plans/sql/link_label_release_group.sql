-- label-release links lifted to the release group of the release.
WITH links AS (SELECT r.entity0, r.entity1, r.link_type, t.name AS link_label, t.reverse_phrase AS reverse_link, t.entity_type0, t.entity_type1 FROM relationship r JOIN relation_type t ON r.link_type = t.id)
SELECT DISTINCT l.entity0 AS label_id, rg.gid AS release_group, l.link_type, l.link_label, l.reverse_link
FROM links l JOIN release re ON re.id = l.entity1 JOIN release_group rg ON rg.id = re.release_group
WHERE l.entity_type0 = 'label' AND l.entity_type1 = 'release'
