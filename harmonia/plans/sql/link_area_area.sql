-- Typed area-area links with both ends as they are, one row per (area_id, area_id2, link_type).
WITH links AS (SELECT r.entity0, r.entity1, r.link_type, t.name AS link_label, t.reverse_phrase AS reverse_link, t.entity_type0, t.entity_type1 FROM relationship r JOIN relation_type t ON r.link_type = t.id)
SELECT DISTINCT entity0 AS area_id, entity1 AS area_id2, link_type, link_label, reverse_link
FROM links
WHERE entity_type0 = 'area' AND entity_type1 = 'area'
