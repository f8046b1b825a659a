-- Distinct release groups per label and link type, through label-release links.
WITH links AS (
  SELECT DISTINCT r.entity0 AS label_id, rg.gid AS release_group, r.link_type, t.name AS link_label
  FROM relationship r JOIN relation_type t ON r.link_type = t.id
  JOIN release re ON re.id = r.entity1 JOIN release_group rg ON rg.id = re.release_group
  WHERE t.entity_type0 = 'label' AND t.entity_type1 = 'release')
SELECT l.label_id, e.name AS label_name, l.link_type, l.link_label, count(DISTINCT l.release_group) AS release_groups
FROM links l JOIN establishment e ON e.id = l.label_id AND e.kind = 'label'
GROUP BY l.label_id, e.name, l.link_type, l.link_label
