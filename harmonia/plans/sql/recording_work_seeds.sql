-- One row per recording-work relationship row whose work exists.
SELECT r.entity0 AS recording_id, c.gid AS work_gid, c.id AS work_id, c.name AS work_name
FROM relationship r
JOIN relation_type t ON t.id = r.link_type AND t.entity_type0 = 'recording' AND t.entity_type1 = 'work'
JOIN composition c ON c.id = r.entity1
