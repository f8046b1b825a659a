-- One row per track, lifted to its release group.
SELECT rg.gid AS release_group, rg.id AS release_group_id, rec.gid AS recording, rec.id AS recording_id
FROM track t
JOIN release re ON re.id = t.release
JOIN release_group rg ON rg.id = re.release_group
JOIN recording rec ON rec.id = t.recording
