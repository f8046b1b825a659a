-- One row per credit row of each release group's credit.
SELECT rg.gid AS release_group, acn.artist
FROM release_group rg JOIN artist_credit_name acn ON acn.artist_credit = rg.artist_credit
