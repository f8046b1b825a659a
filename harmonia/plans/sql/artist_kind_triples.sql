-- Persons and groups among artists.
SELECT DISTINCT 'http://catalogue.example/artist/' || gid AS subject,
       'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AS predicate,
       CASE artist_type WHEN 1 THEN 'http://purl.org/ontology/mo/SoloMusicArtist'
                        ELSE 'http://purl.org/ontology/mo/MusicGroup' END AS object,
       'iri' AS object_kind, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang
FROM artist WHERE artist_type IN (1, 2)
