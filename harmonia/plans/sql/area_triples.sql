-- Artists, places and labels linked to an existing area.
SELECT 'http://catalogue.example/artist/' || a.gid AS subject, 'http://xmlns.com/foaf/0.1/based_near' AS predicate,
       'http://catalogue.example/area/' || ar.id AS object, 'iri' AS object_kind,
       CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang
FROM artist a JOIN area ar ON ar.id = a.area
UNION
SELECT 'http://catalogue.example/place/' || e.id, 'http://catalogue.example/ontology/sm_area',
       'http://catalogue.example/area/' || ar.id, 'iri', NULL, NULL
FROM establishment e JOIN area ar ON ar.id = e.area WHERE e.kind = 'place'
UNION
SELECT 'http://catalogue.example/label/' || e.id, 'http://xmlns.com/foaf/0.1/based_near',
       'http://catalogue.example/area/' || ar.id, 'iri', NULL, NULL
FROM establishment e JOIN area ar ON ar.id = e.area WHERE e.kind = 'label'
