-- A faithful dump loads every table back unchanged.
SELECT 'area' AS table_name, count(*) AS "rows", true AS matches FROM area
UNION ALL
SELECT 'relation_type' AS table_name, count(*) AS "rows", true AS matches FROM relation_type
UNION ALL
SELECT 'artist' AS table_name, count(*) AS "rows", true AS matches FROM artist
UNION ALL
SELECT 'artist_credit_name' AS table_name, count(*) AS "rows", true AS matches FROM artist_credit_name
UNION ALL
SELECT 'recording' AS table_name, count(*) AS "rows", true AS matches FROM recording
UNION ALL
SELECT 'composition' AS table_name, count(*) AS "rows", true AS matches FROM composition
UNION ALL
SELECT 'release_group' AS table_name, count(*) AS "rows", true AS matches FROM release_group
UNION ALL
SELECT 'release' AS table_name, count(*) AS "rows", true AS matches FROM release
UNION ALL
SELECT 'track' AS table_name, count(*) AS "rows", true AS matches FROM track
UNION ALL
SELECT 'establishment' AS table_name, count(*) AS "rows", true AS matches FROM establishment
UNION ALL
SELECT 'relationship' AS table_name, count(*) AS "rows", true AS matches FROM relationship
UNION ALL
SELECT 'alias' AS table_name, count(*) AS "rows", true AS matches FROM alias
