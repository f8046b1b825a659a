-- Use of every relation type.
WITH u AS (
  SELECT link_type, count(*) AS n_rows, count(DISTINCT id) AS distinct_ids,
         count(DISTINCT (entity0, entity1)) AS distinct_pairs,
         count(DISTINCT CASE WHEN entity0 = entity1 THEN id END) AS self_links
  FROM relationship GROUP BY link_type)
SELECT t.id AS link_type, t.name, t.entity_type0, t.entity_type1,
       coalesce(u.n_rows, 0)::BIGINT AS "rows", coalesce(u.distinct_ids, 0)::BIGINT AS distinct_ids,
       coalesce(u.distinct_pairs, 0)::BIGINT AS distinct_pairs, coalesce(u.self_links, 0)::BIGINT AS self_links
FROM relation_type t LEFT JOIN u ON u.link_type = t.id
