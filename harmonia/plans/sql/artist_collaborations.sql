-- Artist pairs sharing a credit, with credits, recordings and release groups of those credits.
WITH acn AS (SELECT DISTINCT artist_credit, artist FROM artist_credit_name),
pairs AS (
  SELECT a.artist_credit, a.artist AS artist_a, b.artist AS artist_b
  FROM acn a JOIN acn b ON a.artist_credit = b.artist_credit AND a.artist < b.artist)
SELECT p.artist_a, p.artist_b, count(DISTINCT p.artist_credit) AS credits,
       count(DISTINCT r.id) AS recordings, count(DISTINCT g.id) AS release_groups
FROM pairs p
LEFT JOIN recording r ON r.artist_credit = p.artist_credit
LEFT JOIN release_group g ON g.artist_credit = p.artist_credit
GROUP BY p.artist_a, p.artist_b
