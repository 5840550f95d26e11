-- Twenty iterations of weighted PageRank.
-- uses: neighbour_relations
WITH RECURSIVE cells AS (
    SELECT ecgi, count(*) OVER () AS n
    FROM (SELECT DISTINCT unnest([source_ecgi, target_ecgi]) AS ecgi FROM neighbour_relations)
), shares AS (
    SELECT source_ecgi, target_ecgi,
           line_count / sum(line_count) OVER (PARTITION BY source_ecgi) AS share
    FROM neighbour_relations
    UNION ALL
    SELECT a.ecgi, b.ecgi, 1 / a.n FROM cells a, cells b
    WHERE a.ecgi NOT IN (SELECT source_ecgi FROM neighbour_relations)
    UNION ALL
    SELECT ecgi, ecgi, 0 FROM cells
), scores(iteration, ecgi, score) AS (
    SELECT 0, ecgi, 1 / n FROM cells
    UNION ALL
    SELECT iteration + 1, target_ecgi, 0.15 / (SELECT count(*) FROM cells) + 0.85 * sum(score * share)
    FROM scores JOIN shares ON ecgi = source_ecgi
    WHERE iteration < 20
    GROUP BY iteration, target_ecgi
)
SELECT ecgi, score, (SELECT count(*) FROM neighbour_relations WHERE target_ecgi = ecgi) AS heard_by
FROM scores
WHERE iteration = 20
