-- Keys whose state differs between versions 465985496678400000 (2026-05-01)
-- and 466687623168000000 (2026-06-01).
WITH cuts AS (
    SELECT 0 AS cut, 465985496678400000 AS t UNION ALL SELECT 1, 466687623168000000
), v AS (
    SELECT c.cut, i.pk, max(i."timestamp") AS version
    FROM insert_log i JOIN cuts c ON i."timestamp" <= c.t GROUP BY c.cut, i.pk
), st AS (
    SELECT v.cut, v.pk, v.version,
           NOT EXISTS (
               SELECT 1 FROM delete_log d JOIN cuts c ON c.cut = v.cut
               JOIN insert_log i ON i.pk = v.pk AND i."timestamp" = v.version
               WHERE d.pk = v.pk AND d."timestamp" <= c.t AND d."timestamp" > v.version
                 AND (d.partition_id IS NULL OR d.partition_id = i.partition_id)) AS live
    FROM v
), j AS (
    SELECT coalesce(a.pk, b.pk) AS pk, a.version AS version_before, b.version AS version_after,
           coalesce(a.live, false) AS l1, coalesce(b.live, false) AS l2
    FROM (SELECT * FROM st WHERE cut = 0) a FULL OUTER JOIN (SELECT * FROM st WHERE cut = 1) b ON a.pk = b.pk
)
SELECT pk,
       CASE WHEN NOT l1 AND l2 THEN 'insert' WHEN l1 AND NOT l2 THEN 'delete' ELSE 'update' END AS change,
       version_before, version_after
FROM j
WHERE (l1 <> l2) OR (l1 AND l2 AND version_before <> version_after)
