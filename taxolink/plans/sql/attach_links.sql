WITH RECURSIVE
{shared/accepted_records}
{shared/record_links}
pages AS (
  SELECT title AS id, count(*) AS n_records FROM lk GROUP BY title
),
occ AS (
  SELECT title AS src, unnest(links) AS dst FROM lk
),
deg AS (
  SELECT src, count(*) AS d FROM occ GROUP BY src
),
w AS (
  SELECT o.src, o.dst, count(*)::DOUBLE / any_value(deg.d) AS w
  FROM occ o JOIN deg USING (src) GROUP BY o.src, o.dst
),
pr(t, id, rank) AS (
  SELECT 0, id, 0.1::DOUBLE * n_records FROM pages
  UNION ALL
  SELECT p.t + 1, p.id, 7.5e-7 + 0.85 * coalesce(c.s, 0)
  FROM pr p
  LEFT JOIN (SELECT w.dst, sum(q.rank * w.w) AS s FROM pr q JOIN w ON q.id = w.src GROUP BY w.dst) c
    ON c.dst = p.id
  WHERE p.t < 50
),
r49 AS (SELECT id, rank FROM pr WHERE t = 49),
s AS (SELECT w.dst AS id, 0.85 * sum(r49.rank * w.w) AS s FROM r49 JOIN w ON r49.id = w.src GROUP BY w.dst)
SELECT r.id, r.rank, coalesce(list_sort(a.links), []::VARCHAR[]) AS links
FROM pr r LEFT JOIN (SELECT src, list(dst) AS links FROM occ GROUP BY src) a ON a.src = r.id
WHERE r.t = 50
UNION ALL
SELECT s.id, s.s AS rank, NULL::VARCHAR[] AS links FROM s WHERE s.id NOT IN (SELECT id FROM pages)
