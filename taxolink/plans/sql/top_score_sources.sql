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
sent AS (
  SELECT w.dst AS id, w.src AS source, 0.85 * r.rank * w.w AS score
  FROM w JOIN pr r ON r.id = w.src AND r.t = 49 JOIN pages p ON p.id = w.dst
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY score::FLOAT DESC, source) AS pos FROM sent
)
SELECT s.id, s.pos::INTEGER AS pos, s.source, s.score, s.score / r.rank AS share
FROM placed s JOIN pr r ON r.id = s.id AND r.t = 50 WHERE s.pos <= 10
