WITH
{shared/accepted_records}
{shared/record_links}
pages AS (
  SELECT title AS id, count(*) AS n_records FROM lk GROUP BY title
),
occ AS (
  SELECT title AS src, unnest(links) AS dst FROM lk
),
deg AS (SELECT src, count(*) AS d FROM occ GROUP BY src)
, c AS (
  SELECT o.dst AS id, sum(0.85 * (0.1::DOUBLE * p.n_records) / deg.d) AS s
  FROM occ o JOIN deg USING (src) JOIN pages p ON p.id = o.src GROUP BY o.dst
)
SELECT coalesce(p.id, c.id) AS id,
       CASE WHEN p.id IS NOT NULL THEN 7.5e-7 + coalesce(c.s, 0) ELSE c.s END AS rank,
       p.id IS NOT NULL AS is_page
FROM pages p FULL JOIN c ON c.id = p.id
