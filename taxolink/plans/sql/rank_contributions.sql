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
SELECT o.src, o.dst, 0.85 * (0.1::DOUBLE * p.n_records) / deg.d AS contrib
FROM occ o JOIN deg USING (src) JOIN pages p ON p.id = o.src
