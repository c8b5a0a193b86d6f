WITH
{shared/accepted_records}
{shared/record_links}
pages AS (
  SELECT title AS id, count(*) AS n_records FROM lk GROUP BY title
),
occ AS (
  SELECT title AS src, unnest(links) AS dst FROM lk
)
SELECT id, 0.1::DOUBLE * n_records AS rank, n_records FROM pages
