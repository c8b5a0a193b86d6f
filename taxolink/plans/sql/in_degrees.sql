WITH
{shared/accepted_records}
{shared/record_links}
pages AS (
  SELECT title AS id, count(*) AS n_records FROM lk GROUP BY title
),
occ AS (
  SELECT title AS src, unnest(links) AS dst FROM lk
)
SELECT o.dst AS id, count(*) AS n_links, count(DISTINCT o.src) AS n_sources,
       bool_or(p.id IS NOT NULL) AS is_page
FROM occ o LEFT JOIN pages p ON p.id = o.dst GROUP BY o.dst
