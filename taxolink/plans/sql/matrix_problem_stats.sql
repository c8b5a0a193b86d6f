WITH f AS (
  SELECT problem_id, line, string_split(line, ',') AS f FROM matrix_lines
),
e AS (
  SELECT problem_id, line, f[1] AS tag,
         CASE WHEN regexp_matches(trim(f[2], ' ' || chr(9) || chr(13)), '^[0-9]+$') THEN TRY_CAST(trim(f[2], ' ' || chr(9) || chr(13)) AS BIGINT) END AS i,
         CASE WHEN regexp_matches(trim(f[3], ' ' || chr(9) || chr(13)), '^[0-9]+$') THEN TRY_CAST(trim(f[3], ' ' || chr(9) || chr(13)) AS BIGINT) END AS j,
         CASE WHEN regexp_matches(trim(f[4], ' ' || chr(9) || chr(13)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[4], ' ' || chr(9) || chr(13)) AS DOUBLE))
              THEN TRY_CAST(trim(f[4], ' ' || chr(9) || chr(13)) AS DOUBLE) END AS v,
         trim(line, ' ' || chr(9) || chr(13)) = '' AS blank,
         len(f) < 4 AS short
  FROM f
),
valid AS (
  SELECT problem_id, tag, i, j, v, CASE WHEN tag = 'A' THEN 'left' ELSE 'right' END AS side
  FROM e WHERE NOT short AND i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL
),
dd AS (
  SELECT problem_id, side, i, j, CASE WHEN max(v) = 0 THEN 0.0 ELSE max(v) END AS v, count(*) AS n_lines
  FROM valid GROUP BY problem_id, side, i, j
),
cells AS (
  SELECT d.problem_id, d.side, d.i, d.j, d.v FROM dd d LEFT JOIN matrix_problems p USING (problem_id)
  WHERE p.m IS NULL OR p.n IS NULL OR p.p IS NULL
     OR (d.side = 'left' AND d.i < p.m AND d.j < p.n) OR (d.side = 'right' AND d.i < p.n AND d.j < p.p)
),
terms AS (
  SELECT a.problem_id, a.i, a.j AS k, b.j, a.v * b.v AS term
  FROM cells a JOIN cells b ON a.problem_id = b.problem_id AND a.side = 'left' AND b.side = 'right' AND a.j = b.i
),
sums AS (SELECT problem_id, i, j, sum(term) AS v, count(*) AS n_terms FROM terms GROUP BY problem_id, i, j),
pl AS (SELECT problem_id, count(*) AS n_lines, count(*) FILTER (WHERE blank) AS n_blank,
              count(*) FILTER (WHERE NOT blank AND (short OR i IS NULL OR j IS NULL OR v IS NULL)) AS n_invalid
       FROM e GROUP BY problem_id),
ps AS (SELECT problem_id, sum(n_lines) FILTER (WHERE side = 'left') AS n_left,
              sum(n_lines) FILTER (WHERE side = 'right') AS n_right,
              sum(n_lines) - count(*) AS n_repeat, count(*) AS n_cells_in FROM dd GROUP BY problem_id),
pk AS (SELECT problem_id, count(*) AS n_kept FROM cells GROUP BY problem_id),
pc AS (SELECT problem_id, count(*) AS n_cells FROM sums WHERE v <> 0 OR isnan(v) GROUP BY problem_id)
SELECT mp.problem_id,
       coalesce(pl.n_lines, 0)::BIGINT AS n_lines, coalesce(pl.n_blank, 0)::BIGINT AS n_blank,
       coalesce(pl.n_invalid, 0)::BIGINT AS n_invalid, coalesce(ps.n_left, 0)::BIGINT AS n_left,
       coalesce(ps.n_right, 0)::BIGINT AS n_right, coalesce(ps.n_repeat, 0)::BIGINT AS n_repeat,
       (coalesce(ps.n_cells_in, 0) - coalesce(pk.n_kept, 0))::BIGINT AS n_clipped,
       coalesce(pc.n_cells, 0)::BIGINT AS n_cells
FROM matrix_problems mp
LEFT JOIN pl USING (problem_id) LEFT JOIN ps USING (problem_id) LEFT JOIN pk USING (problem_id) LEFT JOIN pc USING (problem_id)
