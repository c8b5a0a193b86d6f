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
)
SELECT d.problem_id, d.side, d.i, d.j, d.v FROM valid d LEFT JOIN matrix_problems p USING (problem_id)
WHERE p.m IS NULL OR p.n IS NULL OR p.p IS NULL
   OR (d.side = 'left' AND d.i < p.m AND d.j < p.n) OR (d.side = 'right' AND d.i < p.n AND d.j < p.p)
