WITH parsed AS (
  SELECT run_id, round, line,
         trim(string_split(split_part(line, ':', 1), chr(9))[1], ' ' || chr(9) || chr(13)) AS id,
         trim(string_split(split_part(line, ':', 1), chr(9))[-1], ' ' || chr(9) || chr(13)) AS score_text,
         list_filter(string_split(substr(line, strpos(line, ':') + 1), ' '), lambda x: x <> '') AS links
  FROM rank_state WHERE strpos(line, ':') > 0
),
scored AS (
  SELECT run_id, round, line, id, links,
         coalesce(CASE WHEN regexp_matches(score_text, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(score_text AS DOUBLE))
                       THEN TRY_CAST(score_text AS DOUBLE) END, 0.5) AS rank
  FROM parsed
),
best AS (
  SELECT run_id, round, id, max({'rank': rank, 'line': line}) AS b FROM scored GROUP BY run_id, round, id
),
kept AS (
  SELECT s.run_id, s.round, s.id, s.rank, s.links FROM scored s
  JOIN best ON best.run_id = s.run_id AND best.round = s.round AND best.id = s.id
   AND best.b.rank = s.rank AND best.b.line = s.line
  QUALIFY row_number() OVER (PARTITION BY s.run_id, s.round, s.id) = 1
),
occ AS (SELECT run_id, round, id AS src, unnest(links) AS dst FROM kept),
deg AS (SELECT run_id, round, src, count(*) AS d FROM occ GROUP BY ALL),
w AS (
  SELECT o.run_id, o.round, o.src, o.dst, count(*)::DOUBLE / any_value(deg.d) AS w
  FROM occ o JOIN deg USING (run_id, round, src) GROUP BY o.run_id, o.round, o.src, o.dst
),
c AS (
  SELECT w.run_id, w.round, w.dst AS id, sum(k.rank * w.w) AS s
  FROM w JOIN kept k ON k.run_id = w.run_id AND k.round = w.round AND k.id = w.src
  GROUP BY w.run_id, w.round, w.dst
)
SELECT coalesce(k.run_id, c.run_id) AS run_id, coalesce(k.round, c.round) AS round, coalesce(k.id, c.id) AS id,
       CASE WHEN k.id IS NOT NULL THEN 7.5e-7 + 0.85 * coalesce(c.s, 0) ELSE 0.85 * c.s END AS rank,
       k.links
FROM kept k FULL JOIN c ON c.run_id = k.run_id AND c.round = k.round AND c.id = k.id
