WITH RECURSIVE parsed AS (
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
latest AS (SELECT k.* FROM kept k JOIN (SELECT run_id, max(round) AS r FROM rank_state GROUP BY run_id) m
           ON m.run_id = k.run_id AND m.r = k.round),
occ AS (SELECT run_id, id AS src, unnest(links) AS dst FROM latest),
deg AS (SELECT run_id, src, count(*) AS d FROM occ GROUP BY ALL),
w AS (
  SELECT o.run_id, o.src, o.dst, count(*)::DOUBLE / any_value(deg.d) AS w
  FROM occ o JOIN deg USING (run_id, src) GROUP BY o.run_id, o.src, o.dst
),
todo AS (SELECT run_id, greatest(50 - max(round), 0) AS n FROM latest GROUP BY run_id),
pr(t, run_id, id, rank) AS (
  SELECT 0, run_id, id, rank FROM latest
  UNION ALL
  SELECT p.t + 1, p.run_id, p.id, 7.5e-7 + 0.85 * coalesce(c.s, 0)
  FROM pr p
  JOIN todo ON todo.run_id = p.run_id
  LEFT JOIN (SELECT w.run_id, w.dst, sum(q.rank * w.w) AS s FROM pr q JOIN w ON q.run_id = w.run_id AND q.id = w.src
             GROUP BY w.run_id, w.dst) c
    ON c.run_id = p.run_id AND c.dst = p.id
  WHERE p.t < todo.n
)
SELECT pr.run_id, pr.id, pr.rank, pr.t::INTEGER AS rounds_run
FROM pr JOIN todo ON todo.run_id = pr.run_id WHERE pr.t = todo.n
