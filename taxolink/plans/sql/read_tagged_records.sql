WITH files AS (
  SELECT file_name, string_agg(line, chr(10) ORDER BY line_no) AS body
  FROM (SELECT DISTINCT file_name, line_no, line FROM dump_lines) GROUP BY file_name
),
starts AS (
  SELECT file_name, body, unnest(list_transform(generate_series(1, len(string_split(body, '<page>')) - 1),
         lambda k: len(array_to_string(list_slice(string_split(body, '<page>'), 1, k), '<page>')))) AS s
  FROM files
),
cut AS (
  SELECT file_name, s, substr(body, s + 1) AS rest FROM starts
),
ok AS (
  SELECT file_name, s, rest, strpos(rest, '</page>') AS e, strpos(substr(rest, 2), '<page>') AS nxt FROM cut
)
SELECT file_name, s::BIGINT AS start, substr(rest, 1, e + 6) AS raw
FROM ok WHERE e > 0 AND (nxt = 0 OR nxt + 1 > e)
