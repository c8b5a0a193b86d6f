WITH rec AS (
  SELECT rec_id, dump_id, rev_ts, raw,
         coalesce(regexp_extract_all(raw, '(?s)<title>(.*?)</title>', 1)[-1], '') AS raw_title
  FROM wiki_records
)
SELECT rec_id, raw_title AS title FROM rec WHERE raw_title <> ''
