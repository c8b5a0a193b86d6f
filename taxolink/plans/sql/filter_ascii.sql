SELECT rec_id FROM wiki_records WHERE NOT regexp_matches(raw, '[^\x00-\x7F]')
