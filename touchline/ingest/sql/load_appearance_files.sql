WITH accepted AS {{accepted_records}}
SELECT * EXCLUDE (line_no) FROM {{landed_appearances}}
