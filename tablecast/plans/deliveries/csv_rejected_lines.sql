-- The delivered records that do not fit their feed's schema.
SELECT line_id, feed, file_name, line_no, reason, bad_column, line_text
FROM ${checked_records}
WHERE reason IS NOT NULL
