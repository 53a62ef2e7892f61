-- The number of input rows that break each rule.
WITH bookings AS (
    SELECT 'air' AS source, air_store_id AS store_id, * EXCLUDE (air_store_id) FROM air_reserve
    UNION ALL
    SELECT 'hpg', * FROM hpg_reserve
), flagged AS (
    SELECT source, store_id, reserve_datetime::DATE > visit_datetime::DATE AS is_backdated,
           visit_datetime IS NULL OR reserve_datetime IS NULL OR reserve_visitors IS NULL AS has_gap
    FROM bookings
), reports AS (
    SELECT count(*) AS rows_checked, MAP {
        'visit_bad_count': count(*) FILTER (visitors IS NULL OR visitors < 0),
        'visit_repeated_day': count(*) - count(DISTINCT (air_store_id, visit_date)),
        'visit_unknown_store':
            count(*) FILTER (air_store_id NOT IN (SELECT air_store_id FROM air_store_info)),
        'visit_off_calendar':
            count(*) FILTER (visit_date NOT IN (SELECT calendar_date FROM date_info))
    } AS found
    FROM air_visit_data
    UNION ALL
    SELECT count(*), MAP {
        'air_missing_value': count(*) FILTER (has_gap),
        'air_negative_lead': count(*) FILTER (is_backdated)
    }
    FROM flagged WHERE source = 'air'
    UNION ALL
    SELECT count(*), MAP {
        'hpg_missing_value': count(*) FILTER (has_gap),
        'hpg_negative_lead': count(*) FILTER (is_backdated),
        'hpg_unmapped_store':
            count(*) FILTER (store_id NOT IN (SELECT hpg_store_id FROM store_id_relation))
    }
    FROM flagged WHERE source = 'hpg'
    UNION ALL
    SELECT count(*), MAP {
        'request_malformed_id': count(*) FILTER (NOT is_valid),
        'request_no_history': count(*) FILTER (
            is_valid AND air_store_id NOT IN (SELECT air_store_id FROM air_visit_data)),
        'request_unknown_store': count(*) FILTER (
            is_valid AND air_store_id NOT IN (SELECT air_store_id FROM air_store_info))
    }
    FROM ${request_id_parse}
)
SELECT unnest(map_keys(found)) AS rule_name, rows_checked, unnest(map_values(found)) AS violations
FROM reports
