-- Every visit row with its calendar parts, holiday flag and coded weekday name.
SELECT air_store_id, visit_date, visitors,
       (isodow(visit_date) - 1)::INT AS dow,
       year(visit_date)::INT AS year,
       month(visit_date)::INT AS month,
       holiday_flg, day_of_week_code
FROM air_visit_data LEFT JOIN ${coded_calendar} USING (visit_date)
