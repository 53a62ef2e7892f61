-- Per hpg genre, all reservations and those of stores that also have an air id.
WITH bookings AS (
    SELECT hpg_store_id, hpg_genre_name, reserve_visitors,
           hpg_store_id IN (SELECT hpg_store_id FROM store_id_relation) AS is_mapped
    FROM hpg_reserve LEFT JOIN hpg_store_info USING (hpg_store_id)
)
SELECT hpg_genre_name,
       count(DISTINCT hpg_store_id) AS stores,
       count(*) AS reservations,
       coalesce(sum(reserve_visitors), 0)::BIGINT AS guests,
       count(DISTINCT hpg_store_id) FILTER (is_mapped) AS mapped_stores,
       count(*) FILTER (is_mapped) AS mapped_reservations,
       coalesce(sum(reserve_visitors) FILTER (is_mapped), 0)::BIGINT AS mapped_guests,
       mapped_reservations / reservations AS mapped_share
FROM bookings
GROUP BY hpg_genre_name
