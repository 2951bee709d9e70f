WITH cities AS (
    SELECT DISTINCT country_code, city, coalesce(list_position([
        'lagos', 'abuja', 'port harcourt', 'kano', 'enugu', 'owerri', 'benin',
        'uyo', 'asaba', 'ibadan', 'yola', 'calabar', 'kaduna'], lower(city)), 100) AS popularity
    FROM airports WHERE city <> ''
), numbered AS (
    SELECT *,
        (row_number() OVER (PARTITION BY country_code ORDER BY popularity, lower(city), city) - 1)::INT AS menu_pos,
        menu_pos // 2 AS page_no
    FROM cities
)
SELECT *, 'sel_origin_' || city AS button_id, if(length(city) >= 20, left(city, 16) || '...', city) AS title,
    if(page_no < max(page_no) OVER (PARTITION BY country_code), 'next_origin_' || (page_no + 1), NULL) AS next_button_id
FROM numbered
