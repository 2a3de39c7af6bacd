WITH items AS (
    SELECT item, regexp_replace(regexp_replace(lower(item), '[ -]', '_', 'g'), '[()]', '', 'g') AS column_name,
           count(*) AS line_count
    FROM food_rows WHERE item IS NOT NULL GROUP BY item
)
SELECT *, count(*) OVER (PARTITION BY column_name) AS same_name_items,
       regexp_full_match(column_name, '[a-z_][a-z0-9_]*') AS is_valid
FROM items
