WITH filled AS (
    FROM (SELECT 'users' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM users)
    UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
    UNION ALL
    FROM (SELECT 'listings' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM listings)
    UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
    UNION ALL
    FROM (SELECT 'property_images' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM property_images)
    UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
    UNION ALL
    FROM (SELECT 'favorites' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM favorites)
    UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
    UNION ALL
    FROM (SELECT 'inquiries' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM inquiries)
    UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
)
SELECT table_name, column_name, ordinal_position::INT AS column_no,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      ELSE lower(data_type) END AS data_type,
       row_count, row_count - filled_rows AS null_count
FROM filled JOIN information_schema.columns USING (table_name, column_name)
