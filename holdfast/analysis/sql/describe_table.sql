SELECT column_name AS col_name,
    CASE column_type
        WHEN 'INTEGER' THEN 'int'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
        ELSE lower(column_type)
    END AS data_type,
    NULL::VARCHAR AS comment
FROM (DESCRIBE monthly_activity)
