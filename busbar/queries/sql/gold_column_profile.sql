-- Position, type and missing values of every gold column.
-- uses: gold_features
WITH counts AS (
    SELECT to_json(filled) AS by_column, (SELECT count(*) FROM gold_features) AS total_rows
    FROM (SELECT count(COLUMNS(*)) FROM gold_features) AS filled
), listed AS (
    SELECT
        unnest(json_keys(by_column)) AS column_name,
        generate_subscripts(json_keys(by_column), 1)::INT AS position,
        unnest(by_column -> '$.*')::BIGINT AS non_null_count,
        total_rows
    FROM counts
), types AS (
    SELECT * FROM (SELECT typeof(min(COLUMNS(*))) FROM gold_features) UNPIVOT (sql_type FOR column_name IN (*))
)
SELECT
    column_name, position,
    CASE sql_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(sql_type) END AS data_type,
    total_rows, non_null_count,
    total_rows - non_null_count AS null_count,
    100 * null_count / nullif(total_rows, 0) AS missing_pct,
    CASE WHEN null_count > 0 THEN row_number() OVER (ORDER BY non_null_count, position) END::INT AS missing_rank
FROM listed JOIN types USING (column_name)
