SELECT 'card_raw' AS table_name, count(*) AS row_count FROM card_raw
UNION ALL SELECT 'card_raw_prior', count(*) FROM card_raw_prior
UNION ALL SELECT 'card_deliveries', count(*) FROM card_deliveries
UNION ALL SELECT 'card_fact', count(*) FROM card_fact
UNION ALL SELECT 'card_export_lines', count(*) FROM card_export_lines
UNION ALL SELECT 'dim_institution', count(*) FROM dim_institution
UNION ALL SELECT 'dim_description', count(*) FROM dim_description
UNION ALL SELECT 'dim_franchise', count(*) FROM dim_franchise
UNION ALL SELECT 'dim_institution_type', count(*) FROM dim_institution_type
UNION ALL SELECT 'dim_concept', count(*) FROM dim_concept
