WITH split AS (
{{export_fields}}
)
FROM (
{{typed_fields}}
)
