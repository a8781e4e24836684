WITH ${stacked},
filled AS (
    SELECT feed, row_id, [cleaned_model, cleaned_chassis_no, cleaned_engine_no] AS stored,
           ${longest: cleaned_model} AS model,
           ${longest: cleaned_chassis_no} AS chassis,
           ${longest: cleaned_engine_no} AS engine
    FROM stacked
    WHERE cleaned_chassis_no IS DISTINCT FROM ''
)
SELECT feed, row_id, model AS cleaned_model, chassis AS cleaned_chassis_no,
       engine AS cleaned_engine_no, ${vehicle_key: chassis, engine} AS cleaned_chassis_engine_no,
       stored IS DISTINCT FROM [model, chassis, engine] AS changed
FROM filled
