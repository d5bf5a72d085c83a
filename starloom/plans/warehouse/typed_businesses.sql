SELECT record_no, gmap_id, name AS business_name, description, address, url,
       nullif(longitude, 0) AS longitude,
       nullif(latitude, 0) AS latitude,
       nullif(array_to_string(category, ', '), '') AS category,
       price,
       to_json(hours)::VARCHAR AS hours,
       state
FROM business_records
