WITH answers AS (
    SELECT response_id, cep AS requested_cep,
           CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS answer
    FROM cep_responses
)
SELECT response_id, requested_cep, answer IS NOT NULL AS succeeded, answer ->> '$.cep' AS cep,
       answer ->> '$.state' AS state, answer ->> '$.city' AS city, answer ->> '$.neighborhood' AS neighborhood,
       answer ->> '$.street' AS street, answer ->> '$.service' AS service,
       answer ->> '$.location.type' AS location_type,
       answer ->> '$.location.coordinates.longitude' AS longitude,
       answer ->> '$.location.coordinates.latitude' AS latitude
FROM answers
