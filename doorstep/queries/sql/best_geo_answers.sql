-- Per requested code its newest success, or a failure with empty values if it has none.
WITH best AS (
    SELECT requested_cep AS cep, state, city, neighborhood, street, service, location_type, longitude, latitude,
           if(succeeded, body, NULL) AS raw_data_json, succeeded
    FROM flatten_geo_responses JOIN (SELECT * EXCLUDE (cep) FROM cep_responses) USING (response_id)
    QUALIFY row_number() OVER (
        PARTITION BY requested_cep ORDER BY succeeded DESC, fetched_at DESC NULLS LAST, response_id DESC) = 1
)
SELECT coalesce(COLUMNS(* EXCLUDE (succeeded)), ''), succeeded FROM best
