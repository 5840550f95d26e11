-- All rows of the four event tables.
SELECT 'L_ATTACH' AS event_name, * FROM l_attach
UNION ALL BY NAME SELECT 'L_SERVICE_REQUEST' AS event_name, * FROM l_service_request
UNION ALL BY NAME
SELECT 'L_DEDICATED_BEARER_ACTIVATE' AS event_name, * FROM l_dedicated_bearer_activate
UNION ALL BY NAME SELECT 'L_TAU' AS event_name, * FROM l_tau
