-- The first delivery of each event.
-- uses: event_archive
SELECT event_name, row_key[9:] AS key_tail, row_key, event_ms, written_ms,
       mme_info, tac, result, l_service_req_trigger
FROM event_archive
QUALIFY row_number() OVER (PARTITION BY event_name, key_tail ORDER BY written_ms, row_key) = 1
