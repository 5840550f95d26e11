-- The rows whose key has a salt and a time, decoded.
-- uses: event_rows
SELECT event_name, row_key,
       TRY_CAST(row_key[6:7] AS INTEGER) AS salt,
       TRY_CAST(row_key[9:21] AS BIGINT) AS event_ms,
       event_ms // 3600000 * 3600000 AS hour_ms,
       strftime(epoch_ms(event_ms) + INTERVAL 8 HOUR, '%Y-%m-%d') AS local_date,
       hour(epoch_ms(event_ms) + INTERVAL 8 HOUR)::INTEGER AS local_hour,
       mme_info, string_split(tai, '-')[-1] AS tac, result, l_service_req_trigger, written_ms
FROM event_rows
WHERE regexp_matches(row_key, '^hbase[0-9]{2}-[0-9]{13}') AND row_key[6:7] BETWEEN '01' AND '24'
