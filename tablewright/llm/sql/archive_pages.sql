WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               ((('0x' || substr(sha1(payload), digit // 8 * 10 + 1, 10))::BIGINT >> (35 - digit % 8 * 5)) & 31) + 1
           ] FOR digit IN range(32)
       ], '') AS payload_digest,
       if(page_id IS DISTINCT FROM response_id, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM response_id, response_id, NULL) AS refers_to
FROM payloads
