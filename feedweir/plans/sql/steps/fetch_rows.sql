-- Each fetched row once.
-- uses: explode_payloads
SELECT *, NULL::TIMESTAMP AS received_at FROM explode_payloads
