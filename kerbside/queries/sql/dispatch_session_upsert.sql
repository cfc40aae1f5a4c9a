SELECT * EXCLUDE (landed_at) FROM landed_dispatch
WHERE userid IS NOT NULL AND sessionendtime::HUGEINT - sessionstarttime BETWEEN 1 AND 86400000
QUALIFY row_number() OVER (PARTITION BY userid, sessionstarttime
    ORDER BY landed_at DESC, sessionendtime DESC, routeid DESC NULLS LAST, count DESC NULLS LAST) = 1
