SELECT nullif(userid, '') AS userid, as_integer(sessionstarttime) AS sessionstarttime,
       as_integer(sessionendtime) AS sessionendtime, nullif(routeid, '') AS routeid, as_integer(count) AS count,
       landed_at
FROM dispatch_raw
