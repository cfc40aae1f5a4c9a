SELECT nullif(COLUMNS(*), '') FROM route_raw
