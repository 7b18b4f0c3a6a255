-- Integer month from characters 1-4 and 6-7 of call_start.
SELECT *,
       TRY_CAST(regexp_extract(substr(call_start, 1, 4) || substr(call_start, 6, 2),
                               '^([+-]?[0-9]+)(\.[0-9]*)?\z', 1) AS INTEGER) AS yearmonth
FROM call_detail
