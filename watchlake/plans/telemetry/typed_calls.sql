SELECT * REPLACE ({instant(called_at)} AS called_at, {instant(finished_at)} AS finished_at)
FROM api_calls
