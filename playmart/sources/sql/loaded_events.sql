-- The events that the delivered log adds to the staging table.
-- uses: accepted_records
SELECT file_path, line_no,
       record['artist'] AS artist,
       record['auth'] AS auth,
       record['firstname'] AS firstname,
       record['gender'] AS gender,
       record['iteminsession'] AS iteminsession,
       record['lastname'] AS lastname,
       record['length'] AS length,
       record['level'] AS level,
       record['location'] AS location,
       record['method'] AS method,
       record['page'] AS page,
       record['registration'] AS registration,
       record['sessionid']::BIGINT AS sessionid,
       record['song'] AS song,
       record['status']::INT AS status,
       record['ts']::BIGINT AS ts,
       record['useragent'] AS useragent,
       record['userid']::BIGINT AS userid
FROM accepted_records
WHERE source = 'log'
