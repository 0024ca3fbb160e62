-- Each request's path, query and the parameters that have a value, all as written.
-- uses: normalize_url
SELECT
    request_id,
    url,
    split_part(regexp_replace(normalized_url, '[\t\r\n]', '', 'g'), '#', 1) AS bare,
    regexp_replace(regexp_extract(bare, '^https?://[^/?]*([^?]*)', 1), ';[^/]*$', '') AS path,
    regexp_extract(bare, '\?(.*)', 1) AS query,
    [
        {'name': try(url_decode(split_part(piece, '=', 1))), 'value': piece[instr(piece, '=') + 1:]}
        FOR piece IN string_split(query, '&') IF regexp_matches(piece, '^[^=]*=.')
    ] AS parameters
FROM normalize_url
