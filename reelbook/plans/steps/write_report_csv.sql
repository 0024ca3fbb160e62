-- uses: project_report
SELECT
    collection_key,
    item_no,
    nullif(
        regexp_replace(
            COLUMNS(* EXCLUDE (collection_key, item_no)), '^[\x00- ]+|[\x00- ]+$', '', 'g'
        ),
        ''
    )
FROM project_report
