-- uses: expand_collections
SELECT * FROM expand_collections WHERE source_type = 'Channel'
