-- uses: kept_entries
SELECT * EXCLUDE (entry, item, project, client) FROM kept_entries
