SELECT count(*) AS file_count, coalesce(list(path ORDER BY path)[1:3], []) AS sample_paths
FROM lake_files WHERE suffix(path, '.json')
