SELECT source_id, url, string_split(url, '/')[-1] AS file_name FROM source_urls
