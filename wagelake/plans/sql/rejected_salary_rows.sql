SELECT response_id, revision, source_file, reason FROM labelled WHERE reason IS NOT NULL
