SELECT unique_key, incident_zip, coalesce(incident_zip_trim, '') = '' AS is_blank FROM requests
