SELECT unique_key, latitude, longitude, has_valid_coordinates FROM staged
