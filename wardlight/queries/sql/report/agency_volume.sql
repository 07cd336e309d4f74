SELECT agency, {volumes} FROM dated GROUP BY 1
