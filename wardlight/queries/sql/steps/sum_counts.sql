SELECT month_start, {volumes} FROM dated GROUP BY 1
