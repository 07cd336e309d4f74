FROM stacked_marts
