"""Jobs that compose operators and read and write stored tables. Every job can be rerun."""
