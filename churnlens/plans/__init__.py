"""Report plans: the wiring of operators into figures and the jobs that write them."""
