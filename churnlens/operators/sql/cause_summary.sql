SELECT "primary", customers, sessions, label, root_cause, named_rank, countries FROM cause_summary
