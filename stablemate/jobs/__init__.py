"""Jobs that write tables. Each is idempotent: rerunning it after an interruption produces the same tables."""
