"""One function per analytic query, plus job entry points of (spark, source_dir)."""
