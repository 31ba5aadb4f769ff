"""Jobs: the reporting views, the reports built on them, and migrations."""
